"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from marmita.cli import available_queries
from marmita.sources.replay import build_replay_requests
from marmita.sources.tables import read_table
from tests.support import physical_plan, settings

# These queries are fully lazy, so a single physical plan covers all of their work.
LAZY_QUERIES = """
    dedup_keep_first validate_tax_ids snapshot_diff normalize_extended_json user_payment_totals extract_json_path
    quote_daily_bars payment_reconciliation calendar_buckets restaurant_daily_revenue top_restaurants
    lifecycle_audit stage_durations approx_delivery_percentiles enrich_batch expand_lifecycle
""".split()


@pytest.fixture
def plan_of(spark, data_dir, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(available_queries()[name](spark, data_dir))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_single_partition_broadcast_and_python_operators(plan_of, name):
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|collect_list|collect_set",
        plan_of(name),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "In(status, [Delivered,Order Placed])" in plan_of(
        "approx_delivery_percentiles"
    )
    assert "EqualTo(feed,quote)" in plan_of("quote_daily_bars")
    assert (
        "ReadSchema: struct<order_id:string,order_date:string,total_amount:double>"
        in plan_of("calendar_buckets")
    )


def test_hot_keys_are_reduced_before_shuffle(spark, data_dir, plan_of):
    partial_limit = r"WindowGroupLimit .*, 3, Partial"
    assert "partial_min_by" in plan_of("dedup_keep_first")
    assert re.search(partial_limit, plan_of("top_restaurants"))
    assert re.search(
        partial_limit,
        physical_plan(
            build_replay_requests(read_table(spark, data_dir, "feed_responses"))
        ),
    )

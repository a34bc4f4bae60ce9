"""Compare operators with brute-force implementations on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, lit, rand, spark_partition_id

from marmita.operators import ordered, profiling, temporal
from marmita.operators.components import connected_components
from marmita.operators.dedup import keep_first, nulls_last
from marmita.operators.diff import diff_snapshots
from marmita.operators.hooks import map_batches, pandas_hook
from marmita.operators.joins import anti_join, lookup
from marmita.operators.routing import route
from tests.support import physical_plan, table, collect_sorted_tuples


@pytest.fixture
def series() -> list[tuple]:
    """Return sorted ``(key, time, value)`` rows with long runs of equal values or nulls that span partitions."""
    rng, rows = random.Random(1), []
    for key, length in {"a": 1, "b": 40, "hot": 400, "x": 3, "y": 90}.items():
        values = [
            value
            for _ in range(length)
            for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 150])
        ]
        rows += [(key, time, value) for time, value in enumerate(values[:length])]
    return rows


def make_shuffled_df(spark, series):
    return table(
        spark,
        "key STRING, time INT, value INT",
        random.Random(2).sample(series, len(series)),
    )


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = table(
        spark,
        "seq INT, key INT, value STRING",
        [(1, 7, "b"), (0, 7, None), (2, 8, "c"), (3, None, "d")],
    )
    assert collect_sorted_tuples(keep_first(df, ["key"], "seq")) == [
        (0, 7, None),
        (2, 8, "c"),
        (3, None, "d"),
    ]
    assert collect_sorted_tuples(
        keep_first(df, ["key"], nulls_last("value", "seq")), "seq"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    parent_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_tuples(
        lookup(df, parent_df, "key", how)
    ) == collect_sorted_tuples(df.join(parent_df, "key", how))


@pytest.mark.parametrize("hot_key", ["4", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        f"if(id % 10 = 0, id, {hot_key}) AS key", "id"
    )
    parent_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_share(df.join(parent_df, "key", "left")) > 0.9
    assert largest_partition_share(lookup(df, parent_df, "key")) < 0.3


def test_lookup_broadcasts_small_parent_without_shuffle(spark):
    plan = physical_plan(
        lookup(spark.range(10**12), spark.range(10).withColumn("value", rand()), "id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_anti_join_of_small_batch_does_not_shuffle_stored_table(spark):
    unmatched_df = anti_join(
        spark.range(4_999_998, 5_000_002), spark.range(5_000_000), ["id"]
    )
    assert "LeftSemi, BuildRight" in physical_plan(unmatched_df)
    assert collect_sorted_tuples(unmatched_df) == [(5_000_000,), (5_000_001,)]


def test_positions_are_consecutive_in_sort_order(spark, as_if_large, series):
    numbered = ordered.with_position(make_shuffled_df(spark, series), ["key", "time"])
    assert numbered.size == len(series)
    assert collect_sorted_tuples(numbered.rows) == [
        (*row, position) for position, row in enumerate(series)
    ]


def test_with_position_splits_identical_rows_across_partitions(spark, as_if_large):
    numbered_df = ordered.with_position(
        spark.range(0, 800, 1, 8).select(lit("copy").alias("key")), ["key"]
    ).rows
    assert collect_sorted_tuples(numbered_df, "position") == list(zip(range(800)))
    assert len(numbered_df.inputFiles()) >= 4


def test_with_position_handles_empty_input(spark):
    numbered = ordered.with_position(spark.range(0), ["id"])
    assert (numbered.size, numbered.rows.count()) == (0, 0)


def test_running_totals_carry_across_partitions(spark, as_if_large, series):
    totals, expected = Counter(), []
    for key, time, value in series:
        totals[key] += value or 0
        expected.append((key, time, totals[key]))
    df = ordered.with_running_totals(
        make_shuffled_df(spark, series), "key", ["time"], {"total": "value"}
    )
    assert collect_sorted_tuples(df, "key", "time", "total") == expected


def test_values_are_forward_filled_across_partitions(spark, as_if_large, series):
    last_values, expected = {}, []
    for key, time, value in series:
        last_values[key] = value or last_values.get(key)
        expected.append((key, time, last_values[key]))
    assert (
        collect_sorted_tuples(
            ordered.forward_fill(
                make_shuffled_df(spark, series), "key", ["time"], "value"
            )
        )
        == expected
    )


def test_running_totals_spread_single_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("'only' AS key", "id")
    assert (
        largest_partition_share(
            ordered.with_running_totals(df, "key", ["id"], {"total": "id"})
        )
        < 0.2
    )


def test_runs_are_merged_across_partitions(spark, as_if_large, series):
    expected = []
    for key, rows in groupby(series, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][2], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    assert (
        collect_sorted_tuples(
            ordered.collapse_runs(
                make_shuffled_df(spark, series), "key", ["time"], ["value"], count("*")
            )
        )
        == expected
    )


def test_as_of_join_selects_latest_version_at_or_before_event_time(spark, as_if_large):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None]
    timestamps = [*range(30), None]
    rows = [(n, rng.choice([*keys, 4]), rng.choice(timestamps)) for n in range(300)]
    versions = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, "v"]))
        for n in range(40)
    ]

    def find_latest_version(key, as_of):
        candidates = [
            v[1:]
            for v in versions
            if None not in (key, as_of, v[1]) and v[0] == key and v[1] <= as_of
        ]
        return max(candidates, default=(None, None, None))

    left_df = table(spark, "id INT, key INT, at INT", rows)
    right_df = table(spark, "key INT, since INT, seq INT, value STRING", versions)
    joined_df = temporal.as_of_join(left_df, right_df, "key", "at", "since", "seq")
    assert collect_sorted_tuples(joined_df) == [
        (*row, *find_latest_version(*row[1:])) for row in rows
    ]


def test_overlap_counts_match_pairwise_comparison(spark, as_if_large):
    rng = random.Random(4)
    trips = [
        (n, rng.choice("aaab"), start := rng.randrange(20), start + rng.randint(1, 4))
        for n in range(200)
    ]

    def count_expected_overlaps(key, start, end):
        overlap_starts = [
            other[2]
            for other in trips
            if other[1] == key and other[2] < end and other[3] > start
        ]
        return len(overlap_starts) - 1, sum(
            other_start <= start for other_start in overlap_starts
        )

    df = temporal.count_overlaps(
        table(spark, "id INT, key STRING, s INT, e INT", trips), "id", "key", "s", "e"
    )
    assert collect_sorted_tuples(df) == [
        (*trip, *count_expected_overlaps(*trip[1:])) for trip in trips
    ]


@pytest.mark.parametrize("finishing_links", [0, 1000])
def test_connected_components_handles_chain_star_and_cycle(spark, finishing_links):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    components = connected_components(
        table(spark, "a INT, b INT", [*edges, edges[0], (600, 600)]), finishing_links
    )
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(301, 400), 999], 300),
        501: 500,
        502: 500,
    }
    assert collect_sorted_tuples(components) == sorted(expected.items())


def test_route_passes_matching_rows_to_handlers_and_allows_empty_branches(spark):
    df = table(
        spark, "id INT, label STRING", [(1, "a"), (2, "a"), (3, "unhandled"), (4, None)]
    )
    handlers = {
        label: lambda branch_df: branch_df.withColumn("seen", lit(branch_df.count()))
        for label in ("a", "b")
    }
    assert collect_sorted_tuples(route(df, "label", handlers), "id", "seen") == [
        (1, 2),
        (2, 2),
        (3, None),
        (4, None),
    ]


def test_diff_lists_added_removed_and_changed_keys(spark):
    schema = "key INT, a DOUBLE, b STRING, noise INT"
    nan = float("nan")
    old_df = table(
        spark, schema, [(1, nan, None, 0), (2, 1.0, "x", 0), (3, None, None, None)]
    )
    new_df = table(
        spark, schema, [(1, nan, None, 1), (2, None, "X", 0), (4, None, None, None)]
    )
    changes = collect_sorted_tuples(
        diff_snapshots(old_df, new_df, "key", ignore=["noise"]),
        "key",
        "change",
        "changed_columns",
    )
    assert changes == [
        (2, "changed", ["a", "b"]),
        (3, "removed", None),
        (4, "added", None),
    ]


@pytest.mark.parametrize("size", [0, 70_000])
def test_map_batches_applies_hook_to_every_batch(spark, size):
    def negate(batch):
        return pa.record_batch({"id": [-value for value in batch["id"].to_pylist()]})

    negated_df = map_batches(spark.range(0, size, 1, 2), negate)
    assert collect_sorted_tuples(negated_df) == list(zip(range(1 - size, 1)))


def test_pandas_hook_preserves_nullable_bigint_precision(spark):
    df = table(spark, "id BIGINT", [(None,), (2**62 + 1,)]).coalesce(1)
    add_two = pandas_hook(lambda pdf: pdf.assign(id=pdf.id + 2))
    assert collect_sorted_tuples(map_batches(df, add_two)) == [(None,), (2**62 + 3,)]
    assert map_batches(df) is df


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 5, '', NULL) AS blank", "string(NULL) AS nothing"
    )
    estimates = collect_sorted_tuples(profiling.estimate_distinct(df, df.columns))
    assert estimates == [
        ("blank", 200_000, 199_995, 1),
        ("id", 200_000, 0, pytest.approx(200_000, rel=0.05)),
        ("nothing", 200_000, 200_000, 0),
    ]
    estimates_with_duplicates = collect_sorted_tuples(
        profiling.estimate_distinct(df.union(df).repartition(3), df.columns)
    )
    assert [row[-1] for row in estimates_with_duplicates] == [
        row[-1] for row in estimates
    ]


def test_hot_values_are_detected_when_cardinality_exceeds_counter_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 != 0 THEN id END AS key"
    hot_values = profiling.estimate_hot_values(
        spark.range(300_000).selectExpr(key_expr), ["key"]
    )
    assert collect_sorted_tuples(hot_values) == [
        ("key", "-1", pytest.approx(3000, abs=150))
    ]

"""Tests for generated data: value domains, distributions, referential integrity and determinism."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from uuid import UUID

import pytest
from pyspark.sql.functions import lit

from marmita.domain.lifecycle import STAGES
from marmita.domain.schemas import RAW_TABLES, BATCH_TIMESTAMP_COLUMN
from marmita.generation import enrichment, keys, specs
from marmita.generation.draws import RandomDraws
from marmita.plans import sampling
from marmita.queries import generation
from marmita.queries.generation import BATCH_TIME
from marmita.sources.documents import read_export
from marmita.sources.landing import land_batch
from marmita.sources.tables import read_table, read_tables
from tests.support import (
    assert_near_expectation,
    is_valid_tax_id,
    run_duckdb,
    table,
    collect_sorted_tuples,
)


def matches_pattern(pattern: str):
    return lambda text: re.fullmatch(pattern, text)


def in_range(low: float, high: float, decimals: int = 0):
    return lambda value: low <= value <= high and value == round(value, decimals)


def is_uuid4(text: str) -> bool:
    return str(UUID(text)) == text and UUID(text).version == 4


def is_earlier_in_2024(text: str) -> bool:
    return (
        datetime(2024, 1, 1)
        <= datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        <= BATCH_TIME
    )


# Validation rules by column name, for any table. Each is a predicate or a list of equally likely values.
COLUMN_RULES = {
    "uuid": is_uuid4,
    "uid": is_uuid4,
    "cpf": lambda text: len(text) == 14 and is_valid_tax_id(text),
    "cnpj": lambda text: len(text) == 18 and is_valid_tax_id(text),
    "user_ids": lambda text: [
        1 <= int(user_id) <= 49_999 for user_id in text.split(",")
    ]
    == [True] * 100,
    BATCH_TIMESTAMP_COLUMN: ["2024-12-31 12:00:00.000"],
    "date_birth": lambda text: date.fromisoformat(text).year < 2007,
    "date_of_birth": lambda text: date.fromisoformat(text).year < 2007,
    "amount": in_range(0, 99.99, 2),
}


def assert_matches_distribution(values: list, options) -> None:
    counts = Counter(values)
    weights = Counter(options)
    assert counts.keys() <= weights.keys()
    for option, weight in weights.items():
        assert_near_expectation(counts[option], len(values), weight / weights.total())


def assert_columns_follow_rules(rows: list, rules: dict) -> None:
    for column in rules.keys() & rows[0].asDict():
        values = [row[column] for row in rows]
        if callable(rules[column]):
            assert [value for value in values if not rules[column](value)] == [], column
        else:
            assert_matches_distribution(values, rules[column])


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(seed, partitions):
        ids_df = spark.range(0, 200, 1, partitions)
        return collect_sorted_tuples(
            specs.with_generated_columns(
                ids_df, generation.EXAMPLE_COLUMNS, RandomDraws(seed, "test", "id")
            )
        )

    assert generate_rows(seed=1, partitions=1) == generate_rows(seed=1, partitions=7)
    assert not set(generate_rows(seed=1, partitions=1)) & set(
        generate_rows(seed=2, partitions=1)
    )


def test_columns_are_independent_and_uuids_are_unique(spark):
    columns = {"a": specs.integer(0, 3), "b": specs.integer(0, 3), "uuid": specs.uuid4}
    data = (
        specs.generate_table(spark, "test", columns, 100_000, seed=1)
        .toArrow()
        .to_pydict()
    )
    assert_matches_distribution(
        [4 * a + b for a, b in zip(data["a"], data["b"])], range(16)
    )
    assert len(set(data["uuid"])) == 100_000


@pytest.mark.parametrize(
    ("name", "drawn"),
    [
        ("enrich_batch", ["user_ids", "cpf", "cnpj"]),
        ("assign_cpf", ["cpf"]),
        ("assign_cnpj", ["cnpj"]),
        ("assign_user_ids", ["user_ids"]),
    ],
)
def test_enrichment_generates_valid_unique_values(spark, odd_dir, name, drawn):
    rows = getattr(generation, name)(spark, odd_dir).select(*drawn).collect()
    assert_columns_follow_rules(rows, COLUMN_RULES)
    assert all(len(set(values)) == len(rows) for values in zip(*rows))


def test_enrichment_supports_scalar_user_id(spark):
    rows = enrichment.assign(
        spark.range(50), "id", 1, user_id=enrichment.USER_ID
    ).collect()
    assert_columns_follow_rules(rows, {"user_id": in_range(1, 49_999)})


def test_enrich_adds_only_batch_timestamp_when_options_are_disabled(spark):
    df = enrichment.enrich(
        spark.range(1), "id", 1, BATCH_TIME, user_ids=False, cpf=False, cnpj=False
    )
    assert collect_sorted_tuples(df) == [(0, "2024-12-31 12:00:00.000")]


def test_keys_are_assigned_by_position(spark, odd_dir, as_if_large):
    customers = collect_sorted_tuples(
        read_table(spark, odd_dir, "customer_profiles"), "seq", "uid"
    )
    users = collect_sorted_tuples(read_table(spark, odd_dir, "app_users"), "seq", "cpf")
    assert collect_sorted_tuples(generation.zip_keys(spark, odd_dir)) == [
        (*row, n, users[n][1]) for n, row in enumerate(customers)
    ]


def test_short_key_list_raises_and_empty_list_generates_keys(spark):
    def assign_keys(key_count):
        keys_df = spark.range(key_count).selectExpr("id", "'given' AS cpf")
        return keys.assign_keys_by_position(
            spark.range(3), keys_df, "cpf", ["id"], enrichment.CPF, seed=1
        )

    with pytest.raises(ValueError, match="only 2"):
        assign_keys(2)
    assert [is_valid_tax_id(row.cpf) for row in assign_keys(0).collect()] == [True] * 3


def test_foreign_keys_are_sampled_uniformly_from_parent_rows(spark, as_if_large):
    parent_keys = [0] * 5 + [1, 2, 3, 4, 5]

    def assign_keys(parent_df):
        return collect_sorted_tuples(
            keys.assign_foreign_keys(
                spark.range(5000), {"parent": parent_df}, RandomDraws(1, "test", "id")
            )
        )

    parent_df = table(spark, "key INT", zip(parent_keys))
    rows = assign_keys(parent_df)
    assert [row_id for row_id, _ in rows] == list(range(5000))
    assert_matches_distribution([key for _, key in rows], parent_keys)
    assert assign_keys(parent_df.repartition(3)) == rows
    with pytest.raises(ValueError, match="no parent"):
        assign_keys(parent_df.limit(0))


def test_sampled_foreign_keys_exist_in_raw_tables(spark, odd_dir):
    raw_tables = read_tables(spark, odd_dir, *RAW_TABLES)
    orders = generation.gen_orders(spark, odd_dir).collect()
    assert len(orders) == raw_tables["payments"].count()
    for key, (parent, column) in generation.ORDER_PARENTS.items():
        assert {(row[key],) for row in orders} <= set(
            collect_sorted_tuples(raw_tables[parent].select(column).dropna())
        )

    couriers = set(
        collect_sorted_tuples(
            raw_tables["drivers"].select("seq", "license_number").dropna()
        )
    )
    assignments = collect_sorted_tuples(generation.assign_foreign_keys(spark, odd_dir))
    assert [row[:1] for row in assignments] == collect_sorted_tuples(
        raw_tables["food_orders"].select("order_id").distinct()
    )
    assert {row[1:] for row in assignments} <= couriers


def test_every_order_gets_nine_stages_five_to_fifteen_minutes_apart(spark, odd_dir):
    gap_minutes = []
    for _, events in groupby(
        collect_sorted_tuples(generation.expand_lifecycle(spark, odd_dir)),
        lambda row: row[0],
    ):
        _, stage_numbers, statuses, start_times, event_times = zip(*events)
        assert (stage_numbers, statuses, event_times[0]) == (
            tuple(range(1, 10)),
            STAGES,
            start_times[0],
        )
        if start_times[0] is None:
            assert set(event_times) == {None}
        else:
            gap_minutes += [
                (later - earlier) / timedelta(minutes=1)
                for earlier, later in pairwise(event_times)
            ]
    assert_matches_distribution(gap_minutes, range(5, 16))


def test_linked_sample_includes_all_rows_for_sampled_users(
    spark, data_dir, lake, as_if_large
):
    all_orders = run_duckdb(
        data_dir,
        """SELECT DISTINCT order_id, user_id,
                  (SELECT count(*) FROM app_users WHERE cpf = o.user_id) AS user_rows,
                  (SELECT count(*) FROM order_status WHERE order_id = o.order_id) AS status_rows,
                  (SELECT count(*) FROM payments WHERE uuid = o.payment_id) AS payment_rows
           FROM food_orders AS o WHERE user_id IS NOT NULL""",
    ).to_pylist()
    sample = collect_sorted_tuples(generation.linked_sample(spark, data_dir, lake))
    sampled_user_ids = {row[1] for row in sample}
    assert_near_expectation(
        len(sampled_user_ids), len({row["user_id"] for row in all_orders}), 0.1
    )
    assert sample == sorted(
        tuple(row.values()) for row in all_orders if row["user_id"] in sampled_user_ids
    )

    stored = read_tables(
        spark,
        lake.gold("linked_sample"),
        "food_orders",
        "app_users",
        "order_status",
        "payments",
    )
    resampled = sampling.write_linked_sample(
        stored, lake.gold("again"), 0.1, generation.SEED
    )
    assert collect_sorted_tuples(resampled["food_orders"]) == collect_sorted_tuples(
        stored["food_orders"]
    )


def test_landing_audit_detects_orphan_rows(spark, odd_dir, lake):
    land_batch(
        spark.range(1).select(lit("nobody").alias("cpf")),
        lake.landing("mssql", "users"),
        BATCH_TIME,
    )
    audit_df = generation.seed_landing(spark, odd_dir, lake)
    assert collect_sorted_tuples(
        audit_df.filter("orphan_rows > 0"), "entity", "orphan_rows"
    ) == [("orders", 40)]

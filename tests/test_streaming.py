"""Tests for stream restarts with incremental, out-of-order input and replayed micro-batches."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from marmita.lake import Lake
from marmita.queries import streams, streams_sql
from marmita.sources.landing import land_batch, stream_landed
from marmita.streaming.ingest import ingest_to_bronze
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_tuples,
    write_raw_tables,
)

STREAMED_TABLES = {
    "stream_quotes": ["feed_responses"],
    "stream_dedup_status": ["order_status"],
    "stream_stalled_orders": ["order_status"],
    "stream_hourly_orders": ["food_orders"],
    "stream_order_payments": ["food_orders", "payments"],
}


def delete_last_commit(lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = Path(lake.root).glob("progress/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, lake, tmp_path, name
):
    query = getattr(streams, name)
    raw_dir = write_raw_tables(
        tmp_path, {"restaurants": EDGE_CASE_TABLES["restaurants"]}
    )
    rng = random.Random(1)
    shuffled_tables = {
        table: rng.sample(EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table]))
        for table in STREAMED_TABLES[name]
    }
    for batch_index in range(3):
        write_raw_tables(
            tmp_path,
            {table: rows[batch_index::3] for table, rows in shuffled_tables.items()},
        )
        query(spark, raw_dir, lake)
        if batch_index == 1:
            delete_last_commit(lake)
    assert_matches_sql(
        query(spark, raw_dir, lake), raw_dir, getattr(streams_sql, name.upper())
    )


@pytest.mark.parametrize("name", list(STREAMED_TABLES)[1:])
def test_new_checkpoint_on_existing_lake_does_not_lose_or_duplicate_rows(
    spark, lake, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    raw_dir = write_raw_tables(
        tmp_path, {"restaurants": EDGE_CASE_TABLES["restaurants"]}
    )
    for batch_index in range(2):
        monkeypatch.setattr(
            Lake,
            "progress",
            lambda _, stream, folder=batch_index: f"{tmp_path}/{folder}/{stream}",
        )
        write_raw_tables(
            tmp_path,
            {
                table: EDGE_CASE_TABLES[table][batch_index::2]
                for table in STREAMED_TABLES[name]
            },
        )
        result_df = query(spark, raw_dir, lake)
    assert_matches_sql(result_df, raw_dir, getattr(streams_sql, name.upper()))


def test_landed_batches_are_ingested_to_bronze_exactly_once(spark, lake):
    folder = lake.landing("s", "e")
    df = spark.range(2)

    def ingest():
        ingest_to_bronze(
            stream_landed(spark, folder, df.schema), lake, "e"
        ).awaitTermination()
        return collect_sorted_tuples(spark.read.parquet(lake.bronze("e")))

    land_batch(df, folder, datetime(2024, 2, 1))
    assert ingest() == [(0,), (1,)]
    delete_last_commit(lake)
    land_batch(df, folder, datetime(2024, 1, 1))
    assert ingest() == [(0,), (0,), (1,), (1,)]
    mtimes_before = get_file_mtimes(lake.bronze("e"))
    ingest()
    assert get_file_mtimes(lake.bronze("e")) == mtimes_before


def test_invalid_status_rows_are_quarantined_exactly_once(spark, lake, tmp_path):
    rows = [("a", None, "2024-01-01 10:00:00", ""), ("b", "Accepted", "soon", "")]
    raw_dir = write_raw_tables(tmp_path, {"order_status": rows})
    streams.stream_dedup_status(spark, raw_dir, lake)
    delete_last_commit(lake)
    assert streams.stream_dedup_status(spark, raw_dir, lake).count() == 0
    quarantined_df = spark.read.parquet(lake.quarantine("status_events"))
    assert collect_sorted_tuples(quarantined_df, "order_id", "reason") == [
        ("a", "null_status"),
        ("b", "bad_time"),
    ]


def test_late_terminal_event_closes_stalled_order_permanently(spark, lake, tmp_path):
    def ingest_and_get_stalled(*events):
        rows = [
            (order_id, status, f"2024-01-01 {time}", "")
            for order_id, status, time in events
        ]
        raw_dir = write_raw_tables(tmp_path, {"order_status": rows})
        return collect_sorted_tuples(
            streams.stream_stalled_orders(spark, raw_dir, lake),
            "order_id",
            "idle_minutes",
        )

    initial_events = [
        ("a", "Accepted", "10:00:00"),
        ("b", "Accepted", "10:45:00"),
        ("c", "Completed", "11:00:00"),
    ]
    assert ingest_and_get_stalled(*initial_events) == [("a", 60)]
    assert ingest_and_get_stalled(
        ("a", "Cancelled", "09:00:00"), ("d", "Accepted", "10:44:59.9")
    ) == [("d", 15)]
    assert ingest_and_get_stalled(("a", "Preparing", "10:10:00")) == [("d", 15)]


@pytest.mark.parametrize("first", ["food_orders", "payments"])
def test_order_joins_payment_across_month_boundary_in_either_arrival_order(
    spark, lake, tmp_path, first
):
    join_inputs = {
        "food_orders": [
            {"order_id": "o", "payment_id": "p", "order_date": "2024-12-31 23:30:00"}
        ],
        "payments": [{"uuid": "p", "payment_date": "2025-01-01 00:30:00"}],
    }
    raw_dir = write_raw_tables(
        tmp_path,
        {name: rows if name == first else [] for name, rows in join_inputs.items()},
    )
    assert streams.stream_order_payments(spark, raw_dir, lake).count() == 0
    write_raw_tables(tmp_path, join_inputs)
    assert collect_sorted_tuples(
        streams.stream_order_payments(spark, raw_dir, lake), "order_id", "payment_uuid"
    ) == [("o", "p")]

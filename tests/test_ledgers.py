"""Tests for deduplicated, date-partitioned and keyed tables: incremental I/O and crash recovery."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marmita.operators.dedup import keep_last
from marmita.sources import filed_batches
from marmita.sources.filed_batches import DatePartitionedBatches
from marmita.sources.folders import Folder
from marmita.sources.keyed import KeyedTable
from marmita.sources.ledger import DeduplicatedTable
from tests.support import (
    get_file_mtimes,
    physical_plan,
    stopping_after,
    table,
    collect_sorted_tuples,
)

EVENT_SCHEMA = "id INT, time TIMESTAMP_NTZ"
NOTE_SCHEMA = "note STRING, noted_on DATE"
VERSION_SCHEMA = "key BIGINT, version BIGINT"
NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def ledger(spark, lake) -> DeduplicatedTable:
    return DeduplicatedTable(
        Folder(spark, lake.silver("events")),
        StructType.fromDDL(EVENT_SCHEMA),
        ["id"],
        "time",
    )


@pytest.fixture
def notes(spark, lake) -> DatePartitionedBatches:
    return DatePartitionedBatches(
        Folder(spark, lake.silver("notes")),
        StructType.fromDDL(NOTE_SCHEMA),
        "day",
        col("noted_on"),
    )


@pytest.fixture
def keyed(spark, lake) -> KeyedTable:
    keep_latest = partial(keep_last, keys=["key"], order_by="version")
    return KeyedTable(
        Folder(spark, lake.silver("keyed")),
        StructType.fromDDL(VERSION_SCHEMA),
        "key",
        keep_latest,
    )


def append_notes(notes: DatePartitionedBatches, *rows: tuple) -> None:
    notes.append(table(notes.root.spark, f"{NOTE_SCHEMA}, batch STRING", rows))


def test_single_row_load_prunes_scan_to_its_day_and_hour(spark, ledger, monkeypatch):
    ledger.record(
        table(
            spark,
            EVENT_SCHEMA,
            [(hour, NEW_YEAR + timedelta(hours=hour)) for hour in range(24 * 5)],
        )
    )
    mtimes_before = get_file_mtimes(ledger.root.path)
    reads = []
    original_read = DeduplicatedTable.read
    monkeypatch.setattr(
        DeduplicatedTable,
        "read",
        lambda *args: reads.append(original_read(*args)) or reads[-1],
    )
    ledger.record(
        table(spark, EVENT_SCHEMA, [(-1, NEW_YEAR + timedelta(hours=50, minutes=30))])
    )
    (scanned_df,) = reads
    assert {Path(file).parts[-3] for file in scanned_df.inputFiles()} == {
        "day=2024-01-03"
    }
    assert "GreaterThanOrEqual(hour_no" in physical_plan(
        scanned_df
    ) and collect_sorted_tuples(scanned_df, "id") == [(50,)]
    assert get_file_mtimes(ledger.root.path).items() > mtimes_before.items()


def test_auto_compacted_partition_accepts_and_deduplicates_late_rows(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(filed_batches, "_FEW_BATCHES", 3)
    for event_id in (1, 2, 3, 1, 4):
        ledger.record(
            table(
                spark, EVENT_SCHEMA, [(event_id, datetime(1969, 12, 31, 23, event_id))]
            )
        )
    assert collect_sorted_tuples(ledger.read(), "id") == [(1,), (2,), (3,), (4,)]
    assert len(ledger.read().inputFiles()) == 2


def test_compaction_preserves_rows_and_batch_names_and_skips_compacted_partitions(
    notes,
):
    rows = [
        ("a", date(2024, 1, 1), "1"),
        ("a", date(2024, 1, 1), "1"),
        ("b", date(2024, 1, 1), "2"),
        ("c", None, "1"),
    ]
    append_notes(notes, *rows)
    assert len(notes.compact()) == len(notes.read().inputFiles()) == 2
    compacted_mtimes = get_file_mtimes(notes.root.path)
    append_notes(notes, *rows)
    assert (
        notes.compact() == [] and get_file_mtimes(notes.root.path) == compacted_mtimes
    )

    append_notes(notes, ("d", date(2024, 1, 1), "3"))
    assert notes.compact() == ["2024-01-01"]
    assert collect_sorted_tuples(notes.read(), "note") == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(notes, renames):
    append_notes(
        notes, *((batch, date(2024, 1, day), batch) for day in (1, 2) for batch in "ab")
    )
    with stopping_after(renames):
        notes.compact()
    append_notes(notes, ("a", date(2024, 1, 1), "a"), ("c", date(2024, 1, 1), "c"))
    expected = [("a",), ("a",), ("b",), ("b",), ("c",)]
    assert collect_sorted_tuples(notes.read(), "note") == expected
    notes.compact()
    assert (
        collect_sorted_tuples(notes.read(), "note") == expected
        and len(notes.read().inputFiles()) == 2
    )


def test_small_merge_rewrites_no_files_and_read_shuffles_only_merged_keys(spark, keyed):
    keyed.merge(spark.range(5000).selectExpr("nullif(id, 0) AS key", "1L AS version"))
    mtimes_before = get_file_mtimes(keyed.root.path)
    keyed.merge(table(spark, VERSION_SCHEMA, [(7, 2), (8, 0), (None, 3)]))
    assert get_file_mtimes(keyed.root.path).items() > mtimes_before.items()
    current_df = keyed.read()
    unchanged_rows_plan, _, _ = physical_plan(current_df).partition("Aggregate")
    assert (
        "LeftAnti" in unchanged_rows_plan
        and "Exchange hashpartitioning" not in unchanged_rows_plan
    )
    assert (
        current_df.count(),
        collect_sorted_tuples(current_df.filter("version != 1")),
    ) == (5000, [(None, 3), (7, 2)])


def test_minor_compaction_skips_base_part_and_recovers_from_interruption(spark, keyed):
    keyed.merge(spark.range(5000).selectExpr("id AS key", "0L AS version"))
    base_mtimes = get_file_mtimes(keyed.root.path)
    for version in range(1, 8):
        keyed.merge(table(spark, VERSION_SCHEMA, [(1, version)]))
    with stopping_after(4):
        keyed.merge(table(spark, VERSION_SCHEMA, [(2, 9)]))
    assert collect_sorted_tuples(keyed.read().filter("version > 0")) == [(1, 7), (2, 9)]
    keyed.merge(table(spark, VERSION_SCHEMA, [(3, 1)]))
    assert (
        len(keyed.root.partition_values("part")) == 2
        and get_file_mtimes(keyed.root.path).items() > base_mtimes.items()
    )

    keyed.compact()
    parquet_df = spark.read.parquet(keyed.root.path)
    assert (
        parquet_df.count(),
        collect_sorted_tuples(parquet_df.filter("version > 0"), "key", "version"),
    ) == (5000, [(1, 7), (2, 9), (3, 1)])

"""Tests for snapshots, batches, the landing zone, collections and catalog tables, including failure recovery."""

import json
import math
import os
from datetime import datetime, time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from marmita.operators.hooks import map_batches
from marmita.operators.ordered import with_position
from marmita.sources import documents, landing, reports
from marmita.sources.batches import BatchAlreadyExistsError, append_batch, read_batches
from marmita.sources.folders import Folder
from marmita.sources.pandas_files import read_pandas_parquet
from marmita.sources.snapshots import read_snapshot, replace_snapshot
from marmita.sources.tables import stream_table
from marmita.workspace import CHECKPOINT_SETTING, IntermediateTables, create_scratch_dir
from tests.support import inject_failure, get_file_mtimes, table, collect_sorted_tuples

NOON = datetime(2024, 12, 31, 12)


def test_snapshot_can_be_replaced_by_rows_read_from_it(spark, lake):
    original_df = replace_snapshot(spark.range(5), lake.bronze("t"))
    assert collect_sorted_tuples(
        replace_snapshot(original_df.where("id < 2"), lake.bronze("t"))
    ) == [(0,), (1,)]
    (archived_path,) = Path(lake.bronze("_history/t")).iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 5


def test_failed_write_preserves_snapshot_and_leaves_no_temp_files(spark, lake):
    replace_snapshot(spark.range(5), lake.bronze("t"))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(PySparkException, match="on purpose"):
        replace_snapshot(inject_failure(spark.range(0, 3, 1, 1)), lake.bronze("t"))
    assert get_file_mtimes(lake.root) == mtimes_before


@pytest.mark.parametrize(("renames_done", "rows_visible"), [(0, 5), (1, 5), (2, 3)])
def test_crash_between_snapshot_renames_loses_no_data(
    spark, lake, monkeypatch, renames_done, rows_visible
):
    path = lake.bronze("t")
    original_move_to = Folder.move_to
    allowed_renames = iter(range(renames_done))
    replace_snapshot(spark.range(5), path)

    def move_or_interrupt(folder, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        replace_snapshot(spark.range(3), path)
    assert read_snapshot(spark, path).count() == rows_visible
    assert replace_snapshot(read_snapshot(spark, path), path).count() == rows_visible


def test_missing_dataset_raises_file_not_found(spark, lake):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, lake.bronze("absent"))
    with pytest.raises(FileNotFoundError):
        stream_table(spark, lake.root, "payments")


def test_reads_pandas_nanosecond_timestamps_and_time_columns(spark, tmp_path):
    timestamps = pd.to_datetime(
        ["1969-12-31 23:59:59.999999999", "2024-03-10 02:30:00.000001999", None]
    )
    pd.DataFrame(
        {"stamp": timestamps, "closing": [time(0), time(22, 30), None]}
    ).to_parquet(tmp_path / "t.parquet")
    schema = StructType.fromDDL("stamp TIMESTAMP_NTZ, closing STRING")
    assert collect_sorted_tuples(
        read_pandas_parquet(spark, str(tmp_path), schema, ["stamp"], ["closing"])
    ) == [
        (None, None),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), "00:00:00"),
        (datetime(2024, 3, 10, 2, 30, 0, 1), "22:30:00"),
    ]


def test_append_batch_is_atomic_and_idempotent(spark, lake):
    with pytest.raises(PySparkException, match="on purpose"):
        append_batch(inject_failure(spark.range(3)), lake.root, "01")
    assert append_batch(spark.range(1), lake.root, "01")
    assert not append_batch(spark.range(9), lake.root, "01")
    assert collect_sorted_tuples(
        read_batches(spark, lake.root, spark.range(0).schema)
    ) == [(0, "01")]


def test_task_retries_do_not_change_results(spark, lake, as_if_large):
    def fail_first_attempt(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return batch

    numbered_df = with_position(
        map_batches(spark.range(0, 100, 1, 2), fail_first_attempt), ["id"]
    ).rows
    assert (
        documents.append_documents(
            map_batches(numbered_df.coalesce(2), fail_first_attempt), lake, "c", NOON
        )
        == 100
    )
    stored_df = documents.read_collection(spark, lake, "c", numbered_df.schema)
    assert collect_sorted_tuples(stored_df, "id", "position") == [
        (n, n) for n in range(100)
    ]


def test_landed_batches_round_trip_and_are_never_overwritten(spark, lake):
    folder = lake.landing("s", "e")
    schema = "id BIGINT, text STRING, nested STRUCT<x: DOUBLE>, stamp STRING"
    first_df = table(
        spark,
        schema,
        [
            (2**63 - 1, "Café\n", {"x": math.nan}, "2024-03-10 02:30:00.5"),
            (0, "", None, "?"),
        ],
    )
    second_df = table(spark, schema, [(1, None, None, "2024-04-01 00:00:00")])
    assert landing.land_batches(first_df, folder, "stamp") == ["2024_03_10_02_30_00"]
    mtimes_before = get_file_mtimes(folder)

    with pytest.raises(BatchAlreadyExistsError):
        landing.land_batches(first_df.union(second_df), folder, "stamp")
    assert get_file_mtimes(folder) == mtimes_before

    landing.land_batches(second_df, folder, "stamp")
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert collect_sorted_tuples(
        landing.read_landed(spark, folder, first_df.schema),
        "id",
        "text",
        "nested.x",
        "batch",
    ) == [
        (1, None, None, "2024_04_01_00_00_00"),
        (2**63 - 1, "Café\n", None, "2024_03_10_02_30_00"),
    ]
    assert all(
        list(json.loads(row.value)) == first_df.columns
        for row in spark.read.text(folder).collect()
    )


def test_uploads_are_read_as_whole_files_even_if_empty(spark, lake):
    folder = Path(lake.landing("s", "e"))
    landing.land_batch(spark.range(1), str(folder), NOON)
    file_contents = {
        "2024_01_01_00_00_00.json": '[\n{"a": 1}\n]',
        "2024_01_02_00_00_00.json": "",
        "notes.gz": "[]",
    }
    for name, text in file_contents.items():
        (folder / name).write_text(text)
    uploads_df = landing.inspect_uploads(landing.read_uploads(spark, lake, "s", "e"))
    paths = [f"landing/s/e/{name}" for name in file_contents]
    assert collect_sorted_tuples(uploads_df, "file_path", "state") == list(
        zip(paths, ["ok", "corrupt", "stray"])
    )


def test_documents_are_appended_as_extended_json_with_unique_ids(spark, lake):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 120_000),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    df = table(spark, "n INT, seen TIMESTAMP_NTZ", enumerate(timestamps))
    assert documents.append_documents(df, lake, "c", NOON) == 3
    assert documents.append_documents(df, lake, "c", NOON.replace(second=1)) == 3
    with pytest.raises(BatchAlreadyExistsError):
        documents.append_documents(df, lake, "c", NOON)

    stored_docs = [
        json.loads(row.doc)
        for row in documents.read_export(spark, lake.collection("c")).collect()
    ]
    assert (
        len(
            {
                bytes.fromhex(doc["_id"]["$oid"])
                for doc in stored_docs
                if len(doc["_id"]["$oid"]) == 24
            }
        )
        == 6
    )
    assert {doc["n"]: doc["seen"] for doc in stored_docs} == {
        0: {"$date": "2024-03-10T02:30:00.120Z"},
        1: {"$date": {"$numberLong": "-1000"}},
        2: None,
    }


def test_reports_are_overwritten_and_log_appends_are_idempotent_per_run(spark, lake):
    lines_df = table(spark, "line STRING", [("two\nlines",), (None,)])
    for run_name in ("monday", "monday", "tuesday"):
        reports.replace_lines(lines_df, "line", lake.report("report"))
        reports.append_lines(lines_df, "line", lake.report("log"), run_name)
    assert collect_sorted_tuples(spark.read.text(lake.report("report"))) == [
        ("two lines",)
    ]
    assert collect_sorted_tuples(spark.read.text(lake.report("log")), "batch") == [
        ("monday",),
        ("tuesday",),
    ]


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        create_scratch_dir(cluster_session, "test")


def test_intermediate_tables_are_deleted_on_release_or_context_exit(spark):
    with IntermediateTables(spark, "test") as intermediates:
        first_df = intermediates.store(spark.range(1))
        second_df = intermediates.store(spark.range(1))
        first_file, second_file = (
            Path(urlsplit(df.inputFiles()[0]).path) for df in (first_df, second_df)
        )
        intermediates.release(first_df)
        assert second_file.exists() and not first_file.exists()
    assert not second_file.exists()

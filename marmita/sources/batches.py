"""Append-only datasets with one ``batch=<name>`` partition per batch.

Batches are written atomically and are immutable. Naming a batch after its load
therefore makes the load idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from marmita.functions import json_values
from marmita.operators.profiling import content_metrics
from marmita.sources.folders import Folder
from marmita.sources.tables import empty_table

BATCH = "batch"
_PREFIX = f"{BATCH}="


class BatchAlreadyExistsError(FileExistsError):
    """Raised when a batch with the same name already exists."""


def batch_path(root: str, name: str) -> str:
    return f"{root}/{_PREFIX}{name}"


def append_batch(
    rows: DataFrame,
    root: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> bool:
    """Write ``rows`` as batch ``name`` unless it already exists. Return whether it was written."""
    target = Folder(rows.sparkSession, batch_path(root, name))
    if target.exists():
        return False
    with target.staging() as staging_dir:
        _create_writer(rows, file_format).partitionBy(*partition_by).save(
            staging_dir.path
        )
        staging_dir.move_to(target)
    return True


def append_delivery(
    rows: DataFrame, root: str, name: str, identified_by: Sequence[str] = ("*",)
) -> int:
    """Write ``rows`` as batch ``<name>.<content digest>`` and return the number of rows added.

    Appending the same rows under the same name is a no-op; different rows under that name form a new batch.
    """
    metrics = Observation()
    with Folder(rows.sparkSession, root).staging() as staging_dir:
        rows.observe(metrics, *content_metrics(*identified_by)).write.parquet(
            staging_dir.path
        )
        target = Folder(
            rows.sparkSession, batch_path(root, f"{name}.{metrics.get['digest']}")
        )
        if not metrics.get["rows"] or target.exists():
            return 0
        staging_dir.move_to(target)
    return metrics.get["rows"]


def append_batches(
    rows: DataFrame,
    root: str,
    file_format: str = "parquet",
    skip_existing: bool = False,
) -> list[str]:
    """Write every batch named in the ``batch`` column in one pass and return the names added.

    If any batch already exists, nothing is added and :class:`BatchAlreadyExistsError` is raised. With
    ``skip_existing``, only the missing batches are added, so a retry can complete an interrupted run.
    """
    dataset = Folder(rows.sparkSession, root)
    with dataset.staging() as staging_dir:
        _create_writer(rows, file_format).partitionBy(BATCH).save(staging_dir.path)
        incoming = set(staging_dir.child_names(_PREFIX))
        existing = set(dataset.child_names(_PREFIX))
        if incoming & existing and not skip_existing:
            raise BatchAlreadyExistsError(
                f"{root} already holds {', '.join(sorted(incoming & existing))}"
            )
        new_batches = sorted(incoming - existing)
        if dataset.exists():
            for name in new_batches:
                staging_dir.child(name).move_to(dataset.child(name))
        else:
            staging_dir.move_to(dataset)
    return [name.removeprefix(_PREFIX) for name in new_batches]


def read_batches(
    spark: SparkSession, root: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read all batches with an explicit schema, adding each row's batch name as ``batch``."""
    schema = StructType(list(schema.fields)).add(BATCH, "string")
    if not Folder(spark, root).exists():
        return empty_table(spark, schema)
    return spark.read.format(file_format).schema(schema).load(root)


def _create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format == "json":
        return (
            json_values.prepare_for_json(rows)
            .write.format("json")
            .options(**json_values.WRITE_OPTIONS)
        )
    return rows.write.format(file_format)

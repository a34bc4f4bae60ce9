"""Parquet datasets with crash-safe full and per-partition overwrites."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marmita.sources.folders import Folder, replacing
from marmita.sources.tables import empty_table


def replace_snapshot(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the snapshot at ``path`` with ``rows`` and read it back.

    ``rows`` may itself read from ``path``. If the write fails, the previous snapshot is left intact.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    snapshot = read_snapshot_or_empty(rows.sparkSession, path, rows.schema)
    return snapshot.select(*rows.columns) if partition_by else snapshot


def add_snapshot_version(rows: DataFrame, path: str) -> None:
    """Like :func:`replace_snapshot`, but write a new version under ``path`` and leave earlier versions in place."""
    dataset = Folder(rows.sparkSession, path)
    with dataset.staging() as staging_dir:
        rows.write.parquet(staging_dir.path)
        dataset.add_version(staging_dir)


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions whose ``partition_col`` values appear in ``rows``."""
    dataset = Folder(rows.sparkSession, path)
    with dataset.staging() as staging_dir:
        rows.write.partitionBy(partition_col).parquet(staging_dir.path)
        for name in staging_dir.child_names(f"{partition_col}="):
            dataset.child(name).replace_with(staging_dir.child(name))


def read_partitions(
    dataset: Folder,
    partition_col: str,
    schema: StructType,
    values: Iterable[object] | None = None,
) -> DataFrame:
    """Read all partitions, or those in ``values``, without ``partition_col``, even after an interrupted overwrite.

    Only the requested directories are listed. A missing dataset or partition is treated as empty.
    """
    if not dataset.exists():
        folders = []
    elif values is None:
        folders = [dataset, *dataset.set_aside()]
    else:
        folders = [
            current
            for value in values
            if (current := dataset.child(f"{partition_col}={value}").current())
        ]
    if not folders:
        return empty_table(dataset.spark, schema)
    return dataset.spark.read.schema(schema).parquet(
        *(folder.path for folder in folders), recursiveFileLookup=True
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete version of a dataset, even after an interrupted overwrite."""
    current = _resolve_current_version(Folder(spark, path))
    if current is None:
        raise FileNotFoundError(path)
    return spark.read.parquet(current.path)


def read_snapshot_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_snapshot`, but return an empty DataFrame if the dataset does not exist."""
    current = _resolve_current_version(Folder(spark, path))
    return (
        spark.read.schema(schema).parquet(current.path)
        if current
        else empty_table(spark, schema)
    )


def _resolve_current_version(dataset: Folder) -> Folder | None:
    return dataset.latest_version() or dataset.current()

"""Append-only datasets partitioned by date, in ``<label>=<date>/batch=<name>`` folders.

Reads of specific dates list and scan only those partitions. Compaction merges a partition's batches
into a few files and records the batch names, so appending a redelivered batch is still a no-op.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from marmita.sources.batches import BATCH
from marmita.sources.folders import Folder
from marmita.sources.snapshots import read_partitions

ROWS_PER_FILE = 2_000_000

_COMPACTED = "compacted"
_MERGED_NAMES = "_merged.json"
# Spark lists up to this many folders without launching a listing job.
_FEW_BATCHES = 32


@dataclass(frozen=True, eq=False)
class DatePartitionedBatches:
    """A dataset of ``schema`` rows whose partition column ``label`` comes from the nullable ``date`` expression."""

    root: Folder
    schema: StructType
    label: str
    date: Column
    sort_by: Sequence[str] = ()

    def append(self, rows: DataFrame) -> None:
        """Append the batches named in the ``batch`` column, skipping date partitions that already contain them.

        A batch is written atomically per partition, so a retry completes an interrupted append.
        """
        is_reserved = col(BATCH) == _COMPACTED
        batch_name = when(
            is_reserved, raise_error(f"No batch may be named {_COMPACTED}")
        ).otherwise(col(BATCH))
        partitioned_df = rows.withColumns(
            {self.label: self.date, BATCH: batch_name}
        ).hint("rebalance", self.label)
        with self.root.staging() as staging_dir:
            self._write(partitioned_df, staging_dir)
            if self.root.exists():
                for partition_name in staging_dir.child_names(f"{self.label}="):
                    self._add(
                        staging_dir.child(partition_name),
                        self.root.child(partition_name),
                    )
            else:
                staging_dir.move_to(self.root)

    def read(self, dates: Iterable[object] | None = None) -> DataFrame:
        """Read the partitions for ``dates``, or all partitions by default."""
        return read_partitions(self.root, self.label, self.schema, dates)

    def compact(
        self, rows_per_file: int = ROWS_PER_FILE, dates: Iterable[object] | None = None
    ) -> list[str]:
        """Compact ``dates`` (default: all) into files of about ``rows_per_file`` rows; return the dates rewritten.

        Fully compacted partitions are skipped. Each partition is replaced independently, so every row is still
        read exactly once after an interruption. Replaced folders are archived under ``_history``.
        """
        dates = (
            self.root.partition_values(self.label) if dates is None else map(str, dates)
        )
        folders = {date: self.root.child(f"{self.label}={date}") for date in dates}
        to_compact = {
            date: folder
            for date, folder in folders.items()
            if _list_uncompacted_batches(folder.current() or folder)
        }
        if not to_compact:
            return []
        rows = self.read(to_compact).withColumns(
            {self.label: self.date, BATCH: spark_partition_id()}
        )
        num_files = max(1, math.ceil(rows.count() / rows_per_file))
        repartitioned_df = rows.repartitionByRange(
            num_files, self.label, *self.sort_by, BATCH
        )
        with self.root.staging() as staging_dir:
            self._write(
                repartitioned_df.withColumn(BATCH, lit(_COMPACTED)), staging_dir
            )
            for folder in to_compact.values():
                compacted = staging_dir.child(folder.name)
                compacted.child(_MERGED_NAMES).write_text(
                    json.dumps(_list_all_batches(folder.current()))
                )
                folder.replace_with(compacted)
        return list(to_compact)

    def compact_crowded(self, dates: Iterable[object]) -> None:
        """Compact the partitions for ``dates`` that have accumulated enough uncompacted batches.

        The batch count must have grown by half since the last compaction, which limits write amplification.
        """

        def needs_compaction(date: object) -> bool:
            folder = self.root.child(f"{self.label}={date}")
            num_uncompacted = len(_list_uncompacted_batches(folder))
            return (
                num_uncompacted >= _FEW_BATCHES
                and num_uncompacted >= len(_list_compacted_batches(folder)) // 2
            )

        self.compact(dates=filter(needs_compaction, dates))

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        sorted_df = rows.sortWithinPartitions(self.label, BATCH, *self.sort_by)
        sorted_df.write.partitionBy(self.label, BATCH).parquet(folder.path)

    @staticmethod
    def _add(source_dir: Folder, target_dir: Folder) -> None:
        if existing_dir := target_dir.current():
            for batch in set(_list_uncompacted_batches(source_dir)).difference(
                _list_all_batches(existing_dir)
            ):
                source_dir.child(batch).move_to(existing_dir.child(batch))
        else:
            source_dir.move_to(target_dir)


def _list_uncompacted_batches(partition_dir: Folder) -> list[str]:
    return [
        name
        for name in partition_dir.child_names(f"{BATCH}=")
        if name != f"{BATCH}={_COMPACTED}"
    ]


def _list_compacted_batches(partition_dir: Folder) -> list[str]:
    manifest = partition_dir.child(_MERGED_NAMES)
    return json.loads(manifest.read_text()) if manifest.exists() else []


def _list_all_batches(partition_dir: Folder) -> list[str]:
    return _list_compacted_batches(partition_dir) + _list_uncompacted_batches(
        partition_dir
    )

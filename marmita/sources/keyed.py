"""Merge-on-read tables with one current row per key, supporting upserts without rewriting existing data.

Each load is reduced to one row per key and written as a new part. Readers apply the same reduction to keys
that appear in multiple parts. Size-tiered compaction merges parts of similar size, so both the part count
and write amplification grow only logarithmically with table size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null
from pyspark.sql.types import StructType

from marmita.operators.joins import fits_broadcast
from marmita.operators.profiling import observe_counts
from marmita.sources.folders import Folder, generate_version_name
from marmita.sources.snapshots import read_partitions

_PART = "part"
_PARTS_PER_MERGE = 8
_SIZE_DIGITS = 15
# Parts with fewer rows than this all belong to the smallest size tier.
_SMALL_PART_ROWS = 1000


@dataclass(frozen=True)
class KeyedTable:
    """A table that uses ``reduce`` to combine all rows for each ``key`` into one.

    ``reduce`` must be insensitive to row order and duplicates. Writing a row twice then has no effect,
    so every operation is safe to interrupt and retry.
    """

    root: Folder
    schema: StructType
    key: str
    reduce: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` without looking up existing rows."""
        self.add(self.reduce(df))

    def add(self, reduced_df: DataFrame) -> None:
        """Like :meth:`merge`, but for rows that are already unique by key."""
        self._store(reduced_df)
        while full_tier := next(
            (
                parts
                for parts in self._parts_by_size()
                if len(parts) >= _PARTS_PER_MERGE
            ),
            None,
        ):
            self._merge_parts(full_tier)

    def read(self) -> DataFrame:
        """Return the current row for each key. The largest part is not shuffled if the others are small."""
        *smaller_parts, largest_part = self.root.partition_values(_PART) or [None]
        if not smaller_parts:
            return self.versions()
        base_df = self._read([largest_part])
        changes_df = self._read(smaller_parts)
        changed_keys = changes_df.select(col(self.key).alias("_changed_key"))
        if not fits_broadcast(changed_keys):
            return self.reduce(self.versions())
        is_changed = equal_null(self.key, "_changed_key")
        outdated_df, unchanged_df = (
            base_df.join(changed_keys, is_changed, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(
            self.reduce(outdated_df.unionByName(changes_df))
        )

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return read_partitions(self.root, _PART, self.schema)

    def compact(self) -> None:
        """Merge all parts into one, so that any Parquet reader sees the current table."""
        if len(parts := self.root.partition_values(_PART)) > 1:
            self._merge_parts(parts)

    def _store(self, reduced_df: DataFrame) -> None:
        observed_df, counts = observe_counts(reduced_df.select(*self.schema.names))
        with self.root.staging() as staging_dir:
            observed_df.write.parquet(staging_dir.path)
            if row_count := counts.get["rows"]:
                staging_dir.move_to(
                    self.root.child(
                        f"{_PART}={row_count:0{_SIZE_DIGITS}d}-{generate_version_name()}"
                    )
                )

    def _merge_parts(self, parts: list[str]) -> None:
        self._store(self.reduce(self._read(parts)))
        for part in parts:
            self.root.child(f"{_PART}={part}").retire()

    def _parts_by_size(self) -> list[list[str]]:
        """Group parts into size tiers by the order of magnitude of the row count that prefixes their names."""

        def get_size_tier(part: str) -> int:
            return len(str(max(int(part[:_SIZE_DIGITS]), _SMALL_PART_ROWS - 1)))

        return [
            list(parts)
            for _, parts in groupby(self.root.partition_values(_PART), get_size_tier)
        ]

    def _read(self, parts: list[str]) -> DataFrame:
        return read_partitions(self.root, _PART, self.schema, parts)

"""Insert-only event tables for batch and streaming loads with arbitrarily late or duplicate data.

A watermark would drop late rows, and without one the streaming state on the executors would grow unbounded.
These tables keep the deduplication state in the lake instead, partitioned by day and sorted by hour.
Duplicates share an event time, so a load lists only the affected days and reads only the affected hours.

Deduplication does not depend on batch IDs. A row is inserted if its key is absent, and derived data is
recomputed for the affected hours. Replays are therefore idempotent, however the input is batched.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, floor, lit, to_date
from pyspark.sql.types import StructType

from marmita.functions.times import month_start, to_unix_millis
from marmita.operators.joins import anti_join
from marmita.sources.batches import BATCH
from marmita.sources.filed_batches import ROWS_PER_FILE, DatePartitionedBatches
from marmita.sources.folders import Folder, generate_version_name
from marmita.sources.snapshots import read_partitions, replace_partitions
from marmita.workspace import cached

MONTH = "month"

# Hours since the Unix epoch. Parquet predicate pushdown works on integers, but not on TIMESTAMP_NTZ.
_HOUR = "hour_no"
_MILLIS_PER_HOUR = 3_600_000
_MAX_PUSHDOWN_RANGES = 64


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table deduplicated on ``keys`` and partitioned by the date of the ``time`` column."""

    root: Folder
    schema: StructType
    keys: Sequence[str]
    time: str

    def record(self, df: DataFrame) -> set[int]:
        """Insert rows with new keys and return the epoch hours of all rows in ``df``, new or not.

        Keys and times must not be null, and rows with the same key must be exact duplicates.
        """
        epoch_hour = (
            floor(to_unix_millis(self.time) / _MILLIS_PER_HOUR).cast("int").alias(_HOUR)
        )
        is_first_load = not self.root.exists()
        with cached(df.select(*self.schema.names, epoch_hour)) as incoming_df:
            # Safe to collect: the set is bounded by the time range, not the row count.
            hours = set(incoming_df.agg(collect_set(_HOUR)).first()[0])
            if hours:
                new_df = anti_join(incoming_df.distinct(), self.read(hours), self.keys)
                self._batches.append(
                    new_df.withColumn(BATCH, lit(generate_version_name()))
                )
        if not is_first_load:
            self._batches.compact_crowded(_hours_to_dates(hours))
        return hours

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given ``hours``. Fall back to full days if they form too many ranges."""
        df = self._batches.read(None if hours is None else _hours_to_dates(hours))
        if (
            hours
            and len(ranges := _get_contiguous_ranges(hours)) <= _MAX_PUSHDOWN_RANGES
        ):
            df = df.filter(
                reduce(or_, (col(_HOUR).between(*bounds) for bounds in ranges))
            )
        return df.drop(_HOUR)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Compact each day's batches and return the days compacted. Days with many batches auto-compact on write."""
        return self._batches.compact(rows_per_file)

    @property
    def _batches(self) -> DatePartitionedBatches:
        schema = StructType(list(self.schema.fields)).add(_HOUR, "integer")
        return DatePartitionedBatches(
            self.root, schema, "day", to_date(self.time), sort_by=[_HOUR]
        )


@dataclass(frozen=True)
class SummaryTable:
    """A table of aggregates by the date or timestamp column ``period``, partitioned by month."""

    root: Folder
    schema: StructType
    period: str

    def refresh(
        self, totals: DataFrame, others: Mapping[str, Column] | None = None
    ) -> None:
        """Replace the periods present in ``totals``, rewriting only the affected month partitions.

        ``others`` holds column updates to apply to the remaining rows in those partitions.
        """
        month = month_start(self.period)
        with cached(totals):
            months = [
                row[0]
                for row in totals.select(month.cast("string")).distinct().collect()
            ]
            existing_df = read_partitions(self.root, MONTH, self.schema, months)
            remaining_df = existing_df.join(
                totals.select(self.period), self.period, "left_anti"
            ).withColumns(others or {})
            replace_partitions(
                totals.unionByName(remaining_df).withColumn(MONTH, month),
                self.root.path,
                MONTH,
            )

    def read(self) -> DataFrame:
        return read_partitions(self.root, MONTH, self.schema)


def expand_to_full_days(hours: Iterable[int]) -> set[int]:
    """Return all epoch hours of the days that contain ``hours``."""
    return {
        24 * day + hour for day in {hour // 24 for hour in hours} for hour in range(24)
    }


def _hours_to_dates(hours: Iterable[int]) -> list[str]:
    return [
        str(np.datetime64(day, "D")) for day in sorted({hour // 24 for hour in hours})
    ]


def _get_contiguous_ranges(hours: Iterable[int]) -> list[tuple[int, int]]:
    """Return the inclusive (start, end) bounds of each run of consecutive hours."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(hours)), lambda pair: pair[1] - pair[0])
    )
    return [(run[0][1], run[-1][1]) for run in runs]

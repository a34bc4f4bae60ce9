"""Order-dependent operations that avoid processing a whole table or a hot key in a single task.

A window partitioned by key sorts all rows of a key in one task. Here, rows are first range-partitioned
by ``(key, order)`` into slices of roughly equal size, so a hot key spans many slices. Slices are processed
independently, and state is carried between them by a summary with one or two rows per boundary. The
number of slices is at most a fixed multiple of ``spark.sql.shuffle.partitions``, which bounds everything
this module collects or broadcasts. Keys must not be null.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    expr,
    from_json,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from marmita.workspace import materialize

_SLICE = "_slice"
_INDEX = "_index"
# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID above them.
_INDEX_BITS = 33
# Windows hash-partition the slices, so many small slices are needed to balance the reducers.
_SLICES_PER_PARTITION = 16


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    size: int


def with_position(rows: DataFrame, order_by: Sequence[str]) -> NumberedRows:
    """Add ``position``, a consecutive zero-based row number in ascending ``order_by`` order."""
    sliced, _ = _partition_in_order(rows, order_by)
    sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))),
            initial=0,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), _SLICE)
    return NumberedRows(
        sliced.withColumn("position", offset + col(_INDEX)).drop(_SLICE, _INDEX),
        sum(sizes.values()),
    )


def with_running_totals(
    rows: DataFrame, key: str, order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals per key, including the current row. ``sums`` maps output names to input columns."""
    sliced = _slice_in_order(rows, [key, *order_by])
    per_slice = sliced.groupBy(key, _SLICE).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    carryover = _aggregate_preceding_slices(
        per_slice, key, {name: F.sum(name) for name in sums}
    )
    window = _cumulative_window(key)
    totals = {
        name: F.sum(zeroifnull(column)).over(window) + zeroifnull(name)
        for name, column in sums.items()
    }
    return (
        _join_slice_summary(sliced, carryover, key)
        .withColumns(totals)
        .drop(_SLICE, _INDEX)
    )


def forward_fill(
    rows: DataFrame, key: str, order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same key."""
    sliced = _slice_in_order(rows, [key, *order_by])
    last_non_null = max_by(column, when(isnotnull(column), col(_INDEX)))
    per_slice = sliced.groupBy(key, _SLICE).agg(last_non_null.alias("_carried"))
    carryover = _aggregate_preceding_slices(
        per_slice, key, {"_carried": last("_carried", ignorenulls=True)}
    )
    filled = coalesce(
        last(column, ignorenulls=True).over(_cumulative_window(key)), "_carried"
    )
    return (
        _join_slice_summary(sliced, carryover, key)
        .withColumn(column, filled)
        .drop(_SLICE, _INDEX, "_carried")
    )


def collapse_runs(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    state_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with equal ``state_cols`` into one row (gaps and islands).

    Returns the key, ``run_no`` (1-based), the state columns, ``started_at``, ``ended_at`` and the ``aggregates``
    over the run. Times come from the first ``order_by`` column, which must not be null. A run ends when the
    next one starts, and the last run has a null ``ended_at``. Comparisons are null-safe, and NaN equals NaN.
    """
    time_col = order_by[0]
    state = struct(*state_cols)
    previous_state = lag(state).over(_slice_window(key))
    has_changed = previous_state.isNotNull() & ~previous_state.eqNullSafe(state)
    flagged = _slice_in_order(rows, [key, *order_by]).withColumns(
        {
            "_changes": has_changed.cast("bigint"),
            "_next_time": lead(time_col).over(_slice_window(key)),
        }
    )
    numbered = _join_slice_summary(
        flagged, _compute_run_boundaries(flagged, key, time_col, state), key
    ).withColumns(
        {
            "run_no": coalesce("_first_run", lit(1))
            + F.sum("_changes").over(_cumulative_window(key)),
            "_next_time": coalesce("_next_time", "_next_slice_time"),
        }
    )
    runs = numbered.groupBy(key, "run_no", *state_cols)
    ended_at = when(every(isnotnull("_next_time")), F.max("_next_time"))
    return runs.agg(
        F.min(time_col).alias("started_at"), ended_at.alias("ended_at"), *aggregates
    )


def _compute_run_boundaries(
    flagged: DataFrame, key: str, time_col: str, state: Column
) -> DataFrame:
    """For keys that span slices, return each slice's first run number and the next slice's start time."""
    per_slice = flagged.groupBy(key, _SLICE).agg(
        min_by(state, _INDEX).alias("first_state"),
        max_by(state, _INDEX).alias("last_state"),
        F.min(time_col).alias("first_time"),
        F.sum("_changes").alias("changes"),
    )
    window = Window.partitionBy(key).orderBy(_SLICE)
    starts_new_run = ~lag("last_state").over(window).eqNullSafe(col("first_state"))
    run_counts = per_slice.withColumn(
        "runs", starts_new_run.cast("bigint") + col("changes")
    )
    boundaries = run_counts.select(
        key,
        _SLICE,
        (F.sum("runs").over(window) - col("changes")).alias("_first_run"),
        lead("first_time").over(window).alias("_next_slice_time"),
    )
    return boundaries.filter((col("_first_run") > 1) | isnotnull("_next_slice_time"))


def _partition_in_order(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Sort rows into one slice per partition. Return them with slice ID and index, along with the maximum index.

    Range bounds are sampled, so the result is materialized to give all downstream reads the same slices.
    The source partition ID breaks ties, which also splits large groups of equal rows.
    """
    partitioned = rows.withColumn(_SLICE, spark_partition_id()).repartitionByRange(
        *order_by, _SLICE
    )
    index_cols = {
        _SLICE: spark_partition_id(),
        _INDEX: monotonically_increasing_id() % 2**_INDEX_BITS,
    }
    indexed = partitioned.sortWithinPartitions(*order_by).withColumns(index_cols)
    observation = Observation()
    materialized = materialize(
        indexed.observe(observation, F.max(_INDEX).alias("highest")), "slices"
    )
    return materialized, observation.get["highest"] or 0


def _slice_in_order(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a slice ID and an index that orders the rows within each slice."""
    partitioned, max_index = _partition_in_order(rows, order_by)
    slice_offset = expr(f"{_INDEX} DIV {max_index // _SLICES_PER_PARTITION + 1}")
    return partitioned.withColumn(
        _SLICE, col(_SLICE) * _SLICES_PER_PARTITION + slice_offset
    )


def _aggregate_preceding_slices(
    per_slice: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """For each slice after a key's first, compute ``aggregates`` over that key's preceding slices."""
    window = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_cols = [
        aggregate.over(window).alias(name) for name, aggregate in aggregates.items()
    ]
    carryover = per_slice.select(
        key, _SLICE, count(_SLICE).over(window).alias("_earlier"), *agg_cols
    )
    return carryover.filter(col("_earlier") > 0).drop("_earlier")


def _join_slice_summary(sliced: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Broadcast-join the summary. It has at most two rows per slice, as only one key can cross each boundary."""
    return sliced.join(broadcast(summary), [key, _SLICE], "left")


def _slice_window(key: str) -> WindowSpec:
    return Window.partitionBy(key, _SLICE).orderBy(_INDEX)


def _cumulative_window(key: str) -> WindowSpec:
    return _slice_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)

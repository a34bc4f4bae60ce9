"""Deduplicate to one whole row per key.

These functions use aggregations rather than windows: each task reduces its rows to one per key before
the shuffle, so a hot key costs no more than any other. Nulls in the selected row are preserved.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, max_by, min_by, struct

from marmita.functions.columns import ColumnOrName, quoted


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *totals: Column
) -> DataFrame:
    """Keep the row with the minimum ``order_by`` per key, appending any ``totals`` aggregated over the key."""
    return _deduplicate(min_by, rows, keys, order_by, totals)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName, *totals: Column
) -> DataFrame:
    """Keep the row with the maximum ``order_by`` per key, appending any ``totals`` aggregated over the key."""
    return _deduplicate(max_by, rows, keys, order_by, totals)


def first_per_key(rows: DataFrame, key: str, order_by: str = "seq") -> DataFrame:
    """Return the earliest row for each non-null key."""
    return keep_first(rows.filter(isnotnull(key)), [key], order_by)


def last_per_key(rows: DataFrame, key: str, order_by: str = "seq") -> DataFrame:
    """Return the latest row for each non-null key."""
    return keep_last(rows.filter(isnotnull(key)), [key], order_by)


def nulls_last(*columns: str) -> Column:
    """Build a nulls-last sort key from nullable columns. A plain ``order_by`` must never be null."""
    return struct(*(part for name in columns for part in (isnull(name), name)))


def _deduplicate(
    agg_func: Callable[[Column, ColumnOrName], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    totals: Sequence[Column],
) -> DataFrame:
    values = struct(*(quoted(name) for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*map(quoted, keys)).agg(
        agg_func(values, order_by).alias("_row"), *totals
    )
    select_exprs = (
        quoted(name) if name in keys else f"_row.{quoted(name)}"
        for name in rows.columns
    )
    return deduplicated.selectExpr(
        *select_exprs, *map(quoted, deduplicated.columns[len(keys) + 1 :])
    )

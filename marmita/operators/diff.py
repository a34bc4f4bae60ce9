"""Detect changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from marmita.functions.columns import first_matching_label, quoted


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per added, removed or changed key. Keys must be unique and non-null.

    The output has the key, ``change``, the ``old`` and ``new`` rows as structs, and ``changed_columns`` in
    schema order (null unless changed). Comparisons are null-safe, and NaN equals NaN.
    """
    before = old.select(key, struct("*").alias("old"))
    after = new.select(key, struct("*").alias("new"))
    compare_cols = [name for name in new.columns if name != key and name not in ignore]
    diff_exprs = (
        when(expr(f"NOT old.{quoted(name)} <=> new.{quoted(name)}"), name)
        for name in compare_cols
    )
    in_both = isnotnull("old") & isnotnull("new")
    joined = before.join(after, key, "full").withColumn(
        "changed_columns", when(in_both, array_compact(array(*diff_exprs)))
    )
    conditions = {
        "added": isnull("old"),
        "removed": isnull("new"),
        "changed": size("changed_columns") > 0,
    }
    labelled = joined.select(
        key,
        first_matching_label(conditions).alias("change"),
        "old",
        "new",
        "changed_columns",
    )
    return labelled.filter(isnotnull("change"))

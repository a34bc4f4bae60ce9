"""Positional key assignment for shared key lists and uniformly sampled foreign keys.

Both use a dense row number as the join key, which is evenly distributed regardless of key skew. Key
lists are never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marmita.generation.draws import RandomDraws
from marmita.generation.specs import Spec
from marmita.operators.ordered import with_position
from marmita.workspace import run_in_parallel


def assign_keys_by_position(
    df: DataFrame,
    keys: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    fallback: Spec,
    seed: int,
) -> DataFrame:
    """Copy ``key_col`` from the i-th row of ``keys`` to the i-th row of ``df``, and add i as ``position``.

    Extra keys are ignored and too few raise an error. If ``keys`` is empty, ``fallback`` generates them.
    """
    tables = (df.drop(key_col), keys.select(*order_by, key_col))
    target, lookup = run_in_parallel(
        df.sparkSession, (partial(with_position, table, order_by) for table in tables)
    )
    if lookup.size == 0:
        return target.rows.withColumn(
            key_col, expr(fallback(RandomDraws(seed, key_col, "position")))
        )
    if lookup.size < target.size:
        raise ValueError(
            f"{target.size} rows need a {key_col}, but the list has only {lookup.size}"
        )
    return target.rows.join(lookup.rows.select("position", key_col), "position")


def assign_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], draws: RandomDraws
) -> DataFrame:
    """Join each row to one row of each parent table, sampled uniformly with replacement.

    Duplicate parent keys are proportionally more likely to be sampled, but never fan out ``df``.
    """
    numbering_tasks = (
        partial(with_position, parent, parent.columns) for parent in parents.values()
    )
    for name, parent in zip(parents, run_in_parallel(df.sparkSession, numbering_tasks)):
        if parent.size == 0:
            raise ValueError(f"There is no {name} to refer to")
        child_df = df.withColumn("_parent", expr(draws[name].below(parent.size)))
        df = child_df.join(
            parent.rows.withColumnRenamed("position", "_parent"), "_parent", "left"
        ).drop("_parent")
    return df

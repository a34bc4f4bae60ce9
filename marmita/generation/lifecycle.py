"""Generation of order status histories."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    timestamp_add,
)

from marmita.domain.lifecycle import MAX_STEP_MINUTES, MIN_STEP_MINUTES, STAGES
from marmita.generation import specs
from marmita.generation.draws import RandomDraws


def expand_lifecycle(orders_df: DataFrame, seed: int) -> DataFrame:
    """Explode each ``order_id`` and ``start_time`` into one row per stage, with random delays between stages.

    Adds ``stage_no`` (1-based), ``status`` and ``status_time``. Cumulative delays are computed within each
    order's row before exploding, which avoids a window function and a shuffle.
    """
    draws = RandomDraws(seed, "lifecycle", "order_id")
    delay_spec = specs.integer(MIN_STEP_MINUTES, MAX_STEP_MINUTES)
    elapsed_minutes = accumulate(
        (expr(delay_spec(draws[stage])) for stage in STAGES[1:]), initial=lit(0)
    )
    elapsed_df = orders_df.withColumn("_elapsed", array(*elapsed_minutes))
    # A non-outer explode would make Spark add an empty-array filter that recomputes every delay.
    events_df = elapsed_df.select(
        *orders_df.columns, posexplode_outer("_elapsed").alias("_stage", "_minutes")
    )
    return events_df.select(
        *orders_df.columns,
        (col("_stage") + 1).alias("stage_no"),
        get(lit(list(STAGES)), "_stage").alias("status"),
        timestamp_add("MINUTE", "_minutes", "start_time").alias("status_time"),
    )

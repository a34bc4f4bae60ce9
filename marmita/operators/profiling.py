"""Data profiling: exact column statistics, foreign key audits, and cardinality and frequency sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from marmita.functions.columns import quoted

# A sketch keeps the 2**14 smallest hashes: it is exact below that cardinality, with a 0.8% standard error above.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the error in a frequent value's count is less than 0.05% of the row count.
FREQUENT_VALUE_COUNTERS = 10_000


def observe_counts(
    df: DataFrame, /, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Count all rows, and those matching each condition, while ``df`` is written, avoiding an extra pass."""
    observation = Observation()
    condition_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        df.observe(observation, count(lit(1)).alias("rows"), *condition_counts),
        observation,
    )


def content_metrics(*columns: str) -> list[Column]:
    """Return aggregates for the row count (``rows``) and a checksum (``digest``) independent of row order."""
    hash_sum = F.sum(xxhash64(to_json(struct(*columns))).cast("decimal(38,0)"))
    return [count(lit(1)).alias("rows"), F.hex(xxhash64(hash_sum)).alias("digest")]


def profile_columns(df: DataFrame, order_by: str) -> DataFrame:
    """Return one row per column except ``order_by``, with its row count, null count and first value."""
    fields = [field for field in df.schema if field.name != order_by]

    def get_first_values(source_type: type, target_type: str) -> Column:
        values = (
            quoted(field.name) if isinstance(field.dataType, source_type) else "NULL"
            for field in fields
        )
        return min_by(
            F.expr(f"CAST(array({', '.join(values)}) AS ARRAY<{target_type}>)"),
            order_by,
        )

    summary = df.agg(
        count("*").alias("row_count"),
        array(*(count(quoted(field.name)) for field in fields)).alias("filled"),
        get_first_values(StringType, "STRING").alias("texts"),
        get_first_values(NumericType, "DOUBLE").alias("numbers"),
    )
    per_column = summary.select(
        "*", posexplode(lit([field.name for field in fields])).alias("i", "column_name")
    )
    return per_column.selectExpr(
        "column_name",
        "i + 1 AS position",
        "row_count",
        "row_count = 0 AS is_empty",
        "row_count - filled[i] AS null_count",
        "texts[i] AS first_text",
        "numbers[i] AS first_number",
    )


def audit_foreign_key(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row summary counting child rows with a null key, no parent, one parent or multiple parents.

    Both sides are aggregated to counts per key, so ``joined_rows``, the row count of an inner join, is
    computed without running the join.
    """
    child_keys = child_df.select(child_key, lit(1), lit(0))
    parent_keys = parent_df.filter(isnotnull(parent_key)).select(
        parent_key, lit(0), lit(1)
    )
    keys = child_keys.union(parent_keys).toDF("key", "children", "parents")
    per_key = keys.groupBy("key").agg(
        F.sum("children").alias("children"), F.sum("parents").alias("parents")
    )
    metrics = {
        "child_rows": "sum(children)",
        "null_rows": "sum(children) FILTER (WHERE key IS NULL)",
        "orphan_rows": "sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0)",
        "single_rows": "sum(children) FILTER (WHERE parents = 1)",
        "multiple_rows": "sum(children) FILTER (WHERE parents > 1)",
        "orphan_keys": "count(key) FILTER (WHERE parents = 0)",
        "joined_rows": "sum(children * parents)",
    }
    return per_key.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metrics.items())
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column in a single scan.

    Theta sketches depend only on the set of values, not on order, duplicates or partitioning.
    """
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            theta_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def distinct_sketch(column: str) -> Column:
    """Build a theta sketch of a column's non-null values, hashing them first because sketches skip empty strings."""
    return theta_sketch_agg(
        when(isnotnull(column), xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def estimate_hot_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find non-null values that occur in at least ``min_fraction`` of rows, using one scan and a fixed-size sketch.

    The cutoff is 25% below ``min_fraction``, so sketch error cannot cause false negatives.
    """
    cutoff = 0.75 * min_fraction
    max_hot_values = int(1 / cutoff) + 1
    num_counters = max(FREQUENT_VALUE_COUNTERS, 50 * max_hot_values)
    top_k_exprs = (
        struct(
            lit(name).alias("column_name"),
            F.expr(
                f"approx_top_k(CAST({quoted(name)} AS STRING), {max_hot_values}, {num_counters})"
            ).alias("top"),
        )
        for name in columns
    )
    summary = df.agg(count("*").alias("row_count"), array(*top_k_exprs).alias("tops"))
    value_counts = summary.select("row_count", inline("tops")).select(
        "*", inline("top")
    )
    hot_values = value_counts.filter(
        isnotnull("item") & (col("count") >= col("row_count") * cutoff)
    )
    return hot_values.selectExpr(
        "column_name", "item AS key_value", "count AS count_estimate"
    )

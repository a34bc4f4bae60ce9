"""Skew-resistant joins against lookup tables with unique keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType, StringType

from marmita.functions.columns import quoted
from marmita.operators.profiling import estimate_hot_values

# Keys on at least this fraction of sampled rows are salted, so only about 1 / HOT_KEY_THRESHOLD are ever
# collected. Milder skew is left to AQE. Sampling affects only partition balance, never the result.
HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.02
# Salts are hash-partitioned. With only one salt per reducer, some reducers would get several and others none.
_SALTS_PER_REDUCER = 4

_SALT = "_salt"
_HASHED_TYPES = NumericType | StringType


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, in which ``key`` must be unique. See :func:`lookup_all`."""
    return lookup_all(df, {key: lookup_df}, how, keys_like)


def lookup_all(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping of join key to lookup table.

    Tables whose estimated size is within the session's broadcast threshold use a regular join, which Spark
    broadcasts. For the rest, hot keys are detected from one sample of the key columns. Rows with a hot or
    null key are salted across all reducers, and only the lookup rows for hot keys are replicated.

    ``how`` is left, inner, left_semi or left_anti. If ``df`` is expensive to compute, pass a cheaper
    DataFrame to sample as ``keys_like``, such as the one it is derived from.
    """
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not fits_broadcast(lookup_df)
    ]
    hot_keys = _find_hot_keys(df if keys_like is None else keys_like, shuffle_keys)
    for key, lookup_df in lookups.items():
        df = (
            _salted_join(df, lookup_df, key, hot_keys[key], how)
            if key in hot_keys
            else df.join(lookup_df, key, how)
        )
    return df


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` whose keys are not in ``existing``. Keys must be unique and non-null on both sides."""
    return df.join(
        prefilter_by_keys(existing.select(*keys), df, keys), list(keys), "left_anti"
    ).select(*df.columns)


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``existing`` before a join, keeping at least the rows whose keys are in ``incoming``.

    Spark broadcasts the keys of a small incoming batch, so a large existing table is scanned but not shuffled.
    """
    should_prefilter = fits_broadcast(incoming.select(*keys)) and not fits_broadcast(
        existing
    )
    return (
        existing.join(incoming, list(keys), "left_semi")
        if should_prefilter
        else existing
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> dict[str, list[str]]:
    if not keys:
        return {}
    hot_values = estimate_hot_values(
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0), keys, HOT_KEY_THRESHOLD
    ).collect()
    return {
        key: [row.key_value for row in hot_values if row.column_name == key]
        for key in keys
    }


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_values: list[str], how: str
) -> DataFrame:
    num_salts = _SALTS_PER_REDUCER * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = col(key).cast("string").isin(hot_values)
    # Unlike a random salt, a hash is stable across task retries. Include the partition ID so that
    # exact duplicate rows are distributed too.
    hash_cols = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHED_TYPES)
    )
    hash_bucket = pmod(F.hash(spark_partition_id(), *hash_cols), lit(num_salts))
    salt = when(is_hot | isnull(key), hash_bucket).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = df.withColumn(_SALT, salt).join(
        lookup_df.withColumn(_SALT, lookup_salts), [key, _SALT], how
    )
    return salted.drop(_SALT)

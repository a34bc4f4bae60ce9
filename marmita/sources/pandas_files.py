"""Read Parquet files written by pandas or Arrow with time types that Spark does not support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from marmita.functions.numbers import floor_divide
from marmita.functions.times import format_clock_time, from_unix_micros


def read_pandas_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    nanosecond_cols: Sequence[str] = (),
    time_of_day_cols: Sequence[str] = (),
) -> DataFrame:
    """Read pandas or Arrow Parquet files with an explicit schema, e.g. to migrate snapshots from a pandas job.

    ``nanosecond_cols`` are converted to TIMESTAMP_NTZ, truncated to microseconds, and ``time_of_day_cols``
    are converted to ``HH:mm:ss`` strings.
    """
    conversions = {
        name: from_unix_micros(floor_divide(col(name), 1000))
        for name in nanosecond_cols
    }
    conversions |= {
        name: format_clock_time(from_unix_micros(col(name)))
        for name in time_of_day_cols
    }
    physical_fields = [
        StructField(field.name, LongType()) if field.name in conversions else field
        for field in schema
    ]
    return (
        spark.read.schema(StructType(physical_fields))
        .parquet(path)
        .withColumns(conversions)
    )

"""Read raw tables (``<name>.parquet`` files or directories) with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marmita.domain.schemas import RAW_TABLES
from marmita.sources.folders import Folder

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full raw table. Downstream filters and projections are pushed down to the scan."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Read several raw tables into a mapping keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the existing and newly arriving files of a raw table.

    A backlog is cheapest to process as one micro-batch; use ``options`` such as ``maxBytesPerTrigger`` to split it.
    """
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    if not table.exists():
        raise FileNotFoundError(table.path)
    # A streaming file source must be a directory or a glob, so match a single file with a glob.
    source = f"{data_dir}/{{{table.name}}}" if table.is_file() else table.path
    return spark.readStream.schema(RAW_TABLES[name]).options(**options).parquet(source)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )

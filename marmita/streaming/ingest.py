"""Exactly-once, append-only ingestion streams. Spark's file sink commits output and progress together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marmita.functions.tiers import Tiers
from marmita.lake import Lake
from marmita.plans.quotes import ASSET, THREE_TIERS, parse_quotes
from marmita.streaming.running import start

QUOTES = "quotes"

_QUOTE_SCHEMA = "response_id BIGINT, fetched_at TIMESTAMP_NTZ, usd DOUBLE, change DOUBLE, tier STRING"


def ingest_to_bronze(
    records: DataFrame, lake: Lake, table: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream of landed records, unchanged, to a bronze dataset."""
    writer = records.writeStream.format("parquet").option("path", lake.bronze(table))
    return start(writer, lake.progress(f"bronze_{table}"), trigger_interval)


def classify_quotes(
    responses: DataFrame,
    lake: Lake,
    asset: str = ASSET,
    tiers: Tiers = THREE_TIERS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the price of each incoming quote to the silver ``quotes`` table, partitioned by tier."""
    quotes = (
        parse_quotes(responses, asset)
        .drop("asset")
        .withColumn("tier", tiers.label("usd"))
    )
    writer = (
        quotes.writeStream.format("parquet")
        .partitionBy("tier")
        .option("path", lake.silver(QUOTES))
    )
    return start(writer, lake.progress(QUOTES), trigger_interval)


def read_classified_quotes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quotes committed so far by :func:`classify_quotes`."""
    return spark.read.schema(_QUOTE_SCHEMA).parquet(lake.silver(QUOTES))

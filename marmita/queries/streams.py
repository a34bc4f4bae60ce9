"""Streaming queries that process all currently available files.

When rerun with the same ``lake``, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from marmita.lake import Lake
from marmita.sources.tables import read_table, stream_table
from marmita.streaming import ingest, orders, statuses


def stream_quotes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Classify incoming bitcoin quotes, store them by tier and return all stored quotes."""
    lake = lake or Lake.scratch(spark)
    ingest.classify_quotes(
        stream_table(spark, data_dir, "feed_responses"), lake
    ).awaitTermination()
    return ingest.read_classified_quotes(spark, lake)


def stream_dedup_status(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse, deduplicate and store status events, then return all stored events."""
    lake = lake or Lake.scratch(spark)
    statuses.store_new_events(
        stream_table(spark, data_dir, "order_status"), lake
    ).awaitTermination()
    return statuses.get_event_table(spark, lake).read()


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return open orders with no status update for more than 15 minutes."""
    lake = lake or Lake.scratch(spark)
    statuses.track_orders(
        stream_table(spark, data_dir, "order_status"), lake
    ).awaitTermination()
    return statuses.get_stalled_orders(spark, lake)


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate order counts and revenue by clock hour and restaurant city."""
    lake = lake or Lake.scratch(spark)
    order_stream = stream_table(spark, data_dir, "food_orders")
    restaurants = read_table(spark, data_dir, "restaurants")
    orders.aggregate_hourly_orders(order_stream, restaurants, lake).awaitTermination()
    return orders.read_hourly_totals(spark, lake)


def stream_order_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Match orders to payments made within the following hour using a stream-stream join."""
    lake = lake or Lake.scratch(spark)
    order_stream = stream_table(spark, data_dir, "food_orders")
    payment_stream = stream_table(spark, data_dir, "payments")
    orders.join_orders_with_payments(
        order_stream, payment_stream, lake
    ).awaitTermination()
    return orders.paid_orders(spark, lake)

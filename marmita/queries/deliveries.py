"""Reports on how orders move through their lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from marmita.plans import deliveries
from marmita.sources.tables import read_table, read_tables


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order's status history against the nine expected stages, spaced 5 to 15 minutes apart."""
    return deliveries.audit_lifecycles(read_table(spark, data_dir, "order_status"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long orders stay in each stage, grouped by the courier's vehicle type."""
    return deliveries.stage_durations(
        *read_tables(spark, data_dir, "order_status", "food_orders", "drivers").values()
    )


def driver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivery, count the overlapping deliveries by the same courier."""
    return deliveries.count_courier_overlaps(
        *read_tables(spark, data_dir, "order_status", "food_orders").values()
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time per month."""
    return deliveries.estimate_delivery_percentiles(
        read_table(spark, data_dir, "order_status")
    )

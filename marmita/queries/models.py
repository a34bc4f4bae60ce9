"""Queries that train the models on the first nine months of 2024 and score later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marmita.lake import Lake
from marmita.models import delivery_time, payment_failure, recommendations, zones
from marmita.sources.tables import read_table, read_tables

TRAINING_CUTOFF = datetime(2024, 10, 1)


def delivery_zones(
    spark: SparkSession, data_dir: str, zone_count: int = 12, seed: int = 42
) -> DataFrame:
    """Cluster customer home locations into delivery zones and return each with its zone and centroid."""
    return zones.cluster_delivery_zones(
        read_table(spark, data_dir, "customer_profiles"), zone_count, seed
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual and predicted delivery time for each order on or after ``cutoff``."""
    tables = read_tables(
        spark, data_dir, "food_orders", "order_status", "restaurants", "drivers"
    )
    predictions, _ = delivery_time.backtest(tables, lake or Lake.scratch(spark), cutoff)
    return predictions


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual outcome and predicted failure probability for each settled payment on or after ``cutoff``."""
    payments = read_table(spark, data_dir, "payments")
    predictions, _ = payment_failure.backtest(
        payments, lake or Lake.scratch(spark), cutoff
    )
    return predictions


def restaurant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five restaurants per buyer, excluding those the buyer ordered from before ``cutoff``."""
    buyer_recommendations, _ = recommendations.recommend_restaurants(
        read_table(spark, data_dir, "food_orders"), cutoff
    )
    return buyer_recommendations

"""Queries that build the silver tables."""

from pyspark.sql import DataFrame, SparkSession

from marmita.lake import Lake
from marmita.operators.shaping import union_by_name
from marmita.plans import menus, silver
from marmita.plans.exports import filter_collection
from marmita.sources.tables import read_table
from marmita.workspace import materialize


def silver_users(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver users table with the latest typed record for each user."""
    return silver.build_silver_users(
        read_table(spark, data_dir, "app_users"), lake or Lake.scratch(spark)
    ).rows


def silver_payments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver payments table with the latest typed record for each payment in the document export."""
    docs = filter_collection(read_table(spark, data_dir, "collection_docs"), "payments")
    return silver.build_silver_payments(docs, lake or Lake.scratch(spark)).rows


def silver_customers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver customers table with each customer's latest record, flattened and without sensitive fields."""
    return silver.build_silver_customers(
        read_table(spark, data_dir, "customer_profiles"), lake or Lake.scratch(spark)
    )


def silver_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver orders table and return each order once; quarantined orders have a ``reject_reason``."""
    published, _ = silver.silver_orders(
        read_table(spark, data_dir, "food_orders"), lake or Lake.scratch(spark)
    )
    return union_by_name(published).select(*silver.ORDER_COLUMNS, "reject_reason")


def replay_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Repair quarantined orders and return all orders with their original and current reject reasons."""
    lake = lake or Lake.scratch(spark)
    initial, _ = silver.silver_orders(read_table(spark, data_dir, "food_orders"), lake)
    first_reasons = materialize(
        initial.quarantined.selectExpr("order_id", "reject_reason AS first_reason"),
        "reasons",
    )
    statuses, payments = (
        read_table(spark, data_dir, name) for name in ("order_status", "payments")
    )
    orders = union_by_name(silver.replay_quarantine(statuses, payments, lake)).join(
        first_reasons, "order_id", "left"
    )
    return orders.select(
        "order_id", "ordered_at", "amount_cents", "first_reason", "reject_reason"
    )


def menu_price_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each menu item's price and availability."""
    return menus.build_price_history(
        read_table(spark, data_dir, "menu_items"), lake or Lake.scratch(spark)
    )

"""Order fact table and aggregate queries."""

from pyspark.sql import DataFrame, SparkSession

from marmita.lake import Lake
from marmita.plans import menus, orders
from marmita.sources.tables import read_table, read_tables


def order_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the denormalized order fact table with buyer, restaurant, menu item, driver and payment attributes."""
    table_names = (
        "food_orders",
        "app_users",
        "restaurants",
        "menu_items",
        "drivers",
        "payments",
    )
    return orders.order_fact(
        read_tables(spark, data_dir, *table_names), lake or Lake.scratch(spark)
    )


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first order month."""
    return orders.compute_buyer_retention(_read_orders(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments, flagging unmatched rows, shared or unsettled payments and amount mismatches."""
    return orders.reconcile_payments(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "payments")
    )


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the menu price and availability known as of its order time."""
    return menus.price_as_of_order(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "menu_items")
    )


def flag_black_friday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders placed on the last Friday of November."""
    return orders.flag_black_friday(_read_orders(spark, data_dir))


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order totals by trading day (starting at 09:00), or by hour on Black Friday."""
    return orders.aggregate_by_business_period(_read_orders(spark, data_dir))


def restaurant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, buyer count and revenue per restaurant, with rolling seven-day revenue."""
    return orders.restaurant_daily_revenue(_read_orders(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by order count for each city and month."""
    return orders.top_restaurants(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "restaurants")
    )


def approx_monthly_buyers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per restaurant from stored sketches."""
    return orders.estimate_monthly_buyers(
        orders.store_buyer_sketches(
            _read_orders(spark, data_dir), lake or Lake.scratch(spark)
        )
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_orders")

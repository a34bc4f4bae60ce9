"""Queries that scan and reshape a single table."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marmita.domain.contracts import RESTAURANTS
from marmita.functions.json_values import to_json_records
from marmita.lake import Lake
from marmita.operators import contracts, shaping
from marmita.operators.dedup import keep_first
from marmita.operators.hooks import map_batches
from marmita.plans.elt import PREVIEW_ROWS
from marmita.sources.snapshots import read_snapshot, replace_snapshot
from marmita.sources.tables import read_table


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full payments dataset using the schema stored in its Parquet files."""
    return read_snapshot(spark, f"{data_dir}/payments.parquet")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's ID and foreign keys without reading any other columns."""
    keys = (
        "order_id",
        "user_id",
        "restaurant_cnpj",
        "menu_id",
        "driver_license_number",
        "payment_id",
    )
    return shaping.project(read_table(spark, data_dir, "food_orders"), *keys)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the users' ID arrays and access times, which the warehouse does not need."""
    return read_table(spark, data_dir, "app_users").drop("user_id", "last_access_time")


def limit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten driver rows in input order as a deterministic preview."""
    return read_table(spark, data_dir, "drivers").orderBy("seq").limit(PREVIEW_ROWS)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw restaurant columns to their declared types; invalid values become null."""
    return contracts.coerce_types(
        read_table(spark, data_dir, "restaurants"), RESTAURANTS.types_only()
    )


def temporal_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format response log timestamps as ISO strings for consumers without a timezone-naive timestamp type."""
    return shaping.temporal_to_text(read_table(spark, data_dir, "feed_responses"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate menu items by ``menu_id``, keeping the first row in input order."""
    menu_items = keep_first(
        read_table(spark, data_dir, "menu_items"), ["menu_id"], "seq"
    )
    return shaping.reorder_columns(menu_items, first=["menu_id"])


def derive_identity(
    spark: SparkSession, data_dir: str, mail_domain: str = "mail.example"
) -> DataFrame:
    """Derive a username and email address from each user's first and last name."""
    users = shaping.with_identity(read_table(spark, data_dir, "app_users"), mail_domain)
    return users.select("seq", "uuid", "username", "email")


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each nested customer record as one line of JSON, including null fields."""
    return to_json_records(
        read_table(spark, data_dir, "customer_profiles"), beside=["seq"]
    )


def transform_batches(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Add a doubled payment amount and drop the batch timestamp in a Python hook; write and return the result."""

    def double_amount(batch: pa.RecordBatch) -> pa.RecordBatch:
        doubled = batch.append_column("new_column", pc.multiply(batch["amount"], 2))
        return doubled.drop_columns("dt_current_timestamp")

    payments = read_table(spark, data_dir, "payments")
    schema = payments.drop("dt_current_timestamp").schema.add("new_column", "double")
    path = (lake or Lake.scratch(spark)).silver("transformed_payments")
    return replace_snapshot(map_batches(payments, double_amount, schema), path)

"""Synthetic test data sized to the lake: each generated table matches the row count of a real table.

Results are flattened, with the ``user_id`` array serialized to a ``user_ids`` string, so any tool can display them.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from marmita.domain.schemas import BATCH_TIMESTAMP_COLUMN
from marmita.functions.times import parse_timestamp
from marmita.generation import enrichment, keys, lifecycle, specs, tables
from marmita.generation.draws import RandomDraws
from marmita.lake import Lake
from marmita.operators.shaping import array_to_text, flatten, project, reorder_columns
from marmita.plans import sampling, seeding
from marmita.plans.orders import deduplicate_orders
from marmita.sources.tables import read_table, read_tables

SEED = 42
BATCH_TIME = datetime(2024, 12, 31, 12)
ENRICHMENT_TIME = datetime(2024, 12, 31, 12, 0, 10, 999_999)

EXAMPLE_COLUMNS = {
    "int_value": specs.integer(0, 10_000),
    "pick": specs.one_of(["a", "b", "c", "d"]),
    "child": specs.text("{pick}{suffix}", suffix=specs.integer(1, 2)),
    "shifted": specs.offset_from("int_value", 8, 14),
    "flag": specs.bernoulli(0.85),
    "amount": specs.decimal_between(0.0, 99.99, decimals=2),
    "uuid": specs.uuid4,
    "code": specs.pattern("??######"),
    "moment": specs.timestamp_between(
        datetime(2024, 1, 1), datetime(2024, 12, 31, 23, 59, 59)
    ),
}

# Maps each order foreign key to the raw table and column it is sampled from.
ORDER_PARENTS = {
    "user_id": ("app_users", "cpf"),
    "restaurant_cnpj": ("restaurants", "cnpj"),
    "menu_id": ("menu_items", "menu_id"),
    "driver_license_number": ("drivers", "license_number"),
    "payment_id": ("payments", "uuid"),
}


def synthesize(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    columns: specs.Specs = EXAMPLE_COLUMNS,
) -> DataFrame:
    """Generate a table from column specifications, with the same row count as the orders table."""
    return specs.generate_table(
        spark, "example", columns, _size(spark, data_dir, "food_orders"), seed
    )


def gen_users(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic users."""
    return _generate_synthetic_table(
        spark, data_dir, "app_users", tables.users(BATCH_TIME), seed
    )


def gen_customers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic customers with employment, address, card and subscription details."""
    return _generate_synthetic_table(
        spark, data_dir, "customer_profiles", tables.customers(BATCH_TIME), seed
    )


def gen_credit_cards(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one synthetic credit card per user."""
    return _generate_synthetic_table(
        spark, data_dir, "app_users", tables.credit_cards(BATCH_TIME), seed
    )


def gen_drivers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic drivers."""
    return _generate_synthetic_table(
        spark, data_dir, "drivers", tables.drivers(BATCH_TIME), seed
    )


def gen_restaurants(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic restaurants."""
    return _generate_synthetic_table(
        spark, data_dir, "restaurants", tables.restaurants(BATCH_TIME), seed
    )


def gen_menu(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic menu items."""
    return _generate_synthetic_table(
        spark, data_dir, "menu_items", tables.menu(BATCH_TIME), seed
    )


def gen_payments(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate synthetic payments."""
    return _generate_synthetic_table(
        spark, data_dir, "payments", tables.payments(BATCH_TIME), seed
    )


def gen_merchants(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one synthetic merchant per restaurant, with a closing time 8 to 14 hours after opening."""
    return _generate_synthetic_table(
        spark, data_dir, "restaurants", tables.merchants(BATCH_TIME), seed
    )


def gen_merchant_contracts(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate one synthetic merchant contract per restaurant, with a sub-category valid for its category."""
    return _generate_synthetic_table(
        spark, data_dir, "restaurants", tables.merchant_contracts(BATCH_TIME), seed
    )


def gen_orders(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one synthetic order per payment, with all five foreign keys referencing rows in the raw tables."""
    parents = {
        key: read_table(spark, data_dir, name).select(column)
        for key, (name, column) in ORDER_PARENTS.items()
    }
    return tables.orders_for(
        parents, _size(spark, data_dir, "payments"), seed, BATCH_TIME
    )


def stamp_batch(
    spark: SparkSession, data_dir: str, batch_time: datetime = ENRICHMENT_TIME
) -> DataFrame:
    """Overwrite the batch timestamp of every payment with ``batch_time``."""
    return enrichment.add_batch_timestamp(
        read_table(spark, data_dir, "payments"), batch_time
    )


def assign_cpf(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Replace each driver's CPF with a random valid CPF."""
    return enrichment.assign(
        read_table(spark, data_dir, "drivers"), "seq", seed, cpf=enrichment.CPF
    )


def assign_cnpj(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Replace each restaurant's CNPJ with a random valid CNPJ."""
    return enrichment.assign(
        read_table(spark, data_dir, "restaurants"), "seq", seed, cnpj=enrichment.CNPJ
    )


def assign_user_ids(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign 100 random IDs to each user row."""
    users = enrichment.assign(
        read_table(spark, data_dir, "app_users"),
        "seq",
        seed,
        user_id=enrichment.USER_IDS,
    )
    return array_to_text(users.select("seq", "uuid", "user_id"), "user_id", "user_ids")


def enrich_batch(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Enrich menu items with a shared batch timestamp and random user IDs, CPFs and CNPJs."""
    menu_items = enrichment.enrich(
        read_table(spark, data_dir, "menu_items"), "seq", seed, ENRICHMENT_TIME
    )
    flat_items = array_to_text(menu_items, "user_id", "user_ids")
    return flat_items.select(
        "seq", "menu_id", "item_name", "user_ids", BATCH_TIMESTAMP_COLUMN, "cpf", "cnpj"
    )


def zip_keys(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each customer the CPF of the user at the same row position, with both tables in input order."""
    customers = read_table(spark, data_dir, "customer_profiles").select("seq", "uid")
    zipped = keys.assign_keys_by_position(
        customers,
        read_table(spark, data_dir, "app_users"),
        "cpf",
        ["seq"],
        enrichment.CPF,
        seed,
    )
    return zipped.select("seq", "uid", "position", "cpf")


def assign_foreign_keys(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each order a driver sampled uniformly from the rows with a non-null license number."""
    licensed_drivers = read_table(spark, data_dir, "drivers").filter(
        isnotnull("license_number")
    )
    driver_keys = project(
        licensed_drivers, driver_seq="seq", driver_license_number="license_number"
    )
    orders = deduplicate_orders(read_table(spark, data_dir, "food_orders"))
    return keys.assign_foreign_keys(
        orders, {"courier": driver_keys}, RandomDraws(seed, "assignment", "order_id")
    )


def expand_lifecycle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate nine status events per order, starting at its batch timestamp."""
    orders = deduplicate_orders(
        read_table(spark, data_dir, "food_orders"),
        parse_timestamp(BATCH_TIMESTAMP_COLUMN).alias("start_time"),
    )
    events = lifecycle.expand_lifecycle(orders, seed)
    return events.select("order_id", "stage_no", "status", "start_time", "status_time")


def linked_sample(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Sample a ``fraction`` of buyers and return their orders, each with counts of its related rows in the sample."""
    raw_tables = read_tables(
        spark, data_dir, "food_orders", "app_users", "order_status", "payments"
    )
    output_dir = (lake or Lake.scratch(spark)).gold("linked_sample")
    return sampling.count_linked_rows(
        sampling.write_linked_sample(raw_tables, output_dir, fraction, seed)
    )


def seed_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, seed: int = SEED
) -> DataFrame:
    """Write eleven related tables to the landing zone as one JSON batch, then audit the written files."""
    lake = lake or Lake.scratch(spark)
    seeding.seed_target(
        spark, "landing", lake, _size(spark, data_dir, "app_users"), seed, BATCH_TIME
    )
    return seeding.audit_landed_batch(spark, lake, BATCH_TIME)


def seed_documents(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    runs: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Append ``runs`` batches of users and payments with matching CPFs to two collections, then read them back."""
    lake = lake or Lake.scratch(spark)
    rows_per_run = math.ceil(_size(spark, data_dir, "app_users") / runs)
    seeding.seed_documents(spark, lake, runs, rows_per_run, seed, BATCH_TIME)
    return seeding.read_seeded_documents(spark, lake, runs, BATCH_TIME)


def _size(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).count()


def _generate_synthetic_table(
    spark: SparkSession, data_dir: str, real_table: str, table: tables.Table, seed: int
) -> DataFrame:
    df = flatten(table.generate(spark, _size(spark, data_dir, real_table), seed))
    if "user_id" in df.columns:
        df = array_to_text(df, "user_id", "user_ids")
    return reorder_columns(df, last=[BATCH_TIMESTAMP_COLUMN])

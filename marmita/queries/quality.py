"""Data profiling and quality checks for the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marmita.domain.contracts import RELATIONAL_TABLES
from marmita.domain.schemas import BATCH_TIMESTAMP_COLUMN
from marmita.lake import Lake
from marmita.operators.dedup import last_per_key
from marmita.operators.diff import diff_snapshots
from marmita.operators.shaping import union_with_source
from marmita.plans import identities, quality
from marmita.sources.tables import read_table, read_tables
from marmita.workspace import run_in_parallel


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw drivers and restaurants: row count, null count and first-record value."""
    return quality.profile_extracts(read_tables(spark, data_dir, *RELATIONAL_TABLES))


def enforce_contract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split the raw drivers and restaurants into valid and rejected rows and return all contract violations.

    The batch timestamp is excluded because it is loader metadata, not part of the source contract.
    """
    lake = lake or Lake.scratch(spark)
    checks = {
        name: partial(
            quality.enforce_contract,
            read_table(spark, data_dir, name),
            contract.without(BATCH_TIMESTAMP_COLUMN),
            lake,
        )
        for name, contract in RELATIONAL_TABLES.items()
    }
    return union_with_source(dict(zip(checks, run_in_parallel(spark, checks.values()))))


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CPF and CNPJ in the master tables and normalize the valid ones."""
    tables = read_tables(
        spark, data_dir, "app_users", "customer_profiles", "drivers", "restaurants"
    )
    return quality.validate_tax_ids(tables)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphan keys and join fan-out for each foreign key relationship."""
    table_names = {
        name
        for child, _, parent, _ in quality.FOREIGN_KEYS.values()
        for name in (child, parent)
    }
    return quality.audit_foreign_keys(read_tables(spark, data_dir, *table_names))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the key columns of the large tables."""
    return quality.profile_keys(read_tables(spark, data_dir, *quality.KEY_COLUMNS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their table's rows, with approximate counts."""
    return quality.find_hot_keys(
        read_tables(spark, data_dir, *quality.SKEW_PRONE_COLUMNS)
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: str = "2024-07-01"
) -> DataFrame:
    """Return restaurants inserted or updated by batches on or after ``since``, with their changed columns."""
    restaurants = read_table(spark, data_dir, "restaurants")
    key = "restaurant_id"
    old_snapshot = last_per_key(
        restaurants.filter(col(BATCH_TIMESTAMP_COLUMN) < since), key
    )
    new_snapshot = last_per_key(restaurants, key)
    return diff_snapshots(
        old_snapshot, new_snapshot, key, ignore=["seq", BATCH_TIMESTAMP_COLUMN]
    ).selectExpr(
        key,
        "change",
        "old.seq AS old_seq",
        "new.seq AS new_seq",
        "array_join(changed_columns, ',') AS changed_columns",
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user, customer and driver records connected by shared CPFs or phone numbers."""
    return identities.cluster_identities(
        read_tables(spark, data_dir, "app_users", "customer_profiles", "drivers")
    )

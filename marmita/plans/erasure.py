"""Erase data subjects from the bronze tables by CPF, cascading to their orders, status events and payments.

The job replaces the table snapshots, so readers no longer see the erased rows. Like every job, it never deletes
files from earlier runs. Instead it reports the folders that still hold stale copies, and the erasure is
permanent only once the lake's owner has purged them.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, struct

from marmita.functions.text import normalize_identifier
from marmita.lake import Lake
from marmita.operators.joins import lookup
from marmita.sources import warehouse
from marmita.sources.folders import Folder
from marmita.sources.snapshots import read_snapshot, replace_snapshot
from marmita.workspace import IntermediateTables

# Each table precedes the tables used to locate its rows, so a rerun after an interruption can still resolve every key.
LINKED_TABLES = (
    "payments",
    "order_status",
    "food_orders",
    "app_users",
    "drivers",
    "customer_profiles",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """The number of rows this run deleted per table, and the paths that may still contain erased rows."""

    deleted: Mapping[str, int]
    to_purge: Sequence[str]


def erase_persons(subjects: DataFrame, lake: Lake) -> ErasureReport:
    """Erase each ``cpf`` in ``subjects`` from :data:`LINKED_TABLES`. No other job may write to bronze concurrently.

    CPFs are compared by digits only; nulls and placeholders never match. A payment is retained if a remaining
    order also references it. Tables with no matching rows are not rewritten, and warehouse tables are synced
    to their snapshots. Landing files, quarantined records and derived tables are not covered.
    """
    spark = subjects.sparkSession
    tables = {name: read_snapshot(spark, lake.bronze(name)) for name in LINKED_TABLES}
    cpf = normalize_identifier("cpf")
    buyer_cpf = normalize_identifier("user_id")
    with IntermediateTables(spark, "erasure") as intermediates:
        subject_cpfs = intermediates.store(
            subjects.select(cpf.alias("key")).dropna().distinct()
        )
        orders = tables["food_orders"].select(
            buyer_cpf.alias("key"), "order_id", "payment_id"
        )
        flagged_orders = lookup(
            orders, subject_cpfs.withColumn("goes", lit(True)), "key"
        )
        flagged_orders = intermediates.store(
            flagged_orders.drop("key").fillna({"goes": False})
        )
        order_ids = (
            flagged_orders.filter("goes")
            .select(col("order_id").alias("key"))
            .distinct()
        )
        flagged_payments = flagged_orders.groupBy(col("payment_id").alias("key")).agg(
            every("goes").alias("goes")
        )
        delete_specs = {
            "payments": (
                col("uuid"),
                intermediates.store(flagged_payments.filter("goes").select("key")),
            ),
            "order_status": (col("order_id"), intermediates.store(order_ids)),
            "food_orders": (buyer_cpf, subject_cpfs),
        }
        deleted_counts = {
            name: _erase_rows(
                df, *delete_specs.get(name, (cpf, subject_cpfs)), lake.bronze(name)
            )
            for name, df in tables.items()
        }
    for name in LINKED_TABLES:
        warehouse.follow_snapshot(spark, lake, name)
    report = ErasureReport(deleted_counts, earlier_copies(spark, lake))
    log.info("Rows erased: %s", deleted_counts)
    if report.to_purge:
        log.warning(
            "The erasure is not final until these are deleted: %s",
            ", ".join(report.to_purge),
        )
    return report


def earlier_copies(spark: SparkSession, lake: Lake) -> list[str]:
    """List stale versions of :data:`LINKED_TABLES` and folders orphaned by killed jobs. No reader needs these."""
    stale_paths = set()
    for name in LINKED_TABLES:
        folders = *Folder(
            spark, lake.bronze(name)
        ).earlier_copies(), *warehouse.earlier_copies(spark, lake, name)
        stale_paths.update(folder.path for folder in folders)
    return sorted(stale_paths)


def _erase_rows(df: DataFrame, key: Column, keys_to_erase: DataFrame, path: str) -> int:
    """Delete matching rows from the snapshot and return their count. The initial count scans only the key column."""
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    deleted_count = lookup(
        keyed.select("key"), keys_to_erase, "key", "left_semi"
    ).count()
    if deleted_count:
        replace_snapshot(
            lookup(keyed, keys_to_erase, "key", "left_anti").select("row.*"), path
        )
    return deleted_count

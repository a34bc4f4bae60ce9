"""Silver tables: one typed, current row per business key. Invalid rows are quarantined."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    right,
    when,
)

from marmita.domain.schemas import PAYMENT_DOCUMENT, BATCH_TIMESTAMP_COLUMN
from marmita.functions.columns import first_matching_label
from marmita.functions.numbers import to_cents
from marmita.functions.text import extract_digits
from marmita.functions.times import (
    month_start,
    parse_date,
    parse_iso_timestamp,
    parse_timestamp,
)
from marmita.lake import Lake
from marmita.operators.dedup import keep_last, last_per_key
from marmita.operators.joins import anti_join, lookup, prefilter_by_keys
from marmita.operators.profiling import observe_counts
from marmita.plans.deliveries import get_stage_times
from marmita.plans.orders import with_order_time
from marmita.sources.documents import parse_documents
from marmita.sources.folders import Folder
from marmita.sources.snapshots import (
    read_snapshot,
    read_snapshot_or_empty,
    replace_snapshot,
)
from marmita.workspace import IntermediateTables, cached, run_in_parallel

log = logging.getLogger(__name__)

ORDER_FOREIGN_KEYS = (
    "user_cpf",
    "restaurant_cnpj",
    "menu_id",
    "driver_license_number",
    "payment_uuid",
)
ORDER_COLUMNS = ("order_id", *ORDER_FOREIGN_KEYS, "ordered_at", "amount_cents")


class PublishResult(NamedTuple):
    """A stored silver table and its quarantine table."""

    rows: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class OrderCounts:
    """Row counts for an orders load, where ``read = repeated + accepted + rejected``."""

    read: int
    repeated: int
    accepted: int
    rejected: int


def publish(
    accepted: DataFrame,
    rejected: DataFrame,
    lake: Lake,
    table: str,
    partition_by: Sequence[str] = (),
) -> PublishResult:
    """Replace a silver table and its quarantine table."""
    writes = (
        partial(replace_snapshot, accepted, lake.silver(table), partition_by),
        partial(replace_snapshot, rejected, lake.quarantine(table)),
    )
    return PublishResult(*run_in_parallel(accepted.sparkSession, writes))


def build_silver_users(users: DataFrame, lake: Lake) -> PublishResult:
    """Publish the latest row per user ``uuid``, with parsed dates and a version count."""
    versions = users.drop("user_id").filter(isnotnull("uuid"))
    latest = keep_last(
        versions, ["uuid"], "seq", count("*").alias("version_count")
    ).select(
        "uuid",
        "seq",
        "version_count",
        "first_name",
        "last_name",
        parse_date("date_birth").alias("date_birth"),
        "city",
        "country",
        "company_name",
        "job",
        "phone_number",
        parse_iso_timestamp("last_access_time").alias("last_access_time"),
        "time_zone",
        parse_timestamp(BATCH_TIMESTAMP_COLUMN).alias("batch_time"),
        "cpf",
    )
    return publish(
        latest,
        users.filter(isnull("uuid")).withColumn("reason", lit("null_key")),
        lake,
        "users",
    )


def build_silver_payments(docs: DataFrame, lake: Lake) -> PublishResult:
    """Publish the latest exported document per payment ``uuid``. ``docs`` must have ``seq`` and ``doc`` columns."""
    fields = {
        name: data_type
        for name, data_type in PAYMENT_DOCUMENT.items()
        if name not in ("user_id", BATCH_TIMESTAMP_COLUMN)
    }
    has_null_key = isnull("uuid")
    typed = parse_documents(docs, fields, kept=["seq", "doc"])
    with cached(typed.withColumn("doc", when(has_null_key, col("doc")))) as parsed:
        latest = last_per_key(parsed.drop("doc", "parsed"), "uuid").select(
            "uuid",
            "seq",
            "payment_id",
            "order_id",
            to_cents("amount").alias("amount_cents"),
            "currency",
            "payment_method",
            parse_timestamp("payment_date").alias("paid_at"),
            "status",
            "cpf",
        )
        reason = when(col("parsed"), "null_key").otherwise("not_an_object")
        return publish(
            latest,
            parsed.filter(has_null_key).select("seq", "doc", reason.alias("reason")),
            lake,
            "payments",
        )


def build_silver_customers(profiles: DataFrame, lake: Lake) -> DataFrame:
    """Flatten customer profiles and store the latest row per ``uid``.

    Passwords and insurance numbers are never read, and card numbers are truncated to their last four digits
    before the shuffle, so none of these secrets is written to shuffle files.
    """
    last_four = right(extract_digits("credit_card.cc_number"), lit(4))
    redacted = profiles.select(
        "seq",
        "uid",
        "id",
        "first_name",
        "last_name",
        "email",
        parse_date("date_of_birth").alias("date_of_birth"),
        "cpf",
        "employment.title",
        "address.city",
        "address.state",
        "address.country",
        "address.coordinates.lat",
        "address.coordinates.lng",
        "subscription.plan",
        "subscription.status",
        "subscription.term",
        when(length(last_four) == 4, last_four).alias("card_last4"),
    )
    return replace_snapshot(
        last_per_key(redacted, "uid").drop("seq"), lake.silver("customers")
    )


def silver_orders(orders: DataFrame, lake: Lake) -> tuple[PublishResult, OrderCounts]:
    """Publish typed, deduplicated orders, partitioned by month.

    Invalid orders are quarantined with their raw values and a reject reason. Validation runs before
    deduplication, so each of the two writes shuffles only its own rows.
    """
    renamed = orders.withColumnsRenamed(
        {"user_id": "user_cpf", "payment_id": "payment_uuid"}
    )
    typed = with_order_time(renamed).withColumn(
        "amount_cents", to_cents("total_amount")
    )
    validated = _with_reject_reason(typed)
    accepted, accepted_metrics = observe_counts(
        validated.filter(isnull("reject_reason")).select(*ORDER_COLUMNS).distinct()
    )
    rejected, rejected_metrics = observe_counts(
        validated.filter(isnotnull("reject_reason")).distinct()
    )
    with_month = accepted.withColumn("order_month", month_start("ordered_at"))
    published = publish(with_month, rejected, lake, "orders", ["order_month"])

    num_read = orders.count()
    num_accepted = accepted_metrics.get["rows"]
    num_rejected = rejected_metrics.get["rows"]
    counts = OrderCounts(
        num_read,
        repeated=num_read - num_accepted - num_rejected,
        accepted=num_accepted,
        rejected=num_rejected,
    )
    log.info("%s", counts)
    return published, counts


def replay_quarantine(
    statuses: DataFrame, payments: DataFrame, lake: Lake
) -> PublishResult:
    """Repair quarantined orders from the status and payment feeds, and move those that are now valid to silver.

    A missing order time is backfilled from the first ``Order Placed`` event, and a missing or negative amount
    from the payment. Only orders not already in silver are appended, and the quarantine is rewritten afterwards,
    so rerunning after an interruption leaves every order in exactly one of the two tables.
    """
    spark = statuses.sparkSession
    path = lake.silver("orders")
    quarantined = read_snapshot(spark, lake.quarantine("orders"))
    undated = quarantined.filter(isnull("ordered_at"))
    placed_times = get_stage_times(
        prefilter_by_keys(statuses, undated, ["order_id"]),
        {"placed_at": "Order Placed"},
    )
    paid_amounts = payments.select(
        col("uuid").alias("payment_uuid"), to_cents("amount").alias("paid_cents")
    )
    paid_amounts = prefilter_by_keys(
        paid_amounts.filter("paid_cents >= 0"), quarantined, ["payment_uuid"]
    ).distinct()
    valid_cents = when(col("amount_cents") >= 0, col("amount_cents"))
    repairs = {
        "ordered_at": coalesce("ordered_at", "placed_at"),
        "amount_cents": coalesce(valid_cents, "paid_cents", "amount_cents"),
    }
    enriched = lookup(quarantined, paid_amounts, "payment_uuid").join(
        placed_times, "order_id", "left"
    )
    with IntermediateTables(spark, "repairs") as intermediates:
        validated = intermediates.store(
            _with_reject_reason(enriched.withColumns(repairs)).select(
                *quarantined.columns
            )
        )
        accepted = validated.filter(isnull("reject_reason")).select(*ORDER_COLUMNS)
        accepted = accepted.withColumn("order_month", month_start("ordered_at"))
        new_orders = anti_join(
            accepted, read_snapshot_or_empty(spark, path, accepted.schema), ["order_id"]
        )
        new_orders.write.mode("append").partitionBy("order_month").parquet(
            Folder(spark, path).current().path
        )
        remaining = replace_snapshot(
            validated.filter(isnotnull("reject_reason")), lake.quarantine("orders")
        )
    return PublishResult(
        read_snapshot_or_empty(spark, path, accepted.schema), remaining
    )


def _with_reject_reason(orders: DataFrame) -> DataFrame:
    """Set ``reject_reason`` to the first validation rule that a typed order fails, or null if it is valid."""
    reject_conditions = {
        "bad_date": isnull("ordered_at"),
        "bad_amount": isnull("amount_cents") | (col("amount_cents") < 0),
        "missing_key": greatest(*map(isnull, ORDER_FOREIGN_KEYS)),
    }
    return orders.withColumn("reject_reason", first_matching_label(reject_conditions))

"""Streaming jobs for orders and payments.

Rows can be weeks late and duplicates can arrive at any time, so these jobs keep their state in
deduplicated lake tables rather than in a watermarked state store.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marmita.functions.times import hour_start, minutes_between
from marmita.lake import Lake
from marmita.operators.joins import lookup
from marmita.operators.shaping import project, union_with_source
from marmita.plans.orders import (
    prepare_dimension,
    get_dated_orders,
    get_dated_payments,
    order_totals,
)
from marmita.sources.folders import Folder
from marmita.sources.ledger import DeduplicatedTable, SummaryTable
from marmita.streaming.running import start
from marmita.workspace import cached, run_in_parallel

HOURLY_ORDERS = "hourly_orders"
PAID_ORDERS = "paid_orders"
PAYMENT_WINDOW_MINUTES = 60

_HOURLY_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, city STRING, order_count BIGINT, total_cents BIGINT"
)
_PAID_ORDER_SCHEMA = """
    order_id STRING, payment_uuid STRING, ordered_at TIMESTAMP_NTZ, paid_at TIMESTAMP_NTZ,
    total_amount DOUBLE, paid_amount DOUBLE, payment_status STRING"""


def aggregate_hourly_orders(
    orders: DataFrame,
    restaurants: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate order count and revenue by clock hour and restaurant city."""
    spark = orders.sparkSession
    cities = prepare_dimension(restaurants, "cnpj", "restaurant_cnpj", "city")
    order_stream = get_dated_orders(orders).select(
        "order_id", "ordered_at", "restaurant_cnpj", "cents"
    )
    order_table = DeduplicatedTable(
        Folder(spark, lake.silver("counted_orders")),
        order_stream.schema,
        ["order_id"],
        "ordered_at",
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_orders = order_table.read(order_table.record(batch_df))
        orders_with_city = lookup(
            affected_orders.drop("order_id"), cities, "restaurant_cnpj"
        )
        hourly_groups = orders_with_city.groupBy(
            hour_start("ordered_at").alias("hour_start"), "city"
        )
        _get_hourly_summary_table(spark, lake).refresh(
            hourly_groups.agg(*order_totals())
        )

    return start(
        order_stream.writeStream.foreachBatch(aggregate_batch),
        lake.progress(HOURLY_ORDERS),
        trigger_interval,
    )


def read_hourly_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the totals computed so far by :func:`aggregate_hourly_orders`."""
    return _get_hourly_summary_table(spark, lake).read()


def join_orders_with_payments(
    orders: DataFrame,
    payments: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each order paid within an hour of being placed, as soon as both records have arrived.

    Each side of a micro-batch is joined only to the hours of the other side that overlap the payment window.
    """
    spark, payment_stream = orders.sparkSession, get_dated_payments(payments)
    order_stream = project(
        get_dated_orders(orders),
        "order_id",
        "ordered_at",
        "total_amount",
        payment_uuid="payment_id",
    )
    payment_stream = project(
        payment_stream,
        "paid_at",
        payment_uuid="uuid",
        paid_amount="amount",
        payment_status="status",
    )
    order_table = DeduplicatedTable(
        Folder(spark, lake.silver("payable_orders")),
        order_stream.schema,
        ["order_id"],
        "ordered_at",
    )
    payment_table = DeduplicatedTable(
        Folder(spark, lake.silver("received_payments")),
        payment_stream.schema,
        ["payment_uuid"],
        "paid_at",
    )
    hour_offsets = range(math.ceil(PAYMENT_WINDOW_MINUTES / 60) + 1)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_orders = batch_df.filter(col("side") == "orders").select(
                *order_stream.columns
            )
            new_payments = batch_df.filter(col("side") == "payments").select(
                *payment_stream.columns
            )
            writes = partial(order_table.record, new_orders), partial(
                payment_table.record, new_payments
            )
            order_hours, payment_hours = run_in_parallel(batch_df.sparkSession, writes)
            later_payments = payment_table.read(
                {hour + offset for hour in order_hours for offset in hour_offsets}
            )
            earlier_orders = order_table.read(
                {hour - offset for hour in payment_hours for offset in hour_offsets}
            )
            matched_df = _join_within_payment_window(
                new_orders, later_payments
            ).unionByName(
                _join_within_payment_window(earlier_orders, new_payments.distinct())
            )
            _get_paid_orders_table(spark, lake).record(matched_df)

    combined_stream = union_with_source(
        {"orders": order_stream, "payments": payment_stream}, "side"
    )
    return start(
        combined_stream.writeStream.foreachBatch(join_batch),
        lake.progress(PAID_ORDERS),
        trigger_interval,
    )


def paid_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the orders matched so far by :func:`join_orders_with_payments`."""
    return _get_paid_orders_table(spark, lake).read()


def _join_within_payment_window(orders: DataFrame, payments: DataFrame) -> DataFrame:
    delay = minutes_between("ordered_at", "paid_at")
    return lookup(orders, payments, "payment_uuid", "inner").filter(
        delay.between(0, PAYMENT_WINDOW_MINUTES)
    )


def _get_hourly_summary_table(spark: SparkSession, lake: Lake) -> SummaryTable:
    return SummaryTable(
        Folder(spark, lake.gold(HOURLY_ORDERS)),
        StructType.fromDDL(_HOURLY_SCHEMA),
        "hour_start",
    )


def _get_paid_orders_table(spark: SparkSession, lake: Lake) -> DeduplicatedTable:
    return DeduplicatedTable(
        Folder(spark, lake.silver(PAID_ORDERS)),
        StructType.fromDDL(_PAID_ORDER_SCHEMA),
        ["order_id"],
        "ordered_at",
    )

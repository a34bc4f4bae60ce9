"""Streaming jobs for order status events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marmita.domain.lifecycle import CLOSING_STATUSES, MAX_STEP_MINUTES
from marmita.functions.times import minutes_between
from marmita.lake import Lake
from marmita.plans.deliveries import status_events, with_event_time
from marmita.sources.batches import append_delivery
from marmita.sources.folders import Folder
from marmita.sources.keyed import KeyedTable
from marmita.sources.ledger import DeduplicatedTable
from marmita.streaming.running import start
from marmita.workspace import run_in_parallel

STATUS_EVENTS = "status_events"
ORDER_STATES = "order_states"

_EVENT_SCHEMA = "order_id STRING, status STRING, status_time TIMESTAMP_NTZ"
_STATE_SCHEMA = (
    "order_id STRING, last_status STRING, last_time TIMESTAMP_NTZ, is_closed BOOLEAN"
)


def store_new_events(
    statuses: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append events, however late they arrive, and quarantine invalid rows."""
    event_table = get_event_table(statuses.sparkSession, lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = (
            when(isnull("status"), "null_status").otherwise("bad_time").alias("reason")
        )
        invalid_df = (
            with_event_time(batch_df)
            .filter(isnull("event_time"))
            .select(*batch_df.columns, reason)
        )
        writes = (
            partial(event_table.record, status_events(batch_df)),
            partial(
                append_delivery,
                invalid_df,
                lake.quarantine(STATUS_EVENTS),
                f"{batch_id:010d}",
            ),
        )
        run_in_parallel(batch_df.sparkSession, writes)

    return start(
        statuses.writeStream.foreachBatch(write_batch),
        lake.progress(STATUS_EVENTS),
        trigger_interval,
    )


def get_event_table(spark: SparkSession, lake: Lake) -> DeduplicatedTable:
    """Return the table that :func:`store_new_events` writes to."""
    schema = StructType.fromDDL(_EVENT_SCHEMA)
    return DeduplicatedTable(
        Folder(spark, lake.silver(STATUS_EVENTS)), schema, schema.names, "status_time"
    )


def track_orders(
    statuses: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each order's latest event and whether the order is closed.

    An order must stay closed however late its earlier events arrive, so its state can never be evicted.
    State is therefore kept in the lake, not on the executors, and each micro-batch upserts only its own orders.
    """
    events = status_events(statuses).toDF("order_id", "last_status", "last_time")
    events = events.withColumn(
        "is_closed", col("last_status").isin(list(CLOSING_STATUSES))
    )
    state_table = _get_order_state_table(statuses.sparkSession, lake)
    writer = events.writeStream.foreachBatch(
        lambda batch_df, batch_id: state_table.merge(batch_df)
    )
    return start(writer, lake.progress(ORDER_STATES), trigger_interval)


def get_stalled_orders(
    spark: SparkSession, lake: Lake, max_idle_minutes: int = MAX_STEP_MINUTES
) -> DataFrame:
    """Return open orders idle for more than ``max_idle_minutes`` as of the stream's latest event time."""
    state_table = _get_order_state_table(spark, lake)
    max_event_time = state_table.versions().agg(F.max("last_time")).scalar()
    open_orders = (
        state_table.read()
        .filter(~col("is_closed"))
        .withColumn("idle", minutes_between("last_time", max_event_time))
    )
    stalled_orders = open_orders.filter(col("idle") > max_idle_minutes)
    return stalled_orders.select(
        "order_id", "last_status", "last_time", floor("idle").alias("idle_minutes")
    )


def _get_order_state_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    return KeyedTable(
        Folder(spark, lake.gold(ORDER_STATES)),
        StructType.fromDDL(_STATE_SCHEMA),
        "order_id",
        _reduce_order_states,
    )


def _reduce_order_states(events: DataFrame) -> DataFrame:
    """Reduce events or earlier states to one state per order. Row order and duplicates do not affect the result."""
    latest = F.max(struct("last_time", "last_status")).alias("latest")
    states = events.groupBy("order_id").agg(
        latest, bool_or("is_closed").alias("is_closed")
    )
    return states.select(
        "order_id", "latest.last_status", "latest.last_time", "is_closed"
    )

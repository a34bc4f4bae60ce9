"""Order and courier metrics derived from status events.

Events can be late, duplicated and heavily skewed towards a single ``order_id``. Every job here
first aggregates them to a few values per order, and none sorts an order's events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    percentile_approx,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from marmita.domain.lifecycle import MAX_STEP_MINUTES, MIN_STEP_MINUTES, STAGES
from marmita.functions.columns import evaluate_once
from marmita.functions.times import minutes_between, month_start, parse_timestamp
from marmita.lake import Lake
from marmita.operators.joins import lookup
from marmita.operators.temporal import count_overlaps
from marmita.plans.orders import prepare_dimension, deduplicate_orders
from marmita.sources.folders import Folder
from marmita.sources.keyed import KeyedTable

LICENCE = "driver_license_number"

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def with_event_time(statuses: DataFrame) -> DataFrame:
    """Add ``event_time``: the parsed ``status_time``, or null if parsing fails or ``status`` is null."""
    return evaluate_once(
        statuses,
        "event_time",
        when(isnotnull("status"), parse_timestamp("status_time")),
    )


def status_events(statuses: DataFrame) -> DataFrame:
    """Return rows with a status and a valid ``status_time``, parsed as a timestamp. Supports streaming input."""
    events = with_event_time(statuses).filter(isnotnull("event_time"))
    return events.selectExpr("order_id", "status", "event_time AS status_time")


def get_stage_times(statuses: DataFrame, stages: Mapping[str, str]) -> DataFrame:
    """Return the earliest valid timestamp of each stage per order. ``stages`` maps column names to statuses."""
    stage_events = statuses.filter(col("status").isin(list(stages.values())))
    parsed = stage_events.select(
        "order_id", "status", parse_timestamp("status_time").alias("time")
    )
    min_times = (
        F.min(when(col("status") == stage, col("time"))).alias(name)
        for name, stage in stages.items()
    )
    return parsed.groupBy("order_id").agg(*min_times)


def compute_delivery_minutes(statuses: DataFrame) -> DataFrame:
    """Return ``placed_at`` and the delivery duration in ``minutes`` for orders with a positive duration."""
    stage_times = get_stage_times(
        statuses, {"placed_at": "Order Placed", "delivered_at": "Delivered"}
    )
    delivered = stage_times.filter("placed_at < delivered_at")
    return delivered.select(
        "order_id",
        "placed_at",
        minutes_between("placed_at", "delivered_at").alias("minutes"),
    )


def merge_order_status(statuses: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a batch of events into the current order status table and return the table.

    The latest event is kept. Ties resolve to the later stage, and a status outside the lifecycle takes
    precedence over any stage. Each stored row is treated as another event, so earlier batches are never
    reread and the merge is idempotent and independent of batch order.
    """
    updates = status_events(statuses).withColumn("first_time", col("status_time"))
    folder = Folder(statuses.sparkSession, lake.silver("order_status"))
    status_table = KeyedTable(folder, updates.schema, "order_id", _get_current_status)
    status_table.merge(updates)
    return status_table.read()


def audit_lifecycles(statuses: DataFrame) -> DataFrame:
    """Check each order's history for missing lifecycle stages, extra events and out-of-range stage durations."""
    events = (
        _parse_stage_events(statuses)
        .groupBy("order_id", "stage_no", "time")
        .agg(count("*").alias("copies"))
    )
    orders = events.groupBy("order_id").agg(
        _earliest_per_stage().alias("times"),
        count("time").alias("events"),
        F.sum(when(isnull("time"), col("copies")).otherwise(0)).alias("unusable_rows"),
    )
    stages_seen = size(array_compact("times"))
    missing_stages = F.filter(
        lit(list(STAGES)), lambda _, index: isnull(get("times", index))
    )
    out_of_range = F.filter(
        _stage_duration_minutes("times"),
        lambda minutes: ~minutes.between(MIN_STEP_MINUTES, MAX_STEP_MINUTES),
    )
    audited = orders.select(
        "order_id",
        stages_seen.alias("stages_seen"),
        (col("events") - stages_seen).alias("extra_events"),
        "unusable_rows",
        get(missing_stages, 0).alias("first_missing"),
        size(out_of_range).alias("bad_gaps"),
    )
    return audited.selectExpr(
        "*",
        "first_missing IS NULL AND extra_events + unusable_rows + bad_gaps = 0 AS conforms",
    )


def stage_durations(
    statuses: DataFrame, orders: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate the time spent in each stage by courier vehicle type. Negative durations are excluded."""
    stage_times = (
        _parse_stage_events(statuses)
        .groupBy("order_id")
        .agg(_earliest_per_stage().alias("times"))
    )
    couriers = prepare_dimension(drivers, "license_number", LICENCE, "vehicle_type")
    order_vehicles = deduplicate_orders(
        lookup(orders.select("order_id", LICENCE), couriers, LICENCE, "inner"),
        "vehicle_type",
    )
    durations = stage_times.join(order_vehicles, "order_id", "left").select(
        "vehicle_type",
        posexplode(_stage_duration_minutes("times")).alias("index", "minutes"),
    )
    return (
        durations.filter("minutes >= 0")
        .groupBy("vehicle_type", get(lit(list(STAGES)), "index").alias("stage"))
        .agg(
            count("*").alias("order_count"),
            avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
            count_if(col("minutes") > MAX_STEP_MINUTES).alias("slow_count"),
        )
    )


def count_courier_overlaps(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """For each trip from pickup to delivery, count the overlapping trips by the same courier."""
    stage_times = get_stage_times(
        statuses, {"picked_up_at": "Picked Up", "delivered_at": "Delivered"}
    )
    trips = stage_times.filter("picked_up_at < delivered_at").join(
        deduplicate_orders(orders, LICENCE).dropna(), "order_id"
    )
    overlaps = count_overlaps(
        trips, "order_id", LICENCE, "picked_up_at", "delivered_at"
    )
    return overlaps.withColumnRenamed("open_at_start", "load_at_pickup")


def estimate_delivery_percentiles(
    statuses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly delivery time percentiles using mergeable, fixed-size sketches."""
    estimates = percentile_approx(
        "minutes", [rank / 100 for rank in percentiles], _PERCENTILE_ACCURACY
    )
    percentile_cols = (
        estimates[index].alias(f"p{rank}_minutes")
        for index, rank in enumerate(percentiles)
    )
    by_month = compute_delivery_minutes(statuses).groupBy(
        month_start("placed_at").alias("order_month")
    )
    return by_month.agg(count("*").alias("order_count"), *percentile_cols)


def _stage_no() -> Column:
    """Return the 1-based position of ``status`` in the lifecycle, or null if it is not a lifecycle stage."""
    return nullifzero(array_position(lit(list(STAGES)), col("status")))


def _parse_stage_events(statuses: DataFrame) -> DataFrame:
    """Derive ``stage_no`` and ``time`` per row. ``time`` is null for invalid timestamps and non-lifecycle statuses."""
    stage_events = statuses.withColumn("stage_no", _stage_no())
    event_time = when(isnotnull("stage_no"), parse_timestamp("status_time"))
    return stage_events.select("order_id", "stage_no", event_time.alias("time"))


def _earliest_per_stage() -> Column:
    """Aggregate the earliest ``time`` of each ``stage_no`` into an array in lifecycle order."""
    return array(
        *(
            expr(f"min(if(stage_no = {stage_no}, time, NULL))")
            for stage_no in range(1, len(STAGES) + 1)
        )
    )


def _stage_duration_minutes(times_col: str) -> Column:
    """Return the minutes between consecutive stages, with null where either timestamp is missing."""
    return zip_with(
        F.slice(times_col, 1, len(STAGES) - 1),
        F.slice(times_col, 2, len(STAGES) - 1),
        minutes_between,
    )


def _get_current_status(events: DataFrame) -> DataFrame:
    precedence = coalesce(_stage_no(), lit(len(STAGES) + 1))
    merged = events.groupBy("order_id").agg(
        F.max(struct("status_time", precedence, "status")).alias("latest"),
        F.min("first_time").alias("first_time"),
    )
    return merged.select(
        "order_id", "latest.status", "latest.status_time", "first_time"
    )

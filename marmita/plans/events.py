"""End-to-end pipeline in one job: deduplicate app events, load them, and report from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from marmita.functions.numbers import sum_cents, to_cents
from marmita.functions.tiers import Tiers
from marmita.lake import Lake
from marmita.operators.dedup import keep_first, nulls_last
from marmita.sources.snapshots import add_snapshot_version
from marmita.sources.warehouse import load_snapshot

VALUE_TIERS = Tiers({"high": 72, "medium": 40}, lowest="low")


def get_first_daily_events(events: DataFrame) -> DataFrame:
    """Return the first event per user, event type and day. Ties are broken on all remaining columns."""
    dated_events = events.withColumn("day", to_date("ts"))
    sort_order = nulls_last("ts", "event_id", "value", "props")
    return keep_first(dated_events, ["user_id", "event_type", "day"], sort_order).drop(
        "day"
    )


def aggregate_first_events_by_tier(
    events: DataFrame, lake: Lake, tiers: Tiers = VALUE_TIERS
) -> DataFrame:
    """Write the first daily events to bronze, load them into the warehouse, and aggregate by value tier."""
    add_snapshot_version(get_first_daily_events(events), lake.bronze("events"))
    warehouse_events = load_snapshot(
        events.sparkSession, lake.bronze("events"), lake, "events"
    )
    by_tier = warehouse_events.groupBy(tiers.label("value").alias("tier"))
    return by_tier.agg(
        count("*").alias("event_count"),
        sum_cents(to_cents("value")).alias("total_cents"),
    )

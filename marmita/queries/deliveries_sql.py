"""DuckDB SQL reference queries for :mod:`marmita.queries.deliveries`."""

from marmita.queries import duckdb_sql as sql

_STAGE_TIMES = f"""(
    SELECT order_id, status, list_position({sql.STAGE_LIST}, status) AS stage_no,
           min(event_time) AS reached_at, count(DISTINCT event_time) AS events
    FROM {sql.STATUS_EVENTS}
    WHERE status IN {sql.STAGE_LIST}
    GROUP BY ALL)"""

_STAGE_INTERVALS = f"""(
    SELECT this.*, {sql.minutes("this.reached_at", "next.reached_at")} AS minutes
    FROM {_STAGE_TIMES} AS this
    LEFT JOIN {_STAGE_TIMES} AS next ON next.order_id = this.order_id AND next.stage_no = this.stage_no + 1)"""

DELIVERY_MINUTES = f"""
SELECT order_id, placed_at, {sql.minutes("placed_at", "delivered_at")} AS minutes
FROM (
    SELECT order_id,
           min(event_time) FILTER (status = 'Order Placed') AS placed_at,
           min(event_time) FILTER (status = 'Delivered') AS delivered_at
    FROM {sql.STATUS_EVENTS}
    GROUP BY order_id)
WHERE minutes > 0
"""

LIFECYCLE_AUDIT = f"""
WITH orders AS (
    SELECT order_id, count(*) FILTER (
        status IS NULL OR status NOT IN {sql.STAGE_LIST} OR {sql.timestamp("status_time")} IS NULL
    ) AS unusable_rows
    FROM order_status
    GROUP BY order_id
), audited AS (
    SELECT order_id, unusable_rows, list(status) FILTER (status IS NOT NULL) AS seen,
           count(status)::INTEGER AS stages_seen,
           coalesce(sum(events - 1), 0)::BIGINT AS extra_events,
           (count(*) FILTER (minutes NOT BETWEEN 5 AND 15))::INTEGER AS bad_gaps
    FROM orders LEFT JOIN {_STAGE_INTERVALS} USING (order_id)
    GROUP BY ALL
)
SELECT order_id, stages_seen, extra_events, unusable_rows,
       list_filter({sql.STAGE_LIST}, lambda stage: list_contains(seen, stage) IS NOT TRUE)[1] AS first_missing,
       bad_gaps,
       stages_seen = 9 AND extra_events = 0 AND unusable_rows = 0 AND bad_gaps = 0 AS conforms
FROM audited
"""

STAGE_DURATIONS = f"""
SELECT vehicle_type, status AS stage, count(*) AS order_count, avg(minutes) AS mean_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (minutes > 15) AS slow_count
FROM {_STAGE_INTERVALS}
LEFT JOIN {sql.DISTINCT_ORDERS} USING (order_id)
LEFT JOIN {sql.first_rows("drivers", "license_number")} ON license_number = driver_license_number
WHERE minutes >= 0
GROUP BY ALL
"""

DRIVER_OVERLAPS = f"""
WITH trips AS (
    SELECT order_id, driver_license_number,
           min(event_time) FILTER (status = 'Picked Up') AS picked_up_at,
           min(event_time) FILTER (status = 'Delivered') AS delivered_at
    FROM {sql.DISTINCT_ORDERS} JOIN {sql.STATUS_EVENTS} USING (order_id)
    GROUP BY ALL
    HAVING picked_up_at < delivered_at
)
SELECT trip.*, count(*) - 1 AS overlap_count,
       count(*) FILTER (other.picked_up_at <= trip.picked_up_at) AS load_at_pickup
FROM trips AS trip
JOIN trips AS other ON other.driver_license_number = trip.driver_license_number
    AND other.picked_up_at < trip.delivered_at AND other.delivered_at > trip.picked_up_at
GROUP BY ALL
"""

"""DuckDB SQL queries that reproduce the final results of :mod:`marmita.queries.streams`."""

from marmita.queries import duckdb_sql as sql
from marmita.queries.feeds_sql import BITCOIN_QUOTES, THREE_TIERS

STREAM_QUOTES = f"SELECT response_id, fetched_at, usd, change, {THREE_TIERS} AS tier FROM {BITCOIN_QUOTES}"

STREAM_DEDUP_STATUS = f"SELECT DISTINCT order_id, status, event_time AS status_time FROM {sql.STATUS_EVENTS}"

STREAM_STALLED_ORDERS = f"""
WITH orders AS (
    SELECT order_id, last(status ORDER BY event_time, status) AS last_status, max(event_time) AS last_time,
           bool_or(status IN ('Completed', 'Cancelled')) AS is_closed,
           {sql.minutes("max(event_time)", "max(max(event_time)) OVER ()")} AS idle
    FROM {sql.STATUS_EVENTS}
    GROUP BY order_id
)
SELECT order_id, last_status, last_time, floor(idle)::BIGINT AS idle_minutes
FROM orders
WHERE NOT is_closed AND idle > 15
"""

STREAM_HOURLY_ORDERS = f"""
SELECT date_trunc('hour', ordered_at) AS hour_start, city, count(*) AS order_count,
       {sql.total_cents("total_amount")} AS total_cents
FROM {sql.DATED_ORDERS} LEFT JOIN {sql.first_rows("restaurants", "cnpj")} ON cnpj = restaurant_cnpj
GROUP BY ALL
"""

STREAM_ORDER_PAYMENTS = f"""
SELECT o.order_id, uuid AS payment_uuid, ordered_at, paid_at, total_amount, amount AS paid_amount,
       status AS payment_status
FROM {sql.DATED_ORDERS} AS o
JOIN (SELECT DISTINCT *, {sql.timestamp("payment_date")} AS paid_at FROM payments) ON uuid = o.payment_id
WHERE paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 60 MINUTE
"""

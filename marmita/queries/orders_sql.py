"""DuckDB SQL equivalents of the queries in :mod:`marmita.queries.orders`."""

from marmita.queries import duckdb_sql as sql


def _is_black_friday(day: str) -> str:
    return (
        f"(dayname({day}) = 'Friday' AND month({day}) = 11 AND month({day} + 7) = 12)"
    )


ORDER_FACT = f"""
SELECT o.order_id, {sql.timestamp("order_date")} AS ordered_at, total_amount,
       u.uuid AS user_uuid, u.city AS user_city,
       r.name AS restaurant_name, r.city AS restaurant_city, cuisine_type,
       item_name, price AS item_price, driver_id, vehicle_type,
       payment_method, p.status AS payment_status, amount AS paid_amount,
       list_count([u.seq, r.seq, m.seq, d.seq, p.payment_id])::INTEGER AS parents_found
FROM {sql.DISTINCT_ORDERS} AS o
LEFT JOIN {sql.first_rows("app_users", "cpf")} AS u ON u.cpf = o.user_id
LEFT JOIN {sql.first_rows("restaurants", "cnpj")} AS r ON r.cnpj = o.restaurant_cnpj
LEFT JOIN {sql.first_rows("menu_items", "menu_id")} AS m ON m.menu_id = o.menu_id
LEFT JOIN {sql.first_rows("drivers", "license_number")} AS d ON d.license_number = o.driver_license_number
LEFT JOIN (SELECT DISTINCT * FROM payments) AS p ON p.uuid = o.payment_id
"""

PAYMENT_RECONCILIATION = f"""
SELECT o.order_id, coalesce(o.payment_id, p.uuid) AS payment_uuid,
       {sql.cents("total_amount")} AS order_cents, {sql.cents("amount")} AS paid_cents,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN p.uuid IS NULL THEN 'no_payment'
            WHEN count(*) OVER (PARTITION BY p.uuid) > 1 THEN 'shared_payment'
            WHEN status IS DISTINCT FROM 'Completed' THEN 'not_completed'
            WHEN order_cents IS NULL OR paid_cents IS NULL THEN 'amount_unknown'
            WHEN order_cents <> paid_cents THEN 'amount_differs'
            ELSE 'ok' END AS verdict
FROM {sql.DISTINCT_ORDERS} AS o FULL JOIN (SELECT DISTINCT * FROM payments) AS p ON p.uuid = o.payment_id
"""

ORDER_PRICE_AS_OF = f"""
SELECT order_id, o.menu_id, ordered_at, seq AS menu_seq, price, availability, known_since
FROM (SELECT *, {sql.timestamp("order_date")} AS ordered_at FROM {sql.DISTINCT_ORDERS}) AS o
LEFT JOIN (SELECT *, {sql.timestamp("dt_current_timestamp")} AS known_since FROM menu_items) AS m
    ON m.menu_id = o.menu_id AND known_since <= ordered_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY known_since DESC, seq DESC) = 1
"""

FLAG_BLACK_FRIDAY = f"""
SELECT order_id, ({sql.timestamp("order_date")})::DATE AS order_day,
       {_is_black_friday("order_day")} AS is_black_friday
FROM {sql.DISTINCT_ORDERS}
"""

CALENDAR_BUCKETS = f"""
WITH placed AS (
    SELECT *, (ordered_at - INTERVAL 9 HOUR)::DATE AS trading_day FROM {sql.DATED_ORDERS}
)
SELECT CASE WHEN NOT {_is_black_friday("trading_day")} THEN trading_day + INTERVAL 9 HOUR
            WHEN ordered_at::DATE = trading_day THEN date_trunc('hour', ordered_at)
            ELSE trading_day + INTERVAL 24 HOUR END AS bucket_start,
       CASE WHEN {_is_black_friday("trading_day")} AND ordered_at::DATE = trading_day
            THEN date_trunc('hour', ordered_at) + INTERVAL 1 HOUR
            ELSE trading_day + INTERVAL 33 HOUR END AS bucket_end,
       count(*) AS order_count, {sql.total_cents("total_amount")} AS total_cents
FROM placed
GROUP BY ALL
"""

RESTAURANT_DAILY_REVENUE = f"""
SELECT *, (sum(total_cents) OVER week)::BIGINT AS week_cents
FROM (
    SELECT restaurant_cnpj, ordered_at::DATE AS order_day, count(*) AS order_count,
           count(DISTINCT user_id) AS buyer_count, {sql.total_cents("total_amount")} AS total_cents
    FROM {sql.DATED_ORDERS}
    WHERE restaurant_cnpj IS NOT NULL
    GROUP BY ALL)
WINDOW week AS (PARTITION BY restaurant_cnpj ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING)
"""

TOP_RESTAURANTS = f"""
SELECT city, order_month,
       row_number() OVER (PARTITION BY city, order_month ORDER BY order_count DESC, cnpj)::INTEGER AS place,
       cnpj, name, order_count,
       order_count / sum(order_count) OVER (PARTITION BY city, order_month) AS order_share
FROM (
    SELECT city, date_trunc('month', ordered_at)::DATE AS order_month, cnpj, name, count(*) AS order_count
    FROM {sql.DATED_ORDERS} JOIN {sql.first_rows("restaurants", "cnpj")} ON cnpj = restaurant_cnpj
    WHERE city IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 3
"""

BUYER_RETENTION = f"""
WITH placed AS (
    SELECT user_id, date_trunc('month', ordered_at)::DATE AS month,
           min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM {sql.DATED_ORDERS}
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_buyers, count(*) AS order_count, active_buyers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

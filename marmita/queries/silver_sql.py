"""DuckDB SQL equivalents of the queries in :mod:`marmita.queries.silver`."""

from marmita.queries import duckdb_sql as sql
from marmita.queries.documents_sql import PAYMENT_DOCUMENTS

SILVER_USERS = f"""
SELECT uuid, seq, version_count, first_name, last_name, {sql.date("date_birth")} AS date_birth,
       city, country, company_name, job, phone_number,
       {sql.iso_timestamp("last_access_time")} AS last_access_time, time_zone,
       {sql.timestamp("dt_current_timestamp")} AS batch_time, cpf
FROM {sql.last_rows("app_users", "uuid")}
JOIN (SELECT uuid, count(*) AS version_count FROM app_users GROUP BY uuid) USING (uuid)
"""

SILVER_PAYMENTS = f"""
SELECT uuid, seq, payment_id, order_id, {sql.cents("amount")} AS amount_cents, currency, payment_method,
       {sql.timestamp("payment_date")} AS paid_at, status, cpf
FROM {sql.last_rows(PAYMENT_DOCUMENTS, "uuid")}
"""

SILVER_CUSTOMERS = f"""
SELECT uid, id, first_name, last_name, email, {sql.date("date_of_birth")} AS date_of_birth, cpf,
       employment.title, address.city, address.state, address.country,
       address.coordinates.lat, address.coordinates.lng,
       subscription.plan, subscription.status, subscription.term,
       nullif(regexp_extract(regexp_replace(credit_card.cc_number, '[^0-9]', '', 'g'), '....$'), '')
           AS card_last4
FROM {sql.last_rows("customer_profiles", "uid")}
"""

SILVER_ORDERS = f"""
SELECT order_id, user_id AS user_cpf, restaurant_cnpj, menu_id, driver_license_number,
       payment_id AS payment_uuid,
       {sql.timestamp("order_date")} AS ordered_at,
       {sql.cents("total_amount")} AS amount_cents,
       CASE WHEN ordered_at IS NULL THEN 'bad_date'
            WHEN amount_cents IS NULL OR amount_cents < 0 THEN 'bad_amount'
            WHEN user_id || restaurant_cnpj || menu_id || driver_license_number || payment_id IS NULL
                THEN 'missing_key' END AS reject_reason
FROM {sql.DISTINCT_ORDERS}
"""

REPLAY_QUARANTINE = f"""
WITH placings AS (
    SELECT order_id, min(event_time) AS placed_at FROM {sql.STATUS_EVENTS} WHERE status = 'Order Placed' GROUP BY ALL
), paid AS (
    SELECT DISTINCT uuid AS payment_uuid, {sql.cents("amount")} AS paid_cents FROM payments WHERE paid_cents >= 0
), repaired AS (
    SELECT * REPLACE (
        coalesce(ordered_at, placed_at) AS ordered_at,
        CASE WHEN amount_cents >= 0 THEN amount_cents ELSE coalesce(paid_cents, amount_cents) END AS amount_cents
    )
    FROM ({SILVER_ORDERS}) LEFT JOIN placings USING (order_id) LEFT JOIN paid USING (payment_uuid)
)
SELECT order_id, ordered_at, amount_cents, repaired.reject_reason AS first_reason,
       CASE WHEN ordered_at IS NULL THEN 'bad_date'
            WHEN amount_cents IS NULL OR amount_cents < 0 THEN 'bad_amount'
            WHEN user_cpf || restaurant_cnpj || menu_id || driver_license_number || payment_uuid IS NULL
                THEN 'missing_key' END AS reject_reason
FROM repaired
"""

MENU_PRICE_HISTORY = f"""
WITH versions AS (
    SELECT *, {sql.timestamp("dt_current_timestamp")} AS valid_from
    FROM menu_items
    WHERE valid_from IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY menu_id, valid_from)
), changes AS (
    FROM versions
    WINDOW dish AS (PARTITION BY menu_id ORDER BY valid_from)
    QUALIFY row_number() OVER dish = 1
        OR price IS DISTINCT FROM lag(price) OVER dish
        OR availability IS DISTINCT FROM lag(availability) OVER dish
)
SELECT menu_id, (row_number() OVER periods)::INTEGER AS version, price, availability, valid_from,
       lead(valid_from) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW periods AS (PARTITION BY menu_id ORDER BY valid_from)
"""

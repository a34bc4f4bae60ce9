"""DuckDB SQL equivalents of the queries in :mod:`marmita.queries.loading`."""

from marmita.queries import duckdb_sql as sql
from marmita.queries.quality_sql import ENFORCE_CONTRACT

FIRST_EVENT_TIERS = f"""
SELECT CASE WHEN isnan(value) THEN NULL WHEN value > 72 THEN 'high' WHEN value > 40 THEN 'medium'
            WHEN value IS NOT NULL THEN 'low' END AS tier,
       count(*) AS event_count,
       {sql.total_cents("value")} AS total_cents
FROM (
    FROM events
    QUALIFY row_number() OVER (PARTITION BY user_id, event_type, ts::DATE ORDER BY ts, event_id, value, props) = 1)
GROUP BY tier
"""

WRITE_LANDING = f"""
SELECT seq, strftime({sql.timestamp("dt_current_timestamp")}, '%Y_%m_%d_%H_%M_%S') AS batch_name,
       * EXCLUDE (seq) REPLACE ({sql.finite("average_rating")} AS average_rating)
FROM restaurants
WHERE batch_name IS NOT NULL
"""

WRITE_BRONZE = "SELECT * FROM food_orders"

LOAD_WAREHOUSE = "SELECT * FROM food_orders"

RECREATE_AND_INSERT = f"""
SELECT seq, menu_id, restaurant_id, uuid, item_name, item_description, {sql.decimal("price", 10)} AS price,
       category, availability, cnpj, {sql.timestamp("dt_current_timestamp")} AS dt_current_timestamp
FROM menu_items
"""

SQL_OVER_TABLES = f"""
SELECT cuisine_type, category,
       count(*) AS item_count,
       count(DISTINCT restaurant_id) AS restaurant_count,
       count(*) FILTER (availability) AS available_count,
       avg({sql.finite("price")}) AS mean_price
FROM {sql.first_rows("restaurants", "restaurant_id")}
JOIN {sql.first_rows("menu_items", "menu_id")} USING (restaurant_id)
GROUP BY ALL
"""

SEED_RELATIONAL = f"""
WITH candidates AS (
    SELECT 'drivers' AS table_name, driver_id AS id, * EXCLUDE (driver_id)
    FROM {sql.cast_drivers(sql.first_rows("drivers", "driver_id"))}
    UNION ALL BY NAME
    SELECT 'restaurants' AS table_name, restaurant_id AS id, * EXCLUDE (restaurant_id)
    FROM {sql.cast_restaurants(sql.first_rows("restaurants", "restaurant_id"))}
)
SELECT * EXCLUDE (seq, dt_current_timestamp) REPLACE (lower(uuid) AS uuid), dt_current_timestamp
FROM candidates ANTI JOIN ({ENFORCE_CONTRACT}) USING (table_name, seq)
WHERE dt_current_timestamp IS NOT NULL
"""

WRITE_JDBC = f"""
SELECT * EXCLUDE (seq, dt_current_timestamp), dt_current_timestamp
FROM {sql.cast_restaurants(sql.first_rows("restaurants", "restaurant_id"))}
"""

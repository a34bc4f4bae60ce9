"""DuckDB SQL equivalents of the queries in :mod:`marmita.queries.shaping`."""

from marmita.queries import duckdb_sql as sql

SCAN_PARQUET = "SELECT * FROM payments"

PROJECT_COLUMNS = """
SELECT order_id, user_id, restaurant_cnpj, menu_id, driver_license_number, payment_id FROM food_orders
"""

DROP_COLUMNS = "SELECT * EXCLUDE (user_id, last_access_time) FROM app_users"

LIMIT_PREVIEW = "SELECT * FROM drivers ORDER BY seq LIMIT 10"

COERCE_TYPES = f"SELECT * FROM {sql.cast_restaurants('restaurants')}"

TEMPORAL_TO_TEXT = (
    "SELECT * REPLACE (fetched_at::VARCHAR AS fetched_at) FROM feed_responses"
)

DEDUP_KEEP_FIRST = f"SELECT menu_id, * EXCLUDE (menu_id) FROM {sql.first_rows('menu_items', 'menu_id')}"

# DuckDB lowercases per character, so the Unicode rules for dotted I and final sigma are applied explicitly.
DERIVE_IDENTITY = r"""
WITH folded AS (
    SELECT seq, uuid,
           lower(regexp_replace(replace(COLUMNS('(first|last)_name'), 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
    FROM app_users
)
SELECT seq, uuid, first_name || '.' || last_name AS username, username || '@mail.example' AS email FROM folded
"""

TRANSFORM_BATCHES = (
    "SELECT * EXCLUDE (dt_current_timestamp), amount * 2 AS new_column FROM payments"
)

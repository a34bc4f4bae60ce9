"""DuckDB SQL equivalents of the queries in :mod:`marmita.queries.quality`."""

from marmita.queries import duckdb_sql as sql

_NUMERIC_COLUMNS = "('driver_id', 'restaurant_id', 'average_rating', 'num_reviews')"

# Unpivot to one row per table, source row and column, with the value cast to a string.
_CELLS = """(
    SELECT 'drivers' AS table_name, * FROM (SELECT seq, COLUMNS(* EXCLUDE (seq))::VARCHAR FROM drivers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
    UNION ALL
    SELECT 'restaurants', * FROM (SELECT seq, COLUMNS(* EXCLUDE (seq))::VARCHAR FROM restaurants)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq)))))"""

PROFILE_EXTRACT = f"""
SELECT table_name, column_name, (ordinal_position - 1)::INTEGER AS position,
       count(seq) AS row_count,
       count(seq) = 0 AS is_empty,
       count(seq) - count(cell) AS null_count,
       CASE WHEN column_name NOT IN {_NUMERIC_COLUMNS} THEN first(cell ORDER BY seq) END AS first_text,
       CASE WHEN column_name IN {_NUMERIC_COLUMNS} THEN first(cell ORDER BY seq)::DOUBLE END AS first_number
FROM information_schema.columns LEFT JOIN {_CELLS} USING (table_name, column_name)
WHERE table_name IN ('drivers', 'restaurants') AND column_name <> 'seq'
GROUP BY table_name, column_name, ordinal_position
"""

ENFORCE_CONTRACT = f"""
SELECT table_name, seq, column_name, rule
FROM (
    SELECT *, CASE
        WHEN cell IS NULL THEN CASE WHEN column_name IN ('driver_id', 'restaurant_id', 'uuid') THEN 'not_null' END
        WHEN column_name IN ('driver_id', 'restaurant_id')
             AND seq > min(seq) OVER (PARTITION BY table_name, column_name, cell) THEN 'duplicate_key'
        WHEN column_name = 'uuid' AND NOT regexp_full_match(cell, '{sql.UUID_PATTERN}') THEN 'bad_uuid'
        WHEN column_name = 'date_birth' AND {sql.date("cell")} IS NULL
             OR column_name = 'vehicle_year' AND {sql.digits_as_integer("cell")} IS NULL
             OR column_name = 'num_reviews' AND TRY_CAST(cell AS INTEGER) IS NULL
             OR column_name IN ('opening_time', 'closing_time') AND {sql.clock_time("cell")} IS NULL
             OR column_name = 'average_rating' AND {sql.decimal("cell", 3)} IS NULL THEN 'bad_type'
        WHEN length(cell) > CASE
            WHEN column_name IN ('vehicle_make', 'name') THEN 255
            WHEN column_name IN ('first_name', 'last_name', 'city', 'country') THEN 100
            WHEN column_name IN ('vehicle_model', 'cuisine_type') THEN 100
            WHEN column_name IN ('phone_number', 'license_number', 'vehicle_type') THEN 50
            WHEN column_name = 'vehicle_license_plate' THEN 20
            WHEN column_name = 'cnpj' THEN 18
            WHEN column_name = 'cpf' THEN 14 END THEN 'too_long'
        END AS rule
    FROM {_CELLS})
WHERE rule IS NOT NULL
"""

VALIDATE_TAX_IDS = r"""
WITH ids AS (
    SELECT 'app_users' AS table_name, seq, cpf AS tax_id FROM app_users
    UNION ALL SELECT 'customer_profiles', seq, cpf FROM customer_profiles
    UNION ALL SELECT 'drivers', seq, cpf FROM drivers
    UNION ALL SELECT 'restaurants', seq, cnpj FROM restaurants
), bare AS (
    SELECT *, regexp_replace(tax_id, '[./-]', '', 'g') AS digits,
           list_transform(string_split(digits, ''), lambda d: TRY_CAST(d AS INTEGER)) AS d,
           CASE WHEN table_name = 'restaurants' THEN [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
                ELSE [11, 10, 9, 8, 7, 6, 5, 4, 3, 2] END AS w,
           len(w) + 1 AS n
    FROM ids
)
SELECT table_name, seq, tax_id,
       CASE WHEN tax_id IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(digits, '[0-9]+') OR length(digits) <> n THEN 'malformed'
            WHEN len(list_distinct(d)) = 1 THEN 'repeated_digit'
            WHEN d[n - 1] <> 10 * list_sum([d[i] * w[i + 1] FOR i IN range(1, n - 1)]) % 11 % 10
                 OR d[n] <> 10 * list_sum([d[i] * w[i] FOR i IN range(1, n)]) % 11 % 10 THEN 'bad_check'
            ELSE 'valid' END AS verdict,
       CASE WHEN verdict <> 'valid' THEN NULL
            WHEN n = 11 THEN regexp_replace(digits, '(...)(...)(...)(..)', '\1.\2.\3-\4')
            ELSE regexp_replace(digits, '(..)(...)(...)(....)(..)', '\1.\2.\3/\4-\5') END AS formatted
FROM bare
"""

ORPHAN_KEY_AUDIT = """
WITH children AS (
    SELECT 'user' AS link, user_id AS key, (SELECT count(*) FROM app_users WHERE cpf = o.user_id) AS parents
    FROM food_orders o
    UNION ALL SELECT 'restaurant', restaurant_cnpj,
        (SELECT count(*) FROM restaurants WHERE cnpj = o.restaurant_cnpj) FROM food_orders o
    UNION ALL SELECT 'menu', menu_id::VARCHAR,
        (SELECT count(*) FROM menu_items WHERE menu_id = o.menu_id) FROM food_orders o
    UNION ALL SELECT 'driver', driver_license_number,
        (SELECT count(*) FROM drivers WHERE license_number = o.driver_license_number) FROM food_orders o
    UNION ALL SELECT 'payment', payment_id,
        (SELECT count(*) FROM payments WHERE uuid = o.payment_id) FROM food_orders o
    UNION ALL SELECT 'status', order_id,
        (SELECT count(*) FROM food_orders WHERE order_id = s.order_id) FROM order_status s
)
SELECT link,
       count(parents) AS child_rows,
       count(parents) FILTER (key IS NULL) AS null_rows,
       count(key) FILTER (parents = 0) AS orphan_rows,
       count(key) FILTER (parents = 1) AS single_rows,
       count(key) FILTER (parents > 1) AS multiple_rows,
       count(DISTINCT key) FILTER (parents = 0) AS orphan_keys,
       coalesce(sum(parents), 0)::BIGINT AS joined_rows
FROM unnest(['user', 'restaurant', 'menu', 'driver', 'payment', 'status']) AS links (link)
LEFT JOIN children USING (link)
GROUP BY link
"""

_COMPARED_COLUMNS = """
    uuid name address city country phone_number cuisine_type opening_time closing_time average_rating
    num_reviews cnpj
""".split()
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

SNAPSHOT_DIFF = f"""
WITH early AS (FROM restaurants WHERE dt_current_timestamp < '2024-07-01')
SELECT restaurant_id,
       CASE WHEN old.seq IS NULL THEN 'added' WHEN new.seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.seq AS old_seq, new.seq AS new_seq,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM {sql.last_rows("early", "restaurant_id")} AS old
FULL JOIN {sql.last_rows("restaurants", "restaurant_id")} AS new USING (restaurant_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

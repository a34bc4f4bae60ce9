"""The results of :mod:`marmita.queries.feeds`, stated in DuckDB SQL."""

from marmita.queries import duckdb_sql as sql

_ASSET_POINTER = "'/' || replace(replace(asset, '~', '~0'), '/', '~1')"

THREE_TIERS = """
CASE WHEN usd > 72000 THEN 'high' WHEN usd > 40000 THEN 'medium' WHEN usd IS NOT NULL THEN 'low' END"""

HTTP_FETCH = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY response_id)::INTEGER AS attempts,
           CASE WHEN http_status IS NULL THEN 'transport'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'status'
                WHEN json_valid(body) IS NOT TRUE THEN 'parse' END AS failure
    FROM feed_responses
    QUALIFY attempts <= 3
)
SELECT request_id, url, attempts, http_status, CASE WHEN failure IS NULL THEN body END AS body, failure
FROM attempts
WINDOW request AS (PARTITION BY request_id)
QUALIFY attempts = coalesce(min(attempts) FILTER (failure IS NULL) OVER request, max(attempts) OVER request)
"""

HTTP_FANOUT = f"""
WITH answers AS (
    SELECT url, CASE WHEN http_status BETWEEN 200 AND 299 THEN {sql.json_value("body")} END AS payload
    FROM feed_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY url)
), asked AS (
    SELECT *, 'https://quotes.example/price?ids=' || url_encode(asset) || '&vs_currencies=usd' AS url
    FROM asset_watchlist
), priced AS (
    SELECT *, {sql.json_field(f"json_extract(payload, {_ASSET_POINTER})", "usd", "double")} AS usd
    FROM asked LEFT JOIN answers USING (url)
)
SELECT watch_id, asset, url,
       CASE WHEN asset IS NULL THEN 'no_key' WHEN payload IS NULL THEN 'fetch_failed'
            WHEN usd IS NULL THEN 'no_price' ELSE 'ok' END AS outcome,
       usd
FROM priced
"""

# Without the report line, in which the two engines may write the same number differently.
QUOTE_OUTCOMES = f"""
WITH attempts AS (
    SELECT *, json_extract({sql.json_value("body")}, '/bitcoin') AS quote
    FROM feed_responses
    WHERE feed = 'quote' AND asset = 'bitcoin'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id) <= 3
), winners AS (
    FROM attempts
    WHERE http_status BETWEEN 200 AND 299 AND json_type(quote) = 'OBJECT'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY request_id)
)
SELECT request_id, response_id,
       CASE WHEN response_id IS NULL THEN 'extract_failed'
            WHEN list_has_all(json_keys(quote), ['usd', 'usd_24h_change']) THEN 'stored'
            ELSE 'transform_failed' END AS outcome,
       CASE WHEN outcome = 'stored' THEN {sql.json_field("quote", "usd", "double")} END AS usd,
       CASE WHEN outcome = 'stored' THEN {sql.json_field("quote", "usd_24h_change", "double")} END AS change
FROM (SELECT DISTINCT request_id FROM attempts) LEFT JOIN winners USING (request_id)
"""

EXTRACT_JSON_PATH = f"""
WITH payloads AS (
    SELECT response_id, asset AS asked, {sql.json_value("body")} AS payload
    FROM feed_responses
    WHERE feed = 'quote' AND http_status BETWEEN 200 AND 299
), quotes AS (
    SELECT *, json_extract(payload, {_ASSET_POINTER}) AS quote,
           {sql.json_field("quote", "last_updated_at", "bigint")} AS seconds
    FROM (SELECT *, unnest(json_keys(payload)) AS asset FROM payloads)
)
SELECT response_id, asset, asset IS NOT DISTINCT FROM asked AS requested,
       {sql.json_field("quote", "usd", "double")} AS usd,
       {sql.json_field("quote", "usd_24h_change", "double")} AS change,
       {sql.json_field("quote", "usd_market_cap", "double")} AS market_cap,
       {sql.json_field("quote", "usd_24h_vol", "double")} AS volume,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds * 1000000) END AS updated_at
FROM quotes
WHERE json_type(quote) = 'OBJECT'
"""

PROJECT_RENAME = f"""
SELECT response_id, asset, fetched_at,
       {sql.json_field("quote", "usd", "double")} AS usd,
       {sql.json_field("quote", "usd_24h_change", "double")} AS change
FROM (SELECT *, json_extract({sql.json_value("body")}, {_ASSET_POINTER}) AS quote FROM feed_responses)
WHERE feed = 'quote' AND http_status BETWEEN 200 AND 299
"""

BITCOIN_QUOTES = f"(FROM ({PROJECT_RENAME}) WHERE asset = 'bitcoin')"

FILTER_THRESHOLD = f"""
SELECT response_id, fetched_at, usd, 'Price processed' AS message FROM {BITCOIN_QUOTES} WHERE usd > 75000
"""

CLASSIFY_TIERS = f"""
SELECT response_id, fetched_at, usd,
       CASE WHEN usd > 50000 THEN 'high' WHEN usd <= 50000 THEN 'low' END AS tier,
       'Bitcoin price processed as ' || tier || '.' AS log_line
FROM {BITCOIN_QUOTES}
"""

ROUTE_AND_MERGE = f"""
SELECT response_id, fetched_at, usd, {THREE_TIERS} AS tier,
       upper(tier[1]) || tier[2:] || ' Price processed' AS message
FROM {BITCOIN_QUOTES}
"""

QUOTE_DAILY_BARS = f"""
WITH bars AS (
    SELECT asset, fetched_at::DATE AS quote_day,
           first(usd ORDER BY fetched_at, response_id) AS open_usd,
           max(usd) AS high_usd,
           min(usd) AS low_usd,
           last(usd ORDER BY fetched_at, response_id) AS close_usd,
           count(*) AS quote_count
    FROM ({PROJECT_RENAME})
    WHERE usd IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, before.close_usd AS previous_close
FROM bars AS today
LEFT JOIN bars AS before ON before.asset = today.asset AND before.quote_day = today.quote_day - 1
"""

PRICE_TIER_SPELLS = f"""
WITH marked AS (
    SELECT *, tier IS DISTINCT FROM lag(tier) OVER (ORDER BY fetched_at, response_id) AS is_first
    FROM (SELECT *, {THREE_TIERS} AS tier FROM {BITCOIN_QUOTES} WHERE usd IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (ORDER BY fetched_at, response_id) AS spell_no FROM marked
)
SELECT spell_no, tier, min(fetched_at) AS started_at,
       lead(min(fetched_at)) OVER (ORDER BY spell_no) AS ended_at,
       count(*) AS quote_count, min(usd) AS min_usd, max(usd) AS max_usd
FROM numbered
GROUP BY spell_no, tier
"""

WRITE_REPORT_LINES = r"""
SELECT regexp_replace(fetched_at || ' GET ' || url || ': ' || http_status, '[\r\n]', ' ', 'g') AS line
FROM feed_responses
WHERE http_status IS NOT NULL
"""

_ROSTERS = f"""(
    SELECT response_id, {sql.json_field("payload", "number", "bigint")} AS head_count,
           CASE WHEN json_type(payload, '/people') = 'ARRAY'
                THEN json_extract(payload, '$.people[*]') END AS people,
           head_count IS NULL OR people IS NULL AS used_fallback
    FROM (
        SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 THEN {sql.json_value("body")} END AS payload
        FROM feed_responses
        WHERE feed = 'roster'))"""

FETCH_WITH_FALLBACK = f"""
SELECT response_id, if(used_fallback, 12, head_count) AS head_count, used_fallback,
       if(used_fallback, 12, len(people))::INTEGER AS listed_count
FROM {_ROSTERS}
"""

EXPLODE_RECORDS = f"""
SELECT response_id, position::INTEGER AS position, head_count,
       {sql.json_fields("person", {"name": "string", "craft": "string"})}
FROM (SELECT *, unnest(people) AS person, unnest(range(len(people))) AS position FROM {_ROSTERS})
"""

ROSTER_REPORT = f"""
SELECT *, name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS line
FROM (
    SELECT response_id, position, head_count, false AS used_fallback, name, craft
    FROM ({EXPLODE_RECORDS})
    WHERE head_count IS NOT NULL
    UNION ALL
    SELECT response_id, place::INTEGER, 12, true, 'Crew ' || (place + 1), if(place < 9, 'Alpha', 'Beta')
    FROM (SELECT response_id, unnest(range(12)) AS place FROM {_ROSTERS} WHERE used_fallback))
"""

POLL_PRICE_LOG = f"""
WITH answers AS (
    SELECT url, fetched_at::DATE AS poll_day, response_id,
           CASE WHEN http_status BETWEEN 200 AND 299 THEN {sql.json_value("body")} END AS payload
    FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY url, poll_day ORDER BY fetched_at DESC, response_id DESC) = 1
), polls AS (
    SELECT asset, poll_day, 'https://quotes.example/price?ids=' || url_encode(asset) || '&vs_currencies=usd' AS url
    FROM (SELECT DISTINCT asset FROM asset_watchlist), (SELECT DISTINCT poll_day FROM answers)
    WHERE asset IS NOT NULL AND poll_day IS NOT NULL
), priced AS (
    SELECT asset, poll_day, url, response_id,
           {sql.json_field(f"json_extract(payload, {_ASSET_POINTER})", "usd", "double")} AS usd
    FROM polls LEFT JOIN answers USING (url, poll_day)
)
SELECT *, last_value(usd IGNORE NULLS) OVER so_far AS current_usd,
       max(poll_day) FILTER (usd IS NOT NULL) OVER so_far AS priced_on
FROM priced
WINDOW so_far AS (PARTITION BY asset ORDER BY poll_day)
"""

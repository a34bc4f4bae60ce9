"""Shared DuckDB expressions for the SQL queries. Each helper takes and returns SQL text."""

from collections.abc import Mapping

from marmita.domain.lifecycle import STAGES

STAGE_LIST = str(list(STAGES))
DISTINCT_ORDERS = "(SELECT DISTINCT * FROM food_orders)"
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
}


def _strict_cast(text: str, pattern: str, sql_type: str) -> str:
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS {sql_type}) END"


def date(text: str) -> str:
    return _strict_cast(text, _DATE_PATTERN, "DATE")


def timestamp(text: str) -> str:
    return _strict_cast(
        text, rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,6}})?", "TIMESTAMP"
    )


def iso_timestamp(text: str, suffix: str = "") -> str:
    return _strict_cast(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{suffix}", "TIMESTAMP")


def clock_time(text: str) -> str:
    is_valid = rf"regexp_full_match({text}, '(0[1-9]|1[0-2]):[0-5]\d [AP]M')"
    return f"CASE WHEN {is_valid} THEN strftime(try_strptime({text}, '%I:%M %p'), '%H:%M:%S') END"


def digits_as_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def decimal(number: str, precision: int) -> str:
    """Cast a number to a decimal via its string representation, rounding to two places."""
    rounded = f"TRY_CAST({number}::VARCHAR AS DECIMAL(38, 2))"
    return f"TRY_CAST({rounded} AS DECIMAL({precision}, 2))"


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def cents(amount: str) -> str:
    return f"TRY_CAST(round({amount} * 100) AS BIGINT)"


def total_cents(amount: str) -> str:
    return f"coalesce(sum({cents(amount)}), 0)::BIGINT"


def minutes(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 60000000)"


def comma_joined(values: str) -> str:
    return f"CASE WHEN {values} IS NOT NULL THEN coalesce(array_to_string({values}, ','), '') END"


def first_rows(table: str, key: str) -> str:
    return f"(FROM {table} WHERE {key} IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY {key}))"


def last_rows(table: str, key: str) -> str:
    return f"(FROM {table} WHERE {key} IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY {key}))"


def json_value(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_as(value: str, data_type: str) -> str:
    """Cast a JSON value to ``data_type``, or null on a type mismatch. Integer arrays become comma-separated strings."""
    if data_type == "array<bigint>":
        non_integers = f"list_filter(({value})::JSON[], lambda e: json_type(e) NOT IN ('BIGINT', 'UBIGINT', 'NULL'))"
        joined = comma_joined(f"TRY_CAST({value} AS BIGINT[])")
        return f"CASE WHEN json_type({value}) = 'ARRAY' THEN CASE WHEN len({non_integers}) = 0 THEN {joined} END END"
    scalar = f"json_extract_string({value}, '$')"
    return f"CASE WHEN json_type({value}) IN ({_JSON_TYPES[data_type]}) THEN TRY_CAST({scalar} AS {data_type}) END"


def json_field(record: str, key: str, data_type: str) -> str:
    return json_as(f"json_extract({record}, '/{key}')", data_type)


def json_fields(record: str, fields: Mapping[str, str]) -> str:
    return ", ".join(
        f"{json_field(record, key, data_type)} AS {key}"
        for key, data_type in fields.items()
    )


def cast_drivers(relation: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {date("date_birth")} AS date_birth,
            {digits_as_integer("vehicle_year")} AS vehicle_year,
            {timestamp("dt_current_timestamp")} AS dt_current_timestamp)
        FROM {relation})"""


def cast_restaurants(relation: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {clock_time("opening_time")} AS opening_time,
            {clock_time("closing_time")} AS closing_time,
            {decimal("average_rating", 3)} AS average_rating,
            TRY_CAST(num_reviews AS INTEGER) AS num_reviews,
            {timestamp("dt_current_timestamp")} AS dt_current_timestamp)
        FROM {relation})"""


DATED_ORDERS = f"""(
    SELECT *, {timestamp("order_date")} AS ordered_at FROM {DISTINCT_ORDERS} WHERE ordered_at IS NOT NULL)"""

STATUS_EVENTS = f"""(
    SELECT order_id, status, {timestamp("status_time")} AS event_time
    FROM order_status
    WHERE status IS NOT NULL AND event_time IS NOT NULL)"""

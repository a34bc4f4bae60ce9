"""Strict parsing, formatting and arithmetic for timestamps without a time zone (TIMESTAMP_NTZ).

Each parser accepts exactly one format and returns null for anything else, including invalid dates. The
session time zone is never used, so wall-clock times inside a daylight-saving gap are preserved.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    lpad,
    regexp_replace,
    rpad,
    substring,
    timestamp_add,
    to_date,
    translate,
    trunc,
    when,
)

from marmita.functions.columns import ColumnOrName, matches, to_column
from marmita.functions.numbers import floor_divide

BATCH_NAME_FORMAT = "%Y_%m_%d_%H_%M_%S"

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_EPOCH = datetime(1970, 1, 1)
_MICROS_PER_MINUTE = 60_000_000
# The start of year 1 and the end of year 9999, in epoch seconds.
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_matching(text, _DATE, "date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss`` format, with up to six fractional digits."""
    return _cast_matching(text, rf"{_DATE} {_CLOCK}(?:\.\d{{1,6}})?", "timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in ``yyyy-MM-ddTHH:mm:ss`` format."""
    return _cast_matching(text, f"{_DATE}T{_CLOCK}", "timestamp_ntz")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, with up to three fractional digits and a ``Z``, as a TIMESTAMP_NTZ in UTC."""
    return _cast_matching(text, rf"{_DATE}T{_CLOCK}(?:\.\d{{1,3}})?Z", "timestamp_ntz")


def parse_batch_name(text: ColumnOrName) -> Column:
    """Parse a ``yyyy_MM_dd_HH_mm_ss`` batch name as a timestamp."""
    is_well_formed = matches(text, r"(?!0000)\d{4}(?:_\d\d){5}")
    timestamp_str = regexp_replace(text, r"_(..)_(..)_(..)_(..)_", "-$1-$2 $3:$4:")
    return when(is_well_formed, timestamp_str.try_cast("timestamp_ntz"))


def parse_clock_time(text: ColumnOrName) -> Column:
    """Convert ``hh:mm AM`` or ``hh:mm PM`` to a 24-hour ``HH:mm:ss`` string."""
    text = to_column(text)
    hour = substring(text, 1, 2).try_cast("int") % 12 + when(
        text.endswith("PM"), 12
    ).otherwise(0)
    time_str = concat(
        lpad(hour.cast("string"), 2, "0"), substring(text, 3, 3), lit(":00")
    )
    return when(matches(text, r"(?:0[1-9]|1[0-2]):[0-5]\d [AP]M"), time_str)


def from_unix_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null outside years 1 to 9999."""
    return _from_epoch_units(seconds, "SECOND", 1)


def from_unix_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC, or null outside years 1 to 9999."""
    return _from_epoch_units(millis, "MILLISECOND", 1000)


def from_unix_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC, or null outside years 1 to 9999."""
    return _from_epoch_units(micros, "MICROSECOND", 1_000_000)


def to_unix_millis(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch milliseconds, rounding down."""
    return floor_divide(micros_between(timestamp_literal(_EPOCH), timestamp), 1000)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from the wall-clock time of ``timestamp``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def format_timestamp(timestamp: ColumnOrName, fraction_digits: int = 0) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` with exactly ``fraction_digits`` fractional digits (truncated, not rounded)."""
    text = to_column(timestamp).cast("string")
    seconds = substring(text, 1, 19)
    if not fraction_digits:
        return seconds
    return concat(seconds, lit("."), rpad(substring(text, 21, 6), fraction_digits, "0"))


def format_clock_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return substring(format_timestamp(timestamp), 12, 8)


def format_batch_name(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyy_MM_dd_HH_mm_ss`` batch name."""
    return translate(format_timestamp(timestamp), "- :", "___")


def hours_into(day: Column, hours: Column) -> Column:
    """Return the timestamp ``hours`` after the start of ``day``."""
    return timestamp_add("HOUR", hours, day.cast("timestamp_ntz"))


def hour_start(timestamp: ColumnOrName) -> Column:
    return hours_into(to_date(timestamp), F.hour(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function(
        "div", to_column(end) - to_column(start), expr("INTERVAL '0.000001' SECOND")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional minutes, negative if ``end`` is before ``start``."""
    return micros_between(start, end) / _MICROS_PER_MINUTE


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), to_column(text).try_cast(data_type))


def _from_epoch_units(ticks: Column, unit: str, ticks_per_second: int) -> Column:
    is_in_range = ticks.between(
        _CALENDAR_START * ticks_per_second, _CALENDAR_END * ticks_per_second - 1
    )
    return timestamp_add(unit, when(is_in_range, ticks), timestamp_literal(_EPOCH))

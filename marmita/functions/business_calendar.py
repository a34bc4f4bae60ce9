"""Business calendar with daily buckets starting at 09:00 and hourly buckets on Black Friday."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_sub,
    dayofmonth,
    lit,
    month,
    to_date,
    weekday,
    when,
)

from marmita.functions.columns import ColumnOrName
from marmita.functions.times import hours_into

OPENING_HOUR = 9

_NOVEMBER = 11
_FRIDAY = 4
_LAST_WEEK_START_DAY = 24


def is_black_friday(day: ColumnOrName) -> Column:
    """Check whether a date is the last Friday of November."""
    return (
        (month(day) == _NOVEMBER)
        & (dayofmonth(day) >= _LAST_WEEK_START_DAY)
        & (weekday(day) == _FRIDAY)
    )


def business_bucket(timestamp: ColumnOrName) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) of the bucket containing a TIMESTAMP_NTZ.

    Black Friday has hourly buckets from opening time to midnight, followed by a single overnight
    bucket. All other buckets run from one opening time to the next.
    """
    day = to_date(timestamp)
    hour = F.hour(timestamp)
    is_open = hour >= OPENING_HOUR
    hours_from_midnight = (
        when(is_open & is_black_friday(day), array(hour, hour + 1))
        .when(is_open, lit([OPENING_HOUR, OPENING_HOUR + 24]))
        .when(is_black_friday(date_sub(day, 1)), lit([0, OPENING_HOUR]))
        .otherwise(lit([OPENING_HOUR - 24, OPENING_HOUR]))
    )
    return hours_into(day, hours_from_midnight[0]), hours_into(
        day, hours_from_midnight[1]
    )

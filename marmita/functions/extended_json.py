"""Extended JSON ``$oid`` and ``$date`` wrappers, used by document stores to export object ids and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lower,
    parse_json,
    translate,
    try_variant_get,
    unix_millis,
    when,
    year,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from marmita.functions.columns import matches
from marmita.functions.json_values import prepare_for_json, variant_as_type
from marmita.functions.text import render
from marmita.functions.times import (
    format_timestamp,
    from_unix_millis,
    parse_utc_timestamp,
    to_unix_millis,
)


def read_object_id(wrapper: Column) -> Column:
    """Extract the 24 hex digits of ``{"$oid": ...}`` in lowercase, or null for any other VARIANT."""
    object_id = _string_at(wrapper, "$['$oid']")
    return when(matches(object_id, "[0-9a-fA-F]{24}"), lower(object_id))


def read_date(wrapper: Column) -> Column:
    """Parse ``{"$date": "...Z"}`` or ``{"$date": {"$numberLong": "<millis>"}}`` as a TIMESTAMP_NTZ in UTC."""
    millis = _string_at(wrapper, "$['$date']['$numberLong']")
    return coalesce(
        parse_utc_timestamp(_string_at(wrapper, "$['$date']")),
        from_unix_millis(when(matches(millis, "-?[0-9]+"), millis.try_cast("bigint"))),
    )


def prepare_for_extended_json(df: DataFrame) -> DataFrame:
    """Prepare rows for Extended JSON output by wrapping timestamps, including nested ones, in ``$date``."""
    encoders = {
        TimestampNTZType: _date_wrapper,
        TimestampType: lambda timestamp: _date_wrapper(
            from_unix_millis(unix_millis(timestamp))
        ),
    }
    return prepare_for_json(df, encoders)


def _date_wrapper(moment: Column) -> Column:
    """Encode a timestamp as ``$date``. The format uses ISO 8601 from 1970 on and epoch milliseconds before that."""
    iso_json = render(
        '{{"$date":"{iso}Z"}}', iso=translate(format_timestamp(moment, 3), " ", "T")
    )
    millis_json = render(
        '{{"$date":{{"$numberLong":"{millis}"}}}}', millis=to_unix_millis(moment)
    )
    return parse_json(when(year(moment) >= 1970, iso_json).otherwise(millis_json))


def _string_at(value: Column, path: str) -> Column:
    return variant_as_type(try_variant_get(value, path, "variant"), "string")

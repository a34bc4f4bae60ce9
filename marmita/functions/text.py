"""String expressions for names, digits, URLs and templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    url_encode,
)

from marmita.functions.columns import ColumnOrName, to_column

# Differences between HTML form encoding, which Spark implements, and RFC 3986 percent-encoding.
_FORM_TO_PERCENT_ENCODING = {"+": "%20", "*": "%2A", "%7E": "~"}


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_identifier(text: ColumnOrName) -> Column:
    """Return the digits of a tax ID or phone number, or null for repeated-digit placeholders like ``00000-0000``."""
    return nullif(regexp_replace(extract_digits(text), r"\A(.)\1*+\z", ""), lit(""))


def join_with_commas(values: ColumnOrName) -> Column:
    """Join an array's non-null elements with commas. Return null for a null array."""
    return array_join(to_column(values).cast("array<string>"), ",")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase a string using Unicode's default rules. Plain ``lower`` depends on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def user_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Build a lowercase ``first.last`` username, or null if either name is null."""
    return concat(lower_case(first_name), lit("."), lower_case(last_name))


def email_address(user: ColumnOrName, domain: Column) -> Column:
    return concat(user, lit("@"), domain)


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~``, for use in a URL."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT_ENCODING.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def placeholders(template: str) -> set[str]:
    """Return the names of a template's ``{name}`` placeholders."""
    return {name for _, name, _, _ in Formatter().parse(template) if name is not None}


def render(template: str, /, **values: ColumnOrName) -> Column:
    """Fill each ``{name}`` from ``values``, falling back to the column of that name. Return null if any is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            parts.append(values.get(name, name))
    return concat(*parts)

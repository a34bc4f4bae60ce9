"""Column specs and the job that generates a synthetic table of any size from them.

A spec is a function from :class:`RandomDraws` to a Spark SQL expression. Expressions are built as strings, so even
a table with thousands of small operations needs only one JVM call. Ranges are inclusive and sampled uniformly.
"""

import math
import re
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marmita.functions.columns import quoted, sql_string
from marmita.functions.tax_ids import TaxId
from marmita.generation.draws import RandomDraws

Spec = Callable[[RandomDraws], str]
Specs = Mapping[str, Spec]

ROW_NO = "row_no"

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 500_000
# A random draw has 64 bits; staying well below that keeps modulo bias negligible.
_MAX_DIGITS_PER_DRAW = 12


def generate_table(
    spark: SparkSession, name: str, columns: Specs, row_count: int, seed: int
) -> DataFrame:
    """Generate a table with ``row_no`` from 0 to ``row_count`` - 1 and the given columns, without a shuffle.

    Output is deterministic for a given name and seed, and a smaller table is a prefix of a larger one.
    """
    return with_generated_columns(
        row_numbers(spark, row_count), columns, RandomDraws(seed, name, ROW_NO)
    )


def row_numbers(spark: SparkSession, row_count: int) -> DataFrame:
    """Return a zero-based ``row_no`` range, partitioned to use all cores and keep file sizes moderate."""
    if row_count < 0:
        raise ValueError(f"The row count must not be negative: {row_count}")
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return spark.range(
        0, row_count, 1, max(1, parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    ).toDF(ROW_NO)


def with_generated_columns(
    df: DataFrame, columns: Specs, draws: RandomDraws
) -> DataFrame:
    """Append generated columns. A spec may reference earlier columns by name."""
    return df.selectExpr("*", *_aliased_expressions(columns, draws))


def constant(value: str) -> Spec:
    return lambda draws: sql_string(value)


def derived(expression: str) -> Spec:
    """Derive a value from earlier columns with a SQL expression, using no random draws."""
    return lambda draws: f"({expression})"


def integer(low: int, high: int) -> Spec:
    if high < low:
        raise ValueError(f"The range {low} to {high} is empty")
    return lambda draws: f"({low} + {draws.below(high - low + 1)})"


def decimal_between(low: float, high: float, decimals: int) -> Spec:
    """Generate a number with at most ``decimals`` decimal places."""
    scale = 10**decimals
    unscaled_spec = integer(round(low * scale), round(high * scale))
    return lambda draws: f"({unscaled_spec(draws)} / {scale})"


def offset_from(column: str, low: int, high: int) -> Spec:
    """Add a random integer offset to an earlier column."""
    offset_spec = integer(low, high)
    return lambda draws: f"({quoted(column)} + {offset_spec(draws)})"


def bernoulli(probability: float) -> Spec:
    """Generate a boolean that is true with the given probability."""
    resolution = 10**_MAX_DIGITS_PER_DRAW
    return (
        lambda draws: f"({draws.below(resolution)} < {round(probability * resolution)})"
    )


def one_of(options: Sequence[str]) -> Spec:
    choices = _string_array(options)
    return lambda draws: f"{choices}[{draws.below(len(options))}]"


def one_of_by(column: str, options: Mapping[str, Sequence[str]]) -> Spec:
    """Pick one of the options mapped to an earlier column's value."""
    entries = ", ".join(
        f"{sql_string(key)}, {_string_array(values)}" for key, values in options.items()
    )
    choices = f"map({entries})[{quoted(column)}]"
    return lambda draws: f"{choices}[{draws.below(f'array_size({choices})')}]"


def uuid4(draws: RandomDraws) -> str:
    """Generate a version 4 UUID. It embeds all 64 bits of one draw, so it is unique within a table."""
    unique, filler = (
        f"lpad(hex({draws[part].bits()}), 16, '0')" for part in ("unique", "filler")
    )
    variant = one_of("89ab")(draws["variant"])
    return f"""lower(concat_ws('-',
        substr({unique}, 1, 8),
        substr({unique}, 9, 4),
        '4' || substr({filler}, 1, 3),
        {variant} || substr({filler}, 4, 3),
        substr({filler}, 9, 8) || substr({unique}, 13, 4)))"""


def pattern(template: str) -> Spec:
    """Replace each ``#`` with a random digit and each ``?`` with a random ASCII letter of either case."""
    tokens = re.findall(rf"#{{1,{_MAX_DIGITS_PER_DRAW}}}|\?|[^#?]+", template)

    def render_token(token: str, draws: RandomDraws) -> str:
        if token == "?":
            return f"substr('{string.ascii_letters}', int({draws.below(len(string.ascii_letters))}) + 1, 1)"
        if token.startswith("#"):
            return f"lpad(string({draws.below(10 ** len(token))}), {len(token)}, '0')"
        return sql_string(token)

    return lambda draws: _concat_sql(
        render_token(token, draws[i]) for i, token in enumerate(tokens)
    )


def digits(min_length: int, max_length: int) -> Spec:
    """Generate a variable-length string of digits."""
    digits_spec, length_spec = pattern("#" * max_length), integer(
        min_length, max_length
    )
    return (
        lambda draws: f"left({digits_spec(draws['digits'])}, int({length_spec(draws['length'])}))"
    )


def text(template: str, /, **fields: Spec) -> Spec:
    """Fill a template's ``{name}`` placeholders from ``fields``, falling back to earlier columns."""

    def render_parts(draws: RandomDraws) -> Iterable[str]:
        for literal, name, _, _ in string.Formatter().parse(template):
            if literal:
                yield sql_string(literal)
            if name:
                yield f"string({fields[name](draws[name]) if name in fields else quoted(name)})"

    return lambda draws: _concat_sql(render_parts(draws))


def date_between(start: date, end: date) -> Spec:
    days_spec = integer(0, (end - start).days)
    return lambda draws: f"date_add(DATE '{start}', int({days_spec(draws)}))"


def timestamp_between(start: datetime, end: datetime) -> Spec:
    """Generate a timezone-naive timestamp a whole number of seconds after ``start``."""
    offset_spec = integer(0, int((end - start).total_seconds()))
    return (
        lambda draws: f"timestampadd(SECOND, {offset_spec(draws)}, TIMESTAMP_NTZ '{start.replace(tzinfo=None)}')"
    )


def as_text(spec: Spec, separator: str = " ") -> Spec:
    """Format a date or timestamp as an ISO string, with ``separator`` between the date and time."""
    return lambda draws: f"replace(string({spec(draws)}), ' ', {sql_string(separator)})"


def tax_id(kind: TaxId) -> Spec:
    """Generate a valid, formatted CPF or CNPJ."""
    # Base numbers made of one repeated digit are invalid. They are the multiples of 11...1, so skip those.
    repunit = int("1" * (kind.length - 2))
    quotient = integer(0, 8)
    remainder = integer(1, repunit - 1)
    return lambda draws: kind.from_base(
        f"{quotient(draws['block'])} * {repunit} + {remainder(draws['rest'])}"
    )


def integer_array(size: int, low: int, high: int) -> Spec:
    element = f"{low} + pmod(xxhash64(bits, place), {high - low + 1}L)"
    return (
        lambda draws: f"transform(array_repeat({draws.bits()}, {size}), (bits, place) -> {element})"
    )


def record(**fields: Spec) -> Spec:
    """Generate a struct. Records can be nested."""
    return lambda draws: f"struct({', '.join(_aliased_expressions(fields, draws))})"


def _aliased_expressions(columns: Specs, draws: RandomDraws) -> list[str]:
    return [f"{spec(draws[name])} AS {quoted(name)}" for name, spec in columns.items()]


def _concat_sql(expressions: Iterable[str]) -> str:
    return f"concat({', '.join(expressions)})"


def _string_array(options: Sequence[str]) -> str:
    if not options:
        raise ValueError("There must be an option to choose")
    return f"array({', '.join(map(sql_string, options))})"

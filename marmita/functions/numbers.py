"""Expressions for monetary amounts and exact arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_sum, when

from marmita.functions.columns import ColumnOrName, to_column


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, to_column(number))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, like Python's ``//``, with full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Return null if it does not fit a BIGINT.

    Sums of cents are exact, so they do not depend on how the rows are partitioned.
    """
    cents = to_column(amount) * 100
    # A plain cast would clamp exactly 2**63 to the largest BIGINT instead of treating it as an overflow.
    return when(cents < 2.0**63, F.round(cents).try_cast("bigint"))


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum the amounts, treating nulls as 0. Return null on overflow."""
    return try_sum(coalesce(cents, lit(0)))

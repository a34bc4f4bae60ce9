"""Small helpers for naming and evaluating columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, rlike, when

ColumnOrName = Column | str

_LITERAL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape ``text`` as a SQL string literal, also preventing Spark's ``${variable}`` substitution."""
    return "'" + text.translate(_LITERAL_ESCAPES) + "'"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column that is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, but does not inline
    generators. Exploding a single-element array prevents inlining without changing the row count.
    """
    return df.withColumn(name, explode(array(expr)))

"""Column selection, renaming, casting and union operators. None of these triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from marmita.functions.columns import quoted
from marmita.functions.text import join_with_commas, email_address, user_name


def project(rows: DataFrame, /, *kept: str, **aliases: str) -> DataFrame:
    """Select the ``kept`` columns, then the ``new_name="source"`` aliases. Sources may be nested paths."""
    return rows.select(*kept, *aliases.values()).toDF(
        *(path.rpartition(".")[2] for path in kept), *aliases
    )


def reorder_columns(
    rows: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()
) -> DataFrame:
    """Move the given columns to the front or the back, preserving the order of the rest."""
    return rows.selectExpr(
        *map(quoted, (*first, *rows.drop(*first, *last).columns, *last))
    )


def flatten(rows: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into their leaf fields."""
    return rows.selectExpr(*_leaf_paths(rows.schema))


def temporal_to_text(rows: DataFrame) -> DataFrame:
    """Cast all date and timestamp columns to ISO strings, without trailing zeros in fractional seconds."""
    temporal_types = DateType | TimestampType | TimestampNTZType
    temporal_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, temporal_types)
    ]
    return rows.withColumns(
        {name: col(quoted(name)).cast("string") for name in temporal_cols}
    )


def array_to_text(rows: DataFrame, column: str, new_name: str) -> DataFrame:
    """Convert an array column to a comma-separated string and rename it to ``new_name``."""
    return rows.withColumn(column, join_with_commas(column)).withColumnRenamed(
        column, new_name
    )


def with_identity(rows: DataFrame, email_domain: str) -> DataFrame:
    """Derive ``username`` and ``email`` from ``first_name`` and ``last_name``."""
    username = user_name("first_name", "last_name")
    return rows.withColumns(
        {"username": username, "email": email_address(username, lit(email_domain))}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a column with each row's source table name."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def _leaf_paths(schema: StructType, prefix: str = "") -> Iterable[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, f"{prefix}{quoted(field.name)}.")
        else:
            yield prefix + quoted(field.name)

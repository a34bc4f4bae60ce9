"""Text datasets with one line per record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, translate

from marmita.sources.batches import append_batch
from marmita.sources.folders import replacing, generate_version_name


def replace_lines(df: DataFrame, column: str, path: str) -> None:
    """Overwrite the report with the non-null values of ``column``, so reruns do not duplicate lines."""
    with replacing(df.sparkSession, path) as staging_path:
        _to_single_lines(df, column).write.text(staging_path)


def append_lines(
    df: DataFrame, column: str, path: str, run_name: str | None = None
) -> None:
    """Append the non-null values of ``column`` to a log. The write is idempotent if ``run_name`` is given."""
    append_batch(
        _to_single_lines(df, column), path, run_name or generate_version_name(), "text"
    )


def _to_single_lines(df: DataFrame, column: str) -> DataFrame:
    """Drop nulls and replace line breaks with spaces, so each record stays on a single line."""
    return df.filter(isnotnull(column)).select(translate(column, "\r\n", "  "))

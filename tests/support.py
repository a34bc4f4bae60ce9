"""Helpers for building small tables and comparing results."""

import itertools
import math
import operator
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marmita.domain.schemas import RAW_TABLES
from marmita.sources.folders import Folder


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a small DataFrame. Columns omitted from dict rows are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return table(spark, RAW_TABLES[name], rows)


def write_raw_tables(
    data_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]
) -> str:
    """Append one Parquet file to each given raw table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(RAW_TABLES[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def evaluate(spark: SparkSession, data_type: str, values: Iterable, expression) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    df = table(spark, f"i INT, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("i", expression).collect())]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error with the message ``on purpose`` when ``df`` is evaluated."""
    return df.where(assert_true(spark_partition_id() < 0, "on purpose").isNull())


@contextmanager
def stopping_after(renames: int) -> Iterator[None]:
    """Allow ``renames`` folder renames, fail the next one, and expect the block to raise ``InterruptedError``."""
    original_move_to = Folder.move_to
    call_counter = itertools.count()

    def move_or_raise(folder: Folder, target: Folder) -> None:
        if next(call_counter) >= renames:
            raise InterruptedError
        original_move_to(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_raise)
        yield


def get_file_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``path``."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result's column names, order and types, and its rows in any order."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0, "an empty result would prove nothing"
    actual_counts = _count_normalized_rows(actual)
    expected_counts = _count_normalized_rows(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], []), "unexpected rows, missing rows"


def is_valid_tax_id(tax_id: str) -> bool:
    """Validate a formatted CPF or CNPJ with the standard mod-11 check digit algorithm."""
    if re.fullmatch(r"\d{3}\.\d{3}\.\d{3}-\d\d", tax_id):
        weights = range(2, 12)
    elif re.fullmatch(r"\d\d\.\d{3}\.\d{3}/\d{4}-\d\d", tax_id):
        weights = [*range(2, 10)] * 2
    else:
        return False
    digits = [int(character) for character in tax_id if character.isdigit()]
    remainders = (
        sum(map(operator.mul, reversed(digits[:end]), weights)) % 11 for end in (-2, -1)
    )
    return len(set(digits)) > 1 and digits[-2:] == [
        0 if remainder < 2 else 11 - remainder for remainder in remainders
    ]


def assert_near_expectation(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within six standard deviations of its mean."""
    assert abs(count - trials * probability) <= 6 * math.sqrt(
        trials * probability * (1 - probability)
    )


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _count_normalized_rows(arrow_table: pa.Table) -> Counter:
    """Count the occurrences of each row, normalizing floats for comparison.

    Means depend on summation order, so they are rounded to 11 significant digits. Other values stay exact.
    """

    def normalize_value(column: str, value: object) -> object:
        if not isinstance(value, float):
            return value
        return f"{value:.10e}" if column.startswith("mean_") else repr(value + 0.0)

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in arrow_table.to_pylist()
    )

"""Compare each query that has a SQL equivalent against its DuckDB reference result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from marmita.cli import available_queries
from marmita.queries import feeds, feeds_sql
from tests.support import assert_matches_sql


def collect_sql_query_cases() -> list:
    cases = [
        pytest.param(
            lambda *args: feeds.quote_etl(*args).drop("line"),
            feeds_sql.QUOTE_OUTCOMES,
            id="quote_etl",
        )
    ]
    for name, query in available_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            statement := getattr(import_module(sql_module), name.upper(), None)
        ):
            cases.append(pytest.param(query, statement, id=name))
    return cases


@pytest.mark.parametrize(("query", "statement"), collect_sql_query_cases())
def test_matches_sql_on_sample_tables(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("query", "statement"), collect_sql_query_cases())
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_dir, as_if_large, query, statement
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)

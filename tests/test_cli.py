"""Tests for the CLI, run against the test Spark session."""

import pytest

from marmita import cli


@pytest.fixture
def marmita(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main([*command.split(), "--lake", lake.root])


def only_names(df):
    return df.select("first_name")


def test_list_prints_available_queries(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())


@pytest.mark.parametrize("query", ["flag_black_friday", "silver_orders"])
def test_run_writes_query_result(spark, marmita, odd_dir, tmp_path, query):
    marmita(f"run {query} --data {odd_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 120


def test_seeded_documents_are_loaded_to_warehouse_and_rewritten_to_silver(
    spark, marmita, lake
):
    marmita("seed documents --rows 5 --runs 2 --seed 1")
    marmita("elt-documents")
    marmita(f"rewrite users --transform {__name__}:only_names")
    assert (
        spark.table("datalake.users")
        .join(spark.table("datalake.payments"), "cpf")
        .count()
        == 10
    )
    assert spark.read.parquet(lake.silver("users")).columns == ["first_name"]


def test_seeded_landing_files_are_ingested(spark, marmita, lake):
    marmita("seed landing --rows 5 --seed 1")
    marmita("ingest kafka orders --schema food_orders")
    assert spark.read.parquet(lake.bronze("kafka_orders")).dropna().count() == 5

"""Tests for erasing personal data from the lake. All CPFs are synthetic."""

from pathlib import Path

import pytest

from marmita import cli
from marmita.lake import Lake
from marmita.plans.erasure import LINKED_TABLES, erase_persons
from marmita.sources.snapshots import add_snapshot_version, read_snapshot
from tests.support import make_raw_table, table, collect_sorted_tuples

GONE = "123.456.789-09"
STAYS = "987.654.321-00"
PLACEHOLDER = "000.000.000-00"
PEOPLE = [
    {"seq": seq, "cpf": cpf}
    for seq, cpf in enumerate([GONE, "12345678909", STAYS, PLACEHOLDER, None])
]
ORDERS = [
    ("a", GONE, "own"),
    ("b", GONE, "shared"),
    ("c", STAYS, "shared"),
    ("d", None, None),
]
# The first two rows of each table belong to the person being erased.
BRONZE_TABLES = {
    **dict.fromkeys(["app_users", "customer_profiles", "drivers"], PEOPLE),
    "food_orders": [
        dict(zip(["order_id", "user_id", "payment_id"], order, strict=True))
        for order in ORDERS
    ],
    "order_status": [
        {"order_id": order_id, "status": "Accepted"}
        for order_id in ["a", "b", "c", "c", "A"]
    ],
    "payments": [{"uuid": uuid} for uuid in ["own", "own", "shared", "unnamed"]],
}


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return a lake whose path has characters a catalog may escape. Its tables must still resolve to this lake."""
    return Lake(str(tmp_path / "a lake at 100%"))


def populate_bronze_tables(spark, lake, write_table) -> None:
    for name, rows in BRONZE_TABLES.items():
        write_table(make_raw_table(spark, name, rows).coalesce(1), lake.bronze(name))


def make_erasure_requests(spark):
    return table(
        spark, "cpf STRING", [(GONE,), (GONE,), (PLACEHOLDER,), ("",), (None,)]
    )


def assert_erased(spark, lake) -> None:
    for name, rows in BRONZE_TABLES.items():
        assert collect_sorted_tuples(
            read_snapshot(spark, lake.bronze(name))
        ) == collect_sorted_tuples(make_raw_table(spark, name, rows[2:]))


def test_erase_command_reads_cpf_file_and_prints_paths_to_purge(
    spark, lake, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    populate_bronze_tables(spark, lake, add_snapshot_version)
    (tmp_path / "cpfs.txt").write_text(f"{GONE}\n\n")
    cli.main(["erase", str(tmp_path / "cpfs.txt"), "--lake", lake.root])
    assert_erased(spark, lake)
    assert [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    ] == sorted(LINKED_TABLES)

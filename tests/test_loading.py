"""Tests for upserts, incremental loads and quarantined records. All rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from marmita.plans import deliveries, orders, silver, uploads
from tests.support import (
    get_file_mtimes,
    make_raw_table,
    stopping_after,
    table,
    collect_sorted_tuples,
)

KEYED_SCHEMA = "key BIGINT, seq INT, value STRING"
UUID = "0F8FAD5B-D9CB-469F-A165-70867728950E"
COURIERS = [
    {"seq": 1, "driver_id": 1, "uuid": UUID, "vehicle_year": "2020"},
    {"seq": 2, "driver_id": 2, "uuid": UUID, "cpf": "1" * 15},
    {"seq": 3, "driver_id": 2, "uuid": UUID},
    {"seq": 4, "driver_id": None, "uuid": UUID},
]


@pytest.mark.parametrize("arrival", ["aba", "ba"])
def test_current_status_is_independent_of_load_order(spark, lake, arrival):
    loads = {
        "a": [
            ("o1", "Delivered", "2024-01-01 11:00:00", ""),
            ("o2", "Cancelled", "2024-01-01 11:00:00", ""),
        ],
        "b": [
            ("o1", "Accepted", "2024-01-01 10:00:00", ""),
            ("o2", "Completed", "2024-01-01 11:00:00.0", ""),
        ],
    }
    for load_name in arrival:
        current_df = deliveries.merge_order_status(
            make_raw_table(spark, "order_status", loads[load_name]), lake
        )
    ten_am = datetime(2024, 1, 1, 10)
    eleven_am = datetime(2024, 1, 1, 11)
    assert collect_sorted_tuples(current_df) == [
        ("o1", "Delivered", eleven_am, ten_am),
        ("o2", "Cancelled", eleven_am, eleven_am),
    ]


def test_late_orders_rewrite_only_affected_partitions_without_double_counting(
    spark, lake
):
    def load_orders(load_name, **order_dates):
        rows = [
            {"order_id": key, "order_date": f"{day} 12:00:00", "total_amount": 1.5}
            for key, day in order_dates.items()
        ]
        summary_df = orders.load_daily_summary(
            make_raw_table(spark, "food_orders", rows * 2), lake, load_name
        )
        return collect_sorted_tuples(
            summary_df, "order_day", "order_count", "added_count", "total_cents"
        )

    load_orders("first", a="2024-01-05", b="2024-02-05")
    january_mtimes = get_file_mtimes(f"{lake.gold('daily_orders')}/month=2024-01-01")
    expected = [(date(2024, 1, 5), 1, 1, 150), (date(2024, 2, 5), 2, 1, 300)]
    for load_name in ("late", "late", "resent"):
        assert load_orders(load_name, b="2024-02-05", c="2024-02-05") == expected
    assert (
        january_mtimes
        and get_file_mtimes(f"{lake.gold('daily_orders')}/month=2024-01-01")
        == january_mtimes
    )


@pytest.mark.parametrize("renames", range(6))
def test_rerun_with_reused_name_completes_load_interrupted_at_any_rename(
    spark, lake, renames
):
    def load_orders(*days):
        rows = [{"order_id": day, "order_date": f"2024-{day} 12:00:00"} for day in days]
        return orders.load_daily_summary(
            make_raw_table(spark, "food_orders", rows), lake, "only"
        )

    load_orders("01-01")
    with stopping_after(renames):
        load_orders("01-02", "02-01")
    assert (
        collect_sorted_tuples(load_orders("01-02", "02-01"), "order_count")
        == [(1,)] * 3
    )


@pytest.mark.parametrize("renames", range(2))
def test_replay_moves_repaired_order_from_quarantine_to_silver_after_interruption(
    spark, lake, renames
):
    valid_row = ("good", "u", "r", 1, "d", "2024-05-31 23:59:59", 1.0, "p", "")
    rows = [
        valid_row,
        ("undated", *valid_row[1:5], "soon", -1.0, "p", ""),
        ("unlinked", None, *valid_row[2:6], None, "p", ""),
    ]
    silver.silver_orders(make_raw_table(spark, "food_orders", rows), lake)
    statuses = make_raw_table(
        spark, "order_status", [("undated", "Order Placed", "2024-06-01 10:00:00", "")]
    )
    payments = make_raw_table(spark, "payments", [{"uuid": "p", "amount": 2.5}] * 2)
    with stopping_after(renames):
        silver.replay_quarantine(statuses, payments, lake)
    replayed = silver.replay_quarantine(statuses, payments, lake)
    assert collect_sorted_tuples(replayed.rows, "order_id", "amount_cents") == [
        ("good", 100),
        ("undated", 250),
    ]
    assert collect_sorted_tuples(
        replayed.quarantined, "total_amount", "amount_cents", "reject_reason"
    ) == [(None, 250, "missing_key")]


def test_silver_orders_row_counts_reconcile(spark, lake):
    valid_row = ("good", "u", "r", 1, "d", "2024-05-31 23:59:59", 0.0, "p", "")
    rows = [
        valid_row,
        valid_row,
        ("undated", *valid_row[1:5], "soon", *valid_row[6:]),
        ("unlinked", None, *valid_row[2:]),
    ]
    published, counts = silver.silver_orders(
        make_raw_table(spark, "food_orders", rows), lake
    )
    assert counts == silver.OrderCounts(read=4, repeated=1, accepted=1, rejected=2)
    assert Path(lake.silver("orders"), "order_month=2024-05-01").is_dir()
    reasons = collect_sorted_tuples(
        published.quarantined, "reject_reason", "order_date"
    )
    assert reasons == [("bad_date", "soon"), ("missing_key", valid_row[5])]


def test_silver_jobs_quarantine_records_without_keys(spark, lake):
    users = silver.build_silver_users(
        make_raw_table(spark, "app_users", [{"seq": 1}, {"seq": 2, "uuid": "a"}]), lake
    )
    assert collect_sorted_tuples(users.quarantined, "seq", "reason") == [
        (1, "null_key")
    ]

    docs = table(
        spark,
        "seq INT, doc STRING",
        enumerate(['{"uuid": "a"}', '{"uuid": 7}', '{"uuid"']),
    )
    assert collect_sorted_tuples(
        silver.build_silver_payments(docs, lake).quarantined, "doc", "reason"
    ) == [
        ('{"uuid"', "not_an_object"),
        ('{"uuid": 7}', "null_key"),
    ]

    make_path = "landing/kafka/merchants/2024_01_0{}_00_00_00.json".format
    files = make_raw_table(
        spark,
        "landing_files",
        [(make_path(1), '[{"merchant_id": "1"}]'), (make_path(2), "[{")],
    )
    assert collect_sorted_tuples(
        uploads.build_merchant_master(files, lake).quarantined,
        "file_path",
        "reason",
        "file_text",
        "record",
    ) == [
        (make_path(1), "null_key", None, '{"merchant_id":"1"}'),
        (make_path(2), "corrupt", "[{", None),
    ]

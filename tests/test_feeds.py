"""Tests for HTTP fetching and the feed jobs. All responses are stubbed; no test uses the network."""

import io
import json
import logging
import re
from dataclasses import replace
from datetime import date, datetime
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from marmita.functions.tiers import Tiers
from marmita.plans import polling, quotes, rosters
from marmita.queries import feeds, streams
from marmita.sources import http
from marmita.sources.http import Response, Client, FetchError, fetch
from tests.support import (
    make_raw_table,
    stopping_after,
    table,
    collect_sorted_tuples,
    write_raw_tables,
)


def make_stub_client(spark, **responses_by_url):
    """Return a client that serves each URL's stubbed responses by attempt, and a call-count accumulator."""
    calls = spark.sparkContext.accumulator(0)

    def transport(request, attempt, timeout):
        calls.add(1)
        return Response(request["url"], *responses_by_url[request["url"]][attempt])

    return Client(transport, concurrency=2), calls


def test_fetch_limits_retries_and_does_not_refetch_on_read(spark, lake):
    client, calls = make_stub_client(
        spark,
        at_once=[(200, "null")],
        at_last=[(None, None), (200, "{} x"), (201, "[1]")],
        garbled=[(200, ""), (200, None), (200, "NaN")],
        too_late=[(500, "{}"), (500, "{}"), (404, "{}"), (200, "{}")],
    )
    results = fetch(
        table(spark, "url STRING", zip(["at_once", "at_last", "garbled", "too_late"])),
        client,
        lake.root,
    )
    for _ in range(2):
        assert collect_sorted_tuples(results) == [
            ("at_last", 3, 201, "[1]", None),
            ("at_once", 1, 200, "null", None),
            ("garbled", 3, 200, None, "parse"),
            ("too_late", 3, 404, None, "status"),
        ]
    assert calls.value == 10


def test_fail_on_error_raises_for_failed_request(spark, lake):
    client, _ = make_stub_client(spark, down=[(None, None)] * 3)
    with pytest.raises(FetchError, match="down failed"):
        fetch(
            table(spark, "url STRING", [("down",)]),
            client,
            lake.root,
            fail_on_error=True,
        )


def test_network_transport_returns_errors_without_raising(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 2
        if request.host == "busy.example":
            raise HTTPError(request.full_url, 429, "Busy", None, None)
        if request.host == "slow.example":
            raise TimeoutError
        response = io.BytesIO('"é"'.encode())
        response.status = 200
        return response

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    urls = [
        "https://fine.example",
        "https://busy.example",
        "https://slow.example",
        "file:///etc/hostname",
    ]
    responses = [http.network_transport({"url": url}, 0, 2)[1:] for url in urls]
    assert responses == [(200, '"é"'), (429, None), (None, None), (None, None)]


def test_watchlist_requests_are_deduplicated_by_asset(spark, lake):
    watchlist = make_raw_table(
        spark, "asset_watchlist", enumerate(["up"] * 50 + ["down", None])
    )
    client, calls = make_stub_client(
        spark, up=[(200, '{"up": {"usd": 2}}')], down=[(503, None)] * 3
    )
    prices = quotes.fetch_watchlist_prices(
        watchlist, quotes.build_price_requests(watchlist, "{key}"), client, lake
    )
    outcomes = collect_sorted_tuples(prices.groupBy("outcome", "usd").count())
    assert outcomes == [("fetch_failed", None, 1), ("no_key", None, 1), ("ok", 2, 50)]
    assert calls.value == 4


def test_quote_report_matches_stored_values_and_is_idempotent(spark, odd_dir, lake):
    feeds.quote_etl(spark, odd_dir, lake)
    rows = feeds.quote_etl(spark, odd_dir, lake).collect()
    stored = [row for row in rows if row.outcome == "stored"]
    assert stored and all(row.line is None for row in rows if row.outcome != "stored")
    for row in stored:
        reported_values = re.fullmatch(
            r"Bitcoin price: (\S+), change: (\S+)", row.line
        ).groups()
        assert [
            None if text == "None" else float(text) for text in reported_values
        ] == [row.usd, row.change]
    assert collect_sorted_tuples(spark.read.text(lake.report("quotes"))) == sorted(
        (row.line,) for row in stored
    )


def test_strict_extraction_fails_on_missing_price(spark):
    def count_assets(body):
        response = {
            "response_id": 7,
            "feed": "quote",
            "asset": "a",
            "http_status": 200,
            "body": body,
        }
        return quotes.explode_quoted_assets(
            make_raw_table(spark, "feed_responses", [response]), strict=True
        ).count()

    assert count_assets('{"a": {"usd": 1}, "b": {}}') == 2
    for body in ('{"a": {"usd": "1"}}', "{}"):
        with pytest.raises(PySparkException, match="Response 7 lacks"):
            count_assets(body)


def test_thresholds_labels_and_handlers_are_configurable(spark, lake, caplog):
    prices = table(spark, "usd DOUBLE", zip([1.0, 2.0, None]))
    tiers = Tiers({"dear": 1}, lowest="cheap")
    routed_df = quotes.route_by_tier(
        prices, lake, tiers, {"dear": quotes.make_message_handler("sell")}
    )
    assert collect_sorted_tuples(routed_df) == [
        (None, None, None),
        (1.0, "cheap", None),
        (2.0, "dear", "sell"),
    ]
    assert spark.read.parquet(f"{lake.gold('routed_quotes')}/tier=dear").count() == 1

    quotes.classify(prices, lake, tiers, "It is {tier}")
    assert collect_sorted_tuples(
        spark.read.text(lake.report("price_log")), "value"
    ) == [("It is cheap",), ("It is dear",)]

    with caplog.at_level(logging.INFO, "marmita"):
        quotes.process_above_threshold(prices, lake, threshold=1)
    assert "Processed 1 quotes and skipped 2" in caplog.text


def test_empty_roster_is_stored_and_failed_fetch_uses_fallback(spark, lake):
    body = '{"number": 0, "people": []}'
    responses = [
        {"response_id": status, "feed": "roster", "http_status": status, "body": body}
        for status in (200, 500)
    ]
    fallback = [{"name": "N", "craft": "C"}]
    people = rosters.write_roster_report(
        make_raw_table(spark, "feed_responses", responses),
        lake,
        fallback,
        greeting="Oi",
    )
    assert collect_sorted_tuples(people, "response_id", "line") == [
        (500, "N is currently in space flying on the C! Oi")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(lake.silver("rosters")), "response_id", "head_count"
    ) == [(200, 0), (500, 1)]


def test_polled_responses_are_read_by_batch_and_streaming_queries(
    spark, lake, tmp_path
):
    client, calls = make_stub_client(
        spark, bitcoin=[(200, '{"bitcoin": {"usd": 80000}}')]
    )
    requests = polling.build_quote_requests(spark, "{asset}", ["bitcoin"])
    raw_dir = str(tmp_path / "raw")
    for day in (1, 1, 2):
        polling.poll_feeds(requests, client, lake, raw_dir, datetime(2025, 1, day))
    assert calls.value == 2
    assert collect_sorted_tuples(
        feeds.quote_daily_bars(spark, raw_dir), "close_usd", "previous_close"
    ) == [(8e4, None), (8e4, 8e4)]
    assert collect_sorted_tuples(
        streams.stream_quotes(spark, raw_dir, lake), "tier"
    ) == [("high",), ("high",)]


def test_current_price_comes_from_latest_poll(spark, lake, tmp_path):
    requests = polling.build_quote_requests(spark, "{asset}", ["bitcoin"])
    raw_dir = write_raw_tables(tmp_path, {"asset_watchlist": [(1, "bitcoin")]})
    for day in (1, 2, 4, 3):
        client, _ = make_stub_client(
            spark, bitcoin=[(200, json.dumps({"bitcoin": {"usd": day}}))]
        )
        polling.poll_feeds(requests, client, lake, raw_dir, datetime(2025, 1, day))
    assert collect_sorted_tuples(
        feeds.http_fanout(spark, raw_dir, url_template="{asset}"), "usd"
    ) == [(4.0,)]


def test_resumed_fetch_requests_only_missing_chunks(spark, lake):
    urls = [f"u{i}" for i in range(30)]
    client, calls = make_stub_client(spark, **dict.fromkeys(urls, [(200, "1")]))
    client = replace(client, requests_per_task=5)
    requests = table(spark, "url STRING", zip(urls))
    with stopping_after(2):
        fetch(requests, client, lake.bronze("answers"))
    assert calls.value == len(urls)
    assert collect_sorted_tuples(
        fetch(requests, client, lake.bronze("answers")), "url"
    ) == sorted(zip(urls))
    assert 0 < calls.value - len(urls) < len(urls) / 2


def test_daily_poll_sends_params_once_per_day_and_forward_fills_failures(spark, lake):
    watchlist = table(spark, "asset STRING", zip(["a b", "a b", None]))
    url = "service?key=1&ids=a%20b&on=2025-01-0{}"
    client, calls = make_stub_client(
        spark,
        **{
            url.format(1): [(200, '{"a b": {"usd": 5}}')],
            url.format(2): [(500, "")] * 3,
        },
    )
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    for days in ([second_day], [first_day, second_day], [first_day], []):
        polling.poll_prices(
            watchlist,
            days,
            "service?key=1",
            {"ids": "{asset}", "on": "{poll_day}"},
            client,
            lake,
        )
    assert calls.value == 4
    prices = collect_sorted_tuples(
        polling.read_daily_prices(spark, lake),
        "poll_day",
        "usd",
        "current_usd",
        "priced_on",
    )
    assert prices == [(first_day, 5, 5, first_day), (second_day, None, 5, first_day)]


def test_classification_is_idempotent_for_same_run_name(spark, odd_dir, lake):
    for _ in range(2):
        line_count = (
            feeds.classify_tiers(spark, odd_dir, lake, run_name="daily")
            .dropna(subset="log_line")
            .count()
        )
    assert spark.read.text(lake.report("price_log")).count() == line_count > 0

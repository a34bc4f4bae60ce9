"""Quote and roster feed queries. HTTP jobs replay logged responses instead of using the network."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    size,
    to_date,
    try_element_at,
    when,
)

from marmita.functions.text import render
from marmita.lake import Lake
from marmita.plans import polling, quotes, rosters
from marmita.sources.http import fetch
from marmita.sources.replay import (
    build_replay_requests,
    create_replay_client,
    with_answer_of_day,
    with_latest_response,
)
from marmita.sources.reports import replace_lines
from marmita.sources.tables import read_table

PRICE_SERVICE = "https://quotes.example/price"
PRICE_PARAMETERS = {"ids": "{asset}", "vs_currencies": "usd"}
PRICE_URL = PRICE_SERVICE + "?ids={crypto}&vs_currencies=usd"
ACCESS_LOG_LINE = "{fetched_at} GET {url}: {http_status}"


def http_fetch(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay each logged request with at most three attempts and return its result or failure."""
    requests = build_replay_requests(_read_responses(spark, data_dir)).drop(
        "response_ids"
    )
    return fetch(
        requests,
        create_replay_client(spark),
        (lake or Lake.scratch(spark)).bronze("feed_answers"),
    )


def http_fanout(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    url_template: str = PRICE_URL,
) -> DataFrame:
    """Fetch the price for each watchlist entry, with one request per distinct asset."""
    watchlist = read_table(spark, data_dir, "asset_watchlist")
    requests = with_latest_response(
        quotes.build_price_requests(watchlist, url_template),
        _read_responses(spark, data_dir),
    )
    return quotes.fetch_watchlist_prices(
        watchlist, requests, create_replay_client(spark), lake or Lake.scratch(spark)
    )


def poll_price_log(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Poll each watchlist asset for each day in the response log, forward-filling missing prices."""
    lake = lake or Lake.scratch(spark)
    responses = _read_responses(spark, data_dir)
    # Safe to collect to the driver: at most one entry per calendar day.
    days = responses.agg(collect_set(to_date("fetched_at"))).first()[0]
    watchlist = read_table(spark, data_dir, "asset_watchlist")
    client = create_replay_client(spark)
    with_responses = partial(with_answer_of_day, log=responses, day="poll_day")
    polling.poll_prices(
        watchlist, days, PRICE_SERVICE, PRICE_PARAMETERS, client, lake, with_responses
    )
    return polling.read_daily_prices(spark, lake)


def quote_etl(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay each bitcoin request, extract the price and 24-hour change, and produce a report line."""
    responses = _read_responses(spark, data_dir).filter(
        (col("feed") == "quote") & (col("asset") == quotes.ASSET)
    )
    results = quotes.quote_etl(
        build_replay_requests(responses),
        create_replay_client(spark),
        lake or Lake.scratch(spark),
    )
    successful_response_id = when(
        isnull("failure"), try_element_at("response_ids", "attempts")
    )
    return results.select(
        "request_id",
        successful_response_id.alias("response_id"),
        "outcome",
        "usd",
        "change",
        "line",
    )


def extract_json_path(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Explode each quote payload into one typed row per asset."""
    return quotes.explode_quoted_assets(_read_responses(spark, data_dir), strict)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested asset's ``usd`` price and 24-hour ``change`` from each successful quote response."""
    return quotes.parse_quotes(_read_responses(spark, data_dir), asset=None)


def filter_threshold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Process and return only the bitcoin quotes above 75,000 USD."""
    return quotes.process_above_threshold(
        _read_bitcoin_prices(spark, data_dir), lake or Lake.scratch(spark)
    )


def classify_tiers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Classify each bitcoin quote as high or low at a 50,000 USD threshold and return it with its log line.

    Each run appends to the log. Passing a ``run_name`` makes the append idempotent.
    """
    return quotes.classify(
        _read_bitcoin_prices(spark, data_dir),
        lake or Lake.scratch(spark),
        run_name=run_name,
    )


def route_and_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route each bitcoin quote to the handler for its tier (high, medium or low) and combine the results."""
    return quotes.route_by_tier(
        _read_bitcoin_prices(spark, data_dir), lake or Lake.scratch(spark)
    )


def quote_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per asset."""
    return quotes.compute_daily_bars(
        quotes.parse_quotes(_read_responses(spark, data_dir), asset=None)
    )


def price_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contiguous periods that bitcoin spent in each price tier."""
    return quotes.compute_tier_periods(
        quotes.parse_quotes(_read_responses(spark, data_dir))
    ).drop("asset")


def write_report_lines(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    template: str = ACCESS_LOG_LINE,
) -> DataFrame:
    """Write a templated access log with one line per attempt that received a response, then read it back."""
    path = (lake or Lake.scratch(spark)).report("access_log")
    replace_lines(
        _read_responses(spark, data_dir).withColumn("line", render(template)),
        "line",
        path,
    )
    return spark.read.text(path).toDF("line")


def fetch_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and listed head counts per roster fetch, using the fallback crew for failed fetches."""
    resolved_rosters = rosters.with_fallback(
        rosters.parse_rosters(_read_responses(spark, data_dir))
    )
    return resolved_rosters.withColumn("listed_count", size("people")).drop("people")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each roster payload into one row per crew member, keeping the reported head count."""
    return rosters.explode_crew_members(
        rosters.parse_rosters(_read_responses(spark, data_dir))
    )


def roster_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a greeting for each crew member on each roster, using the fallback crew for failed fetches."""
    return rosters.write_roster_report(
        _read_responses(spark, data_dir), lake or Lake.scratch(spark)
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def _read_bitcoin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.parse_quotes(_read_responses(spark, data_dir)).select(
        "response_id", "fetched_at", "usd"
    )

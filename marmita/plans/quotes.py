"""Price feed jobs: fetch quotes, parse their payloads, and process the prices.

A payload maps asset names to objects such as ``{"usd": 61250.5, "usd_24h_change": -1.2}``. Only JSON
numbers count as prices; numeric strings do not.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    try_element_at,
    unix_date,
    when,
)

from marmita.functions.columns import first_matching_label
from marmita.functions.json_values import object_schema, variant_as_type, with_json
from marmita.functions.text import render
from marmita.functions.tiers import Tiers, is_above
from marmita.functions.times import from_unix_seconds
from marmita.lake import Lake
from marmita.operators.joins import lookup
from marmita.operators.ordered import collapse_runs
from marmita.operators.profiling import observe_counts
from marmita.operators.routing import Handler, route
from marmita.sources.http import Client, fetch, format_url, is_success
from marmita.sources.reports import append_lines, replace_lines
from marmita.sources.snapshots import replace_snapshot
from marmita.workspace import cached

log = logging.getLogger(__name__)

ASSET = "bitcoin"

# Price thresholds for tiering and processing, in US dollars.
THREE_TIERS = Tiers({"high": 72_000, "medium": 40_000}, lowest="low")
TWO_TIERS = Tiers({"high": 50_000}, lowest="low")
PROCESSING_THRESHOLD = 75_000

# Lake column name -> numeric payload field.
_NUMERIC_FIELDS = {
    "usd": "usd",
    "change": "usd_24h_change",
    "market_cap": "usd_market_cap",
    "volume": "usd_24h_vol",
}
_PAYLOAD_SCHEMA = (
    f"map<string,{object_schema([*_NUMERIC_FIELDS.values(), 'last_updated_at'])}>"
)


def make_message_handler(message: str) -> Handler:
    """Create a handler that adds a constant ``message`` column."""
    return lambda quotes: quotes.withColumn("message", lit(message))


TIER_HANDLERS = {
    "high": make_message_handler("High Price processed"),
    "medium": make_message_handler("Medium Price processed"),
    "low": make_message_handler("Low Price processed"),
}


def parse_quotes(responses: DataFrame, asset: str | None = ASSET) -> DataFrame:
    """Parse the requested ``usd`` and ``change`` from each successful response for ``asset`` (None for all).

    A field missing from the body is null. Also supports streaming DataFrames.
    """
    filtered = responses if asset is None else responses.filter(col("asset") == asset)
    return _parse_payloads(filtered).select(
        "response_id",
        "asset",
        "fetched_at",
        _requested_asset_field("usd"),
        _requested_asset_field("change"),
    )


def explode_quoted_assets(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Explode each payload into one typed row per asset, flagging whether the asset was ``requested``.

    With ``strict``, evaluating the result fails if a payload lacks the requested asset's price.
    """
    payloads = _parse_payloads(responses)
    if strict:
        error_message = render("Response {response_id} lacks the requested price")
        # As a filter the assertion always runs; as an unused column it would be optimized away.
        payloads = payloads.filter(
            assert_true(
                isnotnull(_requested_asset_field("usd")), error_message
            ).isNull()
        )
    entries = payloads.withColumnRenamed("asset", "asked").select(
        "*", explode("payload").alias("asset", "quote")
    )
    quote = col("quote")
    return entries.filter(quote.isNotNull()).select(
        "response_id",
        "asset",
        equal_null("asset", "asked").alias("requested"),
        *(_number(quote, name) for name in _NUMERIC_FIELDS),
        from_unix_seconds(variant_as_type(quote["last_updated_at"], "bigint")).alias(
            "updated_at"
        ),
    )


def quote_etl(
    requests: DataFrame, client: Client, lake: Lake, asset: str = ASSET
) -> DataFrame:
    """Fetch quotes for one asset, extract the price and 24-hour change, and write a report line for each.

    A response without an object for the asset is retried like any other failure. Adds ``outcome`` (stored,
    transform_failed or extract_failed), ``usd``, ``change`` and ``line`` to the stored raw results.
    """

    def contains_asset(payload: object) -> bool:
        return isinstance(payload, dict) and isinstance(payload.get(asset), dict)

    responses = with_json(
        fetch(requests, client, lake.bronze("quote_answers"), contains_asset),
        "payload",
        "body",
        _PAYLOAD_SCHEMA,
    )
    quote = try_element_at("payload", lit(asset))
    is_complete = isnotnull(quote[_NUMERIC_FIELDS["usd"]]) & isnotnull(
        quote[_NUMERIC_FIELDS["change"]]
    )
    outcome = first_matching_label(
        {"extract_failed": isnotnull("failure"), "stored": is_complete},
        default="transform_failed",
    )
    prices = {
        name: when(is_complete, _number(quote, name)) for name in ("usd", "change")
    }
    display_values = {
        name: coalesce(col(name).cast("string"), lit("None")) for name in prices
    }
    line = render(
        "{title} price: {usd}, change: {change}",
        title=lit(asset.capitalize()),
        **display_values,
    )
    quotes = responses.withColumns({"outcome": outcome, **prices}).withColumn(
        "line", when(is_complete, line)
    )
    replace_lines(quotes, "line", lake.report("quotes"))
    return quotes.drop("payload")


def build_price_requests(watchlist: DataFrame, url_template: str) -> DataFrame:
    """Build one request for each distinct non-null ``asset`` in the watchlist."""
    return (
        watchlist.select("asset")
        .dropna()
        .distinct()
        .withColumn("url", format_url(url_template, "asset"))
    )


def with_price(responses: DataFrame) -> DataFrame:
    """Add ``usd``, the price of the row's ``asset`` parsed from ``body``, or null if it is not a number."""
    return with_json(responses, "payload", "body", _PAYLOAD_SCHEMA).select(
        *responses.columns, _requested_asset_field("usd")
    )


def fetch_watchlist_prices(
    watchlist: DataFrame, requests: DataFrame, client: Client, lake: Lake
) -> DataFrame:
    """Send the requests from :func:`build_price_requests` and add ``url``, ``outcome`` and ``usd`` to the watchlist.

    The outcome is ok, no_price, fetch_failed or no_key. A failure affects only its own asset.
    """
    prices = with_price(fetch(requests, client, lake.bronze("price_answers"))).select(
        "asset", "url", "failure", "usd"
    )
    failure_conditions = {
        "no_key": isnull("asset"),
        "fetch_failed": isnotnull("failure"),
        "no_price": isnull("usd"),
    }
    outcome = first_matching_label(failure_conditions, default="ok").alias("outcome")
    return lookup(watchlist, prices, "asset").select(
        *watchlist.columns, "url", outcome, "usd"
    )


def process_above_threshold(
    quotes: DataFrame, lake: Lake, threshold: float = PROCESSING_THRESHOLD
) -> DataFrame:
    """Store the quotes priced strictly above ``threshold``, and log the processed and skipped counts."""
    exceeds_threshold = is_above("usd", threshold)
    observed, counts = observe_counts(
        quotes, processed=exceeds_threshold, skipped=~exceeds_threshold
    )
    processed = observed.filter(exceeds_threshold).transform(
        make_message_handler("Price processed")
    )
    stored = replace_snapshot(processed, lake.gold("processed_quotes"))
    log.info("Processed %(processed)d quotes and skipped %(skipped)d", counts.get)
    return stored


def classify(
    quotes: DataFrame,
    lake: Lake,
    tiers: Tiers = TWO_TIERS,
    log_template: str = "Bitcoin price processed as {tier}.",
    run_name: str | None = None,
) -> DataFrame:
    """Add each quote's ``tier`` and ``log_line``, and append the lines to the price log."""
    labelled = quotes.withColumn("tier", tiers.label("usd")).withColumn(
        "log_line", render(log_template)
    )
    append_lines(labelled, "log_line", lake.report("price_log"), run_name)
    return labelled


def route_by_tier(
    quotes: DataFrame,
    lake: Lake,
    tiers: Tiers = THREE_TIERS,
    handlers: Mapping[str, Handler] = TIER_HANDLERS,
) -> DataFrame:
    """Route each quote to the handler for its ``tier`` and store the combined result, partitioned by tier."""
    with cached(quotes.withColumn("tier", tiers.label("usd"))) as labelled:
        return replace_snapshot(
            route(labelled, "tier", handlers), lake.gold("routed_quotes"), ["tier"]
        )


def compute_daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) bars per asset, with the previous calendar day's close."""
    arrival_order = struct("fetched_at", "response_id")
    daily_groups = quotes.filter(isnotnull("usd")).groupBy(
        "asset", to_date("fetched_at").alias("quote_day")
    )
    bars = daily_groups.agg(
        min_by("usd", arrival_order).alias("open_usd"),
        F.max("usd").alias("high_usd"),
        F.min("usd").alias("low_usd"),
        max_by("usd", arrival_order).alias("close_usd"),
        count("*").alias("quote_count"),
    )
    previous_day_window = (
        Window.partitionBy("asset").orderBy(unix_date("quote_day")).rangeBetween(-1, -1)
    )
    return bars.withColumn(
        "previous_close", F.max("close_usd").over(previous_day_window)
    )


def compute_tier_periods(quotes: DataFrame, tiers: Tiers = THREE_TIERS) -> DataFrame:
    """Collapse each asset's consecutive quotes in the same price tier into periods, numbered per asset."""
    priced = quotes.filter(isnotnull("usd"))
    labelled = priced.select(
        "asset", "fetched_at", "response_id", "usd", tiers.label("usd").alias("tier")
    )
    aggregates = (
        count("*").alias("quote_count"),
        F.min("usd").alias("min_usd"),
        F.max("usd").alias("max_usd"),
    )
    periods = collapse_runs(
        labelled, "asset", ["fetched_at", "response_id"], ["tier"], *aggregates
    )
    return periods.withColumnRenamed("run_no", "spell_no")


def _parse_payloads(responses: DataFrame) -> DataFrame:
    successful = responses.filter((col("feed") == "quote") & is_success("http_status"))
    return with_json(successful, "payload", "body", _PAYLOAD_SCHEMA)


def _requested_asset_field(name: str) -> Column:
    """Extract a numeric field from the payload entry for the row's ``asset``."""
    return _number(try_element_at("payload", "asset"), name)


def _number(quote: Column, name: str) -> Column:
    return variant_as_type(quote[_NUMERIC_FIELDS[name]], "double").alias(name)

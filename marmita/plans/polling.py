"""Poll the live feeds into a response log, the source for all downstream feed jobs and streams."""

from calendar import timegm
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from marmita.functions.text import render
from marmita.functions.times import BATCH_NAME_FORMAT, month_start, timestamp_literal
from marmita.lake import Lake
from marmita.operators.joins import anti_join
from marmita.operators.ordered import with_position
from marmita.plans.quotes import build_price_requests, with_price
from marmita.sources.batches import BATCH, append_batch, batch_path
from marmita.sources.filed_batches import DatePartitionedBatches
from marmita.sources.folders import Folder, generate_version_name
from marmita.sources.http import Client, fetch, add_query_parameters

# Low ID bits reserved for the request number. The high bits hold the poll's epoch second, so IDs increase over time.
_REQUEST_BITS = 30
_POLL_KEY_COLUMNS = ["asset", "poll_day", "url"]
_PRICE_LOG_DDL = """
    asset STRING, poll_day DATE, url STRING, response_id BIGINT, attempts INT, http_status INT, body STRING,
    failure STRING"""


def build_quote_requests(
    spark: SparkSession, url_template: str, assets: Sequence[str]
) -> DataFrame:
    """Build one quote request per asset."""
    watchlist = spark.range(1).select(explode(lit(list(assets))).alias("asset"))
    return build_price_requests(watchlist, url_template).withColumn(
        "feed", lit("quote")
    )


def build_roster_request(spark: SparkSession, url: str) -> DataFrame:
    return (
        spark.range(1)
        .select(lit(None).cast("string"), lit(url), lit("roster"))
        .toDF("asset", "url", "feed")
    )


def poll_feeds(
    requests: DataFrame, client: Client, lake: Lake, data_dir: str, polled_at: datetime
) -> None:
    """Send requests (``feed``, ``asset`` and a unique ``url``) and append the responses to ``feed_responses``.

    Only the last attempt of each request is logged. The poll is skipped if a batch for ``polled_at`` already exists.
    """
    log_path = f"{data_dir}/feed_responses.parquet"
    batch_name = polled_at.strftime(BATCH_NAME_FORMAT)
    if Folder(requests.sparkSession, batch_path(log_path, batch_name)).exists():
        return
    request_id = col("position") + (timegm(polled_at.utctimetuple()) << _REQUEST_BITS)
    requests_with_ids = (
        with_position(requests, ["url"])
        .rows.withColumn("request_id", request_id)
        .drop("position")
    )
    responses = fetch(requests_with_ids, client, lake.bronze("last_poll")).select(
        col("request_id").alias("response_id"),
        "request_id",
        "feed",
        "asset",
        "url",
        timestamp_literal(polled_at).alias("fetched_at"),
        "http_status",
        col("failure").alias("error_text"),
        "body",
    )
    append_batch(responses, log_path, batch_name)


def poll_prices(
    watchlist: DataFrame,
    days: Sequence[date],
    base_url: str,
    query_params: Mapping[str, str],
    client: Client,
    lake: Lake,
    prepare_requests: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> None:
    """Fetch the price of each watchlist asset for each day, and append the raw responses to the price log.

    The values of ``query_params`` are templates that may reference ``{asset}`` and ``{poll_day}``. Polls already
    logged, including failed ones, are skipped. ``prepare_requests`` can add columns the client's transport needs.
    """
    price_log = _price_log(watchlist.sparkSession, lake)
    poll_day = explode(lit(sorted(set(days))).cast("array<date>")).alias("poll_day")
    url = add_query_parameters(
        base_url, {name: render(template) for name, template in query_params.items()}
    )
    all_requests = (
        watchlist.select("asset")
        .dropna()
        .distinct()
        .select("asset", poll_day)
        .withColumn("url", url)
    )
    pending_requests = anti_join(
        all_requests,
        price_log.read({day.replace(day=1) for day in days}),
        _POLL_KEY_COLUMNS,
    )
    responses = fetch(
        prepare_requests(pending_requests), client, lake.bronze("last_price_poll")
    )
    price_log.append(
        responses.to(price_log.schema).withColumn(BATCH, lit(generate_version_name()))
    )


def read_daily_prices(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return every logged poll with its price, plus the asset's forward-filled price and the date of that price."""
    asset_window = Window.partitionBy("asset").orderBy("poll_day")
    latest_price = F.max(when(isnotnull("usd"), struct("poll_day", "usd"))).over(
        asset_window
    )
    return (
        with_price(_price_log(spark, lake).read())
        .select(*_POLL_KEY_COLUMNS, "response_id", "usd", latest_price.alias("latest"))
        .withColumns(
            {"current_usd": col("latest.usd"), "priced_on": col("latest.poll_day")}
        )
        .drop("latest")
    )


def _price_log(spark: SparkSession, lake: Lake) -> DatePartitionedBatches:
    folder = Folder(spark, lake.bronze("price_polls"))
    return DatePartitionedBatches(
        folder,
        StructType.fromDDL(_PRICE_LOG_DDL),
        "month",
        month_start("poll_day"),
        ["poll_day"],
    )

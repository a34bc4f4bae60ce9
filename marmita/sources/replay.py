"""An HTTP transport that replays logged responses instead of using the network.

Replay reruns a feed job against the service's recorded responses, for backfills and for testing other retry
policies. Each request is joined to its few responses in Spark, so the log is never collected on one node.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    max_by,
    row_number,
    sort_array,
    struct,
    to_date,
)

from marmita.sources.http import Response, Client

_REQUESTS_PER_TASK = 500_000
_RESPONSES = "_answers"
_RESPONSE_COLUMNS = ("response_id", "url", "http_status", "body")


def create_replay_client(
    spark: SparkSession, max_attempts: int = Client.max_attempts
) -> Client:
    """Create a client for requests with logged responses attached. It calls no service, so it uses every core."""
    cores = spark.sparkContext.defaultParallelism
    return Client(
        _replay_response,
        max_attempts,
        concurrency=cores,
        requests_per_task=_REQUESTS_PER_TASK,
    )


def build_replay_requests(
    log: DataFrame, max_attempts: int = Client.max_attempts
) -> DataFrame:
    """Build one request per ``request_id`` with its first ``max_attempts`` responses and their ``response_ids``."""
    # Spark also applies a row_number limit before the shuffle, so a request with excessive retries stays cheap.
    attempt = row_number().over(Window.partitionBy("request_id").orderBy("response_id"))
    first_attempts = log.withColumn("attempt", attempt).filter(
        col("attempt") <= max_attempts
    )
    responses = sort_array(collect_list(struct(*_RESPONSE_COLUMNS)))
    return first_attempts.groupBy("request_id").agg(
        responses[0]["url"].alias("url"),
        responses["response_id"].alias("response_ids"),
        responses.alias(_RESPONSES),
    )


def with_latest_response(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Join each request, unique by ``url``, to the latest logged response for that URL, if any."""
    latest = array(max_by(struct(*_RESPONSE_COLUMNS), "response_id"))
    return requests.join(
        log.groupBy("url").agg(latest.alias(_RESPONSES)), "url", "left"
    )


def with_answer_of_day(requests: DataFrame, log: DataFrame, day: str) -> DataFrame:
    """Join each request, unique by ``url`` and ``day``, to that day's latest response and its ``response_id``."""
    latest = max_by(struct(*_RESPONSE_COLUMNS), struct("fetched_at", "response_id"))
    responses = log.groupBy("url", to_date("fetched_at").alias(day))
    responses = responses.agg(
        latest["response_id"].alias("response_id"), array(latest).alias(_RESPONSES)
    )
    return requests.join(responses, ["url", day], "left")


def _replay_response(
    request: Mapping[str, Any], attempt: int, timeout: float
) -> Response | None:
    responses = request[_RESPONSES] or []
    if attempt >= len(responses):
        return None
    return Response(
        responses[attempt]["url"],
        responses[attempt]["http_status"],
        responses[attempt]["body"],
    )

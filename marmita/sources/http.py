"""Fetch JSON over HTTP on the executors for a DataFrame of requests."""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marmita.functions.columns import ColumnOrName, to_column
from marmita.functions.text import percent_encode, placeholders, render
from marmita.operators.profiling import content_metrics
from marmita.sources.batches import append_batch
from marmita.sources.folders import Folder
from marmita.sources.snapshots import replace_snapshot
from marmita.workspace import cached, create_scratch_dir

_CHUNK = "_chunk"
_RESULT = pa.schema(
    {
        "url": pa.string(),
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
    }
)


class FetchError(RuntimeError):
    """Raised when a request fails and ``fail_on_error`` is set."""


class Response(NamedTuple):
    """The result of a single attempt. ``status`` is None if no response was received."""

    url: str
    status: int | None = None
    body: str | None = None


# Makes one attempt, given the request row, the zero-based attempt number and a timeout in seconds.
# Returns None if no further attempt can be made.
Transport = Callable[[Mapping[str, Any], int, float], Response | None]


def network_transport(
    request: Mapping[str, Any], attempt: int, timeout: float
) -> Response:
    """Send one GET request, with exponential backoff (1, 2, 4, ... seconds) before retries."""
    url = request["url"]
    if attempt:
        time.sleep(2 ** (attempt - 1))
    try:
        # Restrict the scheme: URLs come from input data, and urlopen can also read local files.
        if urlsplit(url).scheme not in ("http", "https"):
            return Response(url)
        with urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        ) as response:
            return Response(
                url, response.status, response.read().decode("utf-8", "replace")
            )
    except HTTPError as error:
        return Response(url, error.code)
    except (OSError, HTTPException, ValueError):
        return Response(url)


@dataclass(frozen=True)
class Client:
    """HTTP client configuration. At most ``concurrency`` requests are in flight across the cluster.

    Each task makes about ``requests_per_task`` requests, which limits how many are repeated if it fails.
    """

    transport: Transport = network_transport
    max_attempts: int = 3
    timeout_seconds: float = 10.0
    concurrency: int = 8
    requests_per_task: int = 1000


def is_success(status: ColumnOrName) -> Column:
    return to_column(status).between(200, 299)


def format_url(template: str, key: ColumnOrName) -> Column:
    """Substitute the percent-encoded key for the template's single ``{placeholder}``."""
    names = placeholders(template)
    if len(names) != 1:
        raise ValueError(f"A URL template needs exactly one placeholder: {template}")
    return render(template, **{names.pop(): percent_encode(key)})


def add_query_parameters(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append percent-encoded query parameters to the URL in order, omitting null values."""
    pairs = (
        concat(lit(f"{quote(name, safe='')}="), percent_encode(value))
        for name, value in parameters.items()
    )
    query = nullif(concat_ws("&", *pairs), lit(""))
    return concat_ws("&" if "?" in base_url else "?", lit(base_url), query)


def fetch(
    requests: DataFrame,
    client: Client,
    path: str,
    validator: Callable[[Any], bool] | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """GET each row's ``url``, write the raw results to ``path`` and read them back.

    Fetching is a side effect, so it runs eagerly, once; reading the result sends no requests. An attempt
    succeeds if it has a 2xx status and its body is a single JSON value that passes ``validator``, if given.

    The result has the request columns, followed by ``url``, ``attempts``, ``http_status``, ``body`` and
    ``failure`` (null on success, otherwise the last attempt's failure type: transport, status or parse).
    Request columns prefixed with an underscore are passed to the transport but excluded from the result.

    Large request sets are fetched and committed in chunks. After an interruption, a call with the same
    requests and ``path`` fetches only the missing chunks.
    """
    passthrough_fields = [
        field
        for field in requests.schema
        if field.name != "url" and not field.name.startswith("_")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_rows = [
                _fetch_one(request, client, validator) for request in batch.to_pylist()
            ]
            results = pa.RecordBatch.from_pylist(result_rows, _RESULT)
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + results.columns,
                passthrough_cols + _RESULT.names,
            )

    schema = StructType(passthrough_fields + from_arrow_schema(_RESULT).fields)

    def fetch_chunk(chunk_df: DataFrame) -> DataFrame:
        return chunk_df.repartition(client.concurrency).mapInArrow(
            fetch_batches, schema
        )

    with cached(requests):
        request_count, digest = requests.agg(
            *content_metrics("url", *passthrough_cols)
        ).first()
        chunks = math.ceil(
            request_count / (client.concurrency * client.requests_per_task)
        )
        if chunks > 1:
            _fetch_in_chunks(
                requests, ["url", *passthrough_cols], fetch_chunk, path, chunks, digest
            )
        else:
            replace_snapshot(fetch_chunk(requests), path)
    results_df = requests.sparkSession.read.schema(schema).parquet(
        path, recursiveFileLookup=True
    )
    if fail_on_error and (failed := results_df.where(isnotnull("failure")).first()):
        raise FetchError(
            f"GET {failed.url} failed ({failed.failure}); all results are at {path}"
        )
    return results_df


def _fetch_in_chunks(
    requests: DataFrame,
    key_cols: list[str],
    fetch_chunk: Callable[[DataFrame], DataFrame],
    path: str,
    chunks: int,
    digest: str,
) -> None:
    """Stage chunks in a directory keyed by the request digest, then move it to ``path`` once complete."""
    spark = requests.sparkSession
    target = Folder(requests.sparkSession, path)
    staging_dir = target.sibling(f"_unfinished/{target.name}/{digest}-{chunks}")
    requests_path = create_scratch_dir(spark, "requests")
    chunked_df = requests.withColumn(
        _CHUNK, pmod(xxhash64(to_json(struct(*key_cols))), lit(chunks))
    )
    chunked_df.repartition(_CHUNK).write.mode("append").partitionBy(_CHUNK).parquet(
        requests_path
    )
    for chunk_id in Folder(spark, requests_path).partition_values(_CHUNK):
        chunk_df = spark.read.schema(requests.schema).parquet(
            f"{requests_path}/{_CHUNK}={chunk_id}"
        )
        append_batch(fetch_chunk(chunk_df), staging_dir.path, chunk_id)
    target.replace_with(staging_dir)


def _fetch_one(
    request: Mapping[str, Any], client: Client, validator: Callable[[Any], bool] | None
) -> dict[str, Any]:
    result = {"url": request["url"], "attempts": 0, "failure": "transport"}
    for attempt in range(client.max_attempts):
        response = client.transport(request, attempt, client.timeout_seconds)
        if response is None:
            break
        failure = _classify_failure(response, validator)
        result = {
            "url": response.url,
            "attempts": attempt + 1,
            "http_status": response.status,
            "failure": failure,
        }
        if failure is None:
            return result | {"body": response.body}
    return result


def _classify_failure(
    response: Response, validator: Callable[[Any], bool] | None
) -> str | None:
    if response.status is None:
        return "transport"
    if not 200 <= response.status <= 299:
        return "status"
    try:
        payload = json.loads(response.body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return "parse"
    return None if validator is None or validator(payload) else "parse"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")

"""Fetch every job board's feed on the executors and save the responses."""

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import count_by_value
from hirelake.schema import RESPONSE_SCHEMA, RESPONSES_TABLE
from hirelake.session import runs_on_executors
from hirelake.sources.feeds import MIN_HTTP_ERROR_STATUS
from hirelake.warehouse import Warehouse

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30
REQUESTS_PER_TASK = 16

# Takes a board row and a timeout; returns (status, body), or (None, None) if there is no response.
Transport = Callable[[Mapping, float], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = "board_id bigint, company_name string, fetched_at timestamp, http_status int, body_text string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "board_id": pa.int64(),
        "company_name": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body_text": pa.string(),
    }
)


def http_get(board: Mapping, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request to a board's URL, without retries. Only HTTP(S) URLs are opened."""
    if not board["board_url"].lower().startswith(("http://", "https://")):
        return None, None
    try:
        request = Request(board["board_url"], headers={"Accept": "application/json"})
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, _decode_body(
                response.read(), response.headers.get("Content-Type", "")
            )
    except (OSError, HTTPException, ValueError):
        return None, None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode with the declared charset, falling back to UTF-8 and then to lossless Latin-1."""
    for charset in (*re.findall(r'(?i)charset="?([\w-]+)', content_type), "utf-8"):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset)
    return body.decode("latin-1")


def fetch_feeds(
    warehouse: Warehouse,
    boards: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch each board's feed once, save the responses, and return each request's outcome.

    The result is read from the saved responses, so actions on it trigger no new requests. A
    request is repeated only if Spark reruns its task.
    """
    spark, run_id = warehouse.spark, uuid4().hex
    responses = (
        boards.repartition(spark.sparkContext.defaultParallelism, "board_id")
        .mapInArrow(
            partial(_request_all, transport=transport, timeout=timeout),
            _RESPONSE_SCHEMA,
        )
        .withColumn("response_id", F.xxhash64("board_id", "fetched_at"))
        .withColumn("landed_at", F.col("fetched_at"))
        .select(*RESPONSE_SCHEMA.names, "company_name", F.lit(run_id).alias("run"))
    )
    responses.write.mode("append").parquet(responses_folder(warehouse))
    saved_responses = spark.read.schema(responses.schema).parquet(
        responses_folder(warehouse)
    )

    is_success = F.col("http_status") < MIN_HTTP_ERROR_STATUS
    outcome = (
        F.when(is_success, "fetched")
        .when(~is_success, "http_error")
        .otherwise("no_answer")
    )
    body_bytes = F.when(is_success, F.zeroifnull(F.octet_length("body_text"))).cast(
        "bigint"
    )
    report = saved_responses.filter(F.col("run") == run_id).select(
        "board_id",
        "company_name",
        outcome.alias("outcome"),
        "http_status",
        body_bytes.alias("body_bytes"),
    )
    log.info("boards by outcome: %s", count_by_value(report, "outcome"))
    return report


def responses_folder(warehouse: Warehouse) -> str:
    """Return the directory that responses are appended to, usable as a streaming file source."""
    return f"{warehouse.root}/{RESPONSES_TABLE}.parquet"


def read_saved_responses(warehouse: Warehouse) -> DataFrame:
    """Read all saved responses. Older ones are the fallback for boards that have since failed."""
    return warehouse.spark.read.schema(RESPONSE_SCHEMA).parquet(
        responses_folder(warehouse)
    )


@runs_on_executors
def _request_all(
    batches: Iterator[pa.RecordBatch], transport: Transport, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Fetch feeds concurrently in small chunks to overlap I/O and bound memory use per task."""

    def fetch_board(board: Mapping) -> dict:
        started_at = datetime.now(timezone.utc)
        values = (
            board["board_id"],
            board["company_name"],
            started_at,
            *transport(board, timeout),
        )
        return dict(zip(_RESPONSE_ARROW_SCHEMA.names, values, strict=True))

    chunk_size = 4 * REQUESTS_PER_TASK
    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                responses = pool.map(
                    fetch_board, batch.slice(start, chunk_size).to_pylist()
                )
                yield pa.RecordBatch.from_pylist(
                    list(responses), _RESPONSE_ARROW_SCHEMA
                )

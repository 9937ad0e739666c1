"""Download files from the feed's host inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException, IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.session import register_pickle_by_value
from pairsignal.sources.archives import ARCHIVE_SCHEMA
from pairsignal.sources.manifest import MANIFEST_SCHEMA

register_pickle_by_value(__name__)

_MANIFEST_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class FetchPolicy:
    """Request settings for the feed's host.

    ``connections`` is the number of concurrent requests across the cluster. URLs come from a
    remote manifest, so only the listed ``schemes`` are allowed; add ``file`` for a mounted mirror.
    Each task makes about ``requests_per_task`` requests, which limits the work repeated after executor loss.
    """

    connections: int = 10
    timeout_seconds: float = 20
    schemes: tuple[str, ...] = ("http", "https")
    requests_per_task: int = 100


def download_manifest(
    spark: SparkSession, url: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Stream the manifest in blocks and return its numbered lines. Any download error fails the job."""
    request = spark.range(1, numPartitions=1).select(F.lit(url).alias("url"))
    return request.mapInArrow(
        partial(_fetch_manifest_batches, policy=policy), MANIFEST_SCHEMA
    )


def download_archives(
    urls_df: DataFrame, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Request each distinct ``url`` once and return the responses, including failures."""
    requests = urls_df.select("url").distinct().repartition(policy.connections, "url")
    return requests.mapInArrow(
        partial(_fetch_response_batches, policy=policy), ARCHIVE_SCHEMA
    )


def fetch(url: str, policy: FetchPolicy) -> tuple[int | None, bytes | None]:
    """Return the response status and body, or ``(None, None)`` if no complete response arrives. Does not retry."""
    try:
        try:
            response = _open(url, policy)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read()
    except (OSError, HTTPException, ValueError):
        return None, None


def _open(url: str, policy: FetchPolicy):
    if urlsplit(url).scheme not in policy.schemes:
        raise URLError(f"{url} uses none of the allowed schemes {policy.schemes}")
    return urlopen(url, timeout=policy.timeout_seconds)


def _iter_urls(requests: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in requests:
        yield from batch["url"].to_pylist()


def _fetch_response_batches(
    requests: Iterable[pa.RecordBatch], policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    for url in _iter_urls(requests):
        status, body = fetch(url, policy)
        yield pa.record_batch(
            {
                "url": pa.array([url], pa.string()),
                "fetched_at": pa.array(
                    [datetime.now(timezone.utc)], pa.timestamp("us", "UTC")
                ),
                "http_status": pa.array([status], pa.int32()),
                "content": pa.array([body], pa.binary()),
            }
        )


def _fetch_manifest_batches(
    requests: Iterable[pa.RecordBatch], policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    for url in _iter_urls(requests):
        with _open(url, policy) as response:
            n_lines = n_bytes = 0
            while lines := response.readlines(_MANIFEST_BLOCK_BYTES):
                yield pa.record_batch(
                    {
                        "line_no": pa.array(
                            range(n_lines + 1, n_lines + len(lines) + 1), pa.int64()
                        ),
                        "line": pa.array(
                            [
                                line.decode(errors="replace").rstrip("\r\n")
                                for line in lines
                            ]
                        ),
                    }
                )
                n_lines += len(lines)
                n_bytes += sum(map(len, lines))
            # readlines() doesn't detect a connection that closes early, so check for a truncated response.
            if (
                missing_bytes := int(response.headers.get("Content-Length", 0))
                - n_bytes
            ) > 0:
                raise IncompleteRead(b"", missing_bytes)

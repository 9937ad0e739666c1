"""Split pages into chunk rows and write them to WARC archives."""

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import skew_aware_join, text_or_empty
from pairsignal.llm.warc.layout import (
    CHUNK_BYTES,
    HEADER_FIELDS,
    HTTP_RESPONSE,
    MANIFEST,
    REVISIT_PROFILE,
    format_digest,
    resolve_filesystem,
)
from pairsignal.session import register_pickle_by_value
from pairsignal.sources import files
from pairsignal.sources.scratch import materialize

register_pickle_by_value(__name__)

# Below this payload size, a revisit record saves too little space to justify the lookup.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
_ARCHIVE_SCHEMA = "path string, n_records long, n_bytes long"


def write_pages(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Write one record per page and return the manifest. ``options`` are passed to ``page_chunks``."""
    return write_chunks(page_chunks(pages, **options), folder)


def page_chunks(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one record per page, split into rows of ``record_id``, ``chunk_no`` and up to ``chunk_bytes`` of payload.

    The payload is the UTF-8 encoded HTML (empty if null), and every record has at least one chunk. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the ``response``, and
    the rest become ``revisit`` records with no payload. Duplicate input rows produce duplicate records. Null ids
    sort lowest, and a null URL is written as ``about:blank``. Other columns are ignored.
    """
    payload = text_or_empty(html_col).cast("binary")
    records = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
        F.struct(
            F.sha1(payload).alias("sha1"), F.xxhash64(payload).alias("xxh64")
        ).alias("digests"),
    )
    duplicates = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digests")
        .agg(F.expr("count(*) AS n_pages"), F.expr("max(page_id) AS response_id"))
        .filter("n_pages > 1")
    )
    original_id = F.nullif("response_id", "page_id")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_records = skew_aware_join(
        records, materialize(duplicates), "digests", "n_pages", pages.count()
    ).select(
        _record_id(F.col("page_id")).alias("record_id"),
        F.when(original_id.isNull(), "response")
        .otherwise("revisit")
        .alias("record_type"),
        F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "url",
        "page_id",
        F.when(original_id.isNotNull(), _record_id(original_id)).alias("refers_to"),
        original_id.alias("refers_to_page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digests.sha1").alias("payload_digest"),
        F.when(original_id.isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("stored"),
    )
    chunk_no = F.expr(
        f"explode(sequence(0, int(greatest(length(stored) - 1, 0) div {chunk_bytes})))"
    )
    data = F.expr(f"substring(stored, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")
    return (
        warc_records.withColumn("chunk_no", chunk_no)
        .withColumn("data", data)
        .drop("stored")
    )


def write_chunks(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream chunk rows into ``.warc.gz`` files and return their manifest: ``path``, ``n_records``, ``n_bytes``.

    A record's chunks must be contiguous and ordered within one partition; a digest mismatch fails the job.
    Each task attempt writes uniquely named files, and only those in the manifest committed by Spark are valid,
    so failed or duplicate attempts neither drop nor duplicate records. ``folder`` must not already contain a
    manifest. Empty input produces an empty manifest and no archives.
    """
    spark = chunks.sparkSession
    write_partition = partial(
        _write_archives, folder=files.to_uri(spark, folder), archive_bytes=archive_bytes
    )
    chunks.mapInArrow(write_partition, _ARCHIVE_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can derive its response's id without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", page_id, "digests.sha1"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archives(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(64)
        for row in sub_batch.to_pylist()
    )
    for first_row in rows:
        file_name = f"part-{uuid4().hex}.warc.gz"
        n_records = 0
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(
            f"{output_dir}/{file_name}", compression=None, buffer_size=1 << 20
        ) as archive:
            for first_chunk in chain([first_row], rows):
                _write_record(archive, first_chunk, rows)
                n_records += 1
                if (n_bytes := archive.tell()) >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{file_name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _write_record(archive: BinaryIO, first_chunk: dict, rows: Iterator[dict]) -> None:
    """Write one record as a gzip member, consuming its remaining chunks from ``rows``."""
    is_revisit = first_chunk["record_type"] == "revisit"
    remaining = 0 if is_revisit else first_chunk["payload_bytes"]
    digest = hashlib.sha1()
    with gzip.GzipFile("", "wb", COMPRESSION_LEVEL, archive, mtime=0) as member:
        member.write(_serialize_headers(first_chunk, remaining))
        for row in chain([first_chunk], rows):
            member.write(row["data"])
            digest.update(row["data"])
            if (remaining := remaining - len(row["data"])) <= 0:
                break
        member.write(b"\r\n\r\n")
    if (
        remaining
        or not is_revisit
        and digest.hexdigest() != first_chunk["payload_digest"]
    ):
        raise ValueError(
            f"The chunks of record {first_chunk['record_id']} are incomplete or out of order."
        )


def _serialize_headers(record: dict, stored_bytes: int) -> bytes:
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['payload_bytes']}\r\n\r\n"
    )
    values = record | {"url": quote(record["url"], safe=punctuation)}
    fields = {field: values[column] for column, field in HEADER_FIELDS.items()} | {
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": format_digest(record["payload_digest"]),
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(http_headers) + stored_bytes,
    }
    warc_headers = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()

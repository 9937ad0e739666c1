"""Stream WARC archives into chunk rows. Each task buffers one batch of chunks rather than a whole record or file."""

import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairsignal.llm.warc.layout import (
    CHUNK_BYTES,
    HEADER_FIELDS,
    MANIFEST,
    parse_digest,
    resolve_filesystem,
)
from pairsignal.llm.warc.members import GZIP_MAGIC, GzipMemberReader, find_member_offset
from pairsignal.session import register_pickle_by_value
from pairsignal.sources import files

register_pickle_by_value(__name__)

BATCH_BYTES, BATCH_ROWS = 8 << 20, 2000
TASK_BYTES = 256 << 20
# Larger header sections are treated as corrupt to bound memory usage.
MAX_HEADER_BYTES = 16 << 20
_RECORD_START = b"WARC/"

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        **{
            column: pa.int64() if column.endswith("page_id") else pa.string()
            for column in HEADER_FIELDS
        },
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "codings": pa.list_(pa.string()),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "error": pa.string(),
    }
)


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``n_bytes`` for the archives in a folder's manifest, or all archives if it has none."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        return spark.read.parquet(f"{folder}/{MANIFEST}").select("path", "n_bytes")
    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return listing.selectExpr("_metadata.file_path AS path", "length AS n_bytes")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all record payloads from gzipped or uncompressed archives in chunks of at most ``chunk_bytes``.

    Each row has the record's header fields, ``chunk_no``, ``data``, and the cumulative payload size and SHA-1
    (``running_bytes``, ``running_digest``). Every record, even an empty one, has a chunk flagged ``is_last``. The
    payload of an HTTP record is its raw body, still encoded with ``codings`` in the listed order.

    A truncated or corrupt record ends with an ``error`` row, and earlier rows are kept. If each record is a
    separate gzip member (the usual layout), reading resumes at the next member.
    """
    return map_archives(
        archives,
        partial(archive_chunks, chunk_bytes=chunk_bytes),
        _CHUNK_SCHEMA,
        "data",
    )


def map_archives(
    archives: DataFrame,
    rows_of: Callable[[str], Iterable[dict]],
    schema: pa.Schema,
    payload_col: str,
) -> DataFrame:
    """Apply ``rows_of`` to each archive path and stream the rows in batches bounded by ``payload_col`` size."""
    n_files, n_bytes = archives.agg(F.count("*"), F.sum("n_bytes")).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_files, max(2 * parallelism, (n_bytes or 0) // TASK_BYTES))
    partitioned_paths = archives.select("path").repartitionByRange(
        max(n_partitions, 1), "path"
    )
    return partitioned_paths.mapInArrow(
        partial(_read_archives, rows_of, schema, payload_col), from_arrow_schema(schema)
    )


def record_summaries(chunks: DataFrame) -> DataFrame:
    """Return each record's header fields, ``payload_bytes`` and ``payload_digest`` in one row, without a shuffle.

    Size and digest describe the full payload. They are computed from the data, or read from the headers for
    revisits. ``is_intact`` is false if the record has an error or its payload doesn't match the declared digest.
    """
    return chunks.where("is_last").selectExpr(
        "path",
        "record_no",
        *HEADER_FIELDS,
        "if(record_type = 'revisit', declared_bytes, running_bytes) AS payload_bytes",
        "if(record_type = 'revisit', declared_digest, running_digest) AS payload_digest",
        "chunk_no + 1 AS n_chunks",
        "error IS NULL AND (record_type = 'revisit' OR declared_digest = running_digest) IS NOT FALSE AS is_intact",
        "error",
    )


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Return ``record_id``, ``page_id``, ``chunk_no`` and ``data`` for each full payload. Materialize ``chunks`` first.

    Each revisit is joined to the chunks of the response it references, or dropped if that response is missing.
    """
    responses = chunks.where("record_type = 'response'").select(
        "record_id", "page_id", "chunk_no", "data"
    )
    revisits = chunks.where("record_type = 'revisit'").select(
        "record_id", "page_id", "refers_to", "path"
    )
    originals = responses.selectExpr(
        "record_id AS refers_to", "chunk_no", "data"
    ).dropDuplicates(["refers_to", "chunk_no"])
    # Add the archive path to the join key to limit skew: each archive holds a bounded number of revisits.
    chunks_per_archive = originals.join(
        revisits.select("refers_to", "path").distinct(), "refers_to"
    )
    resolved_revisits = revisits.join(chunks_per_archive, ["refers_to", "path"])
    return responses.unionByName(resolved_revisits.select(*responses.columns))


def _read_archives(
    rows_of: Callable[[str], Iterable[dict]],
    schema: pa.Schema,
    payload_col: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in rows_of(path):
            buffered_rows.append(row)
            buffered_size += len(row.get(payload_col, ""))
            if buffered_size >= BATCH_BYTES or len(buffered_rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream the chunk rows of a single archive."""
    filesystem, file_path = resolve_filesystem(path)
    location = {"path": path, "record_no": 0}
    with io.BufferedReader(filesystem.open_input_file(file_path), 1 << 20) as file:
        prefix = file.peek(len(_RECORD_START))
        is_gzipped = (
            prefix.startswith(GZIP_MAGIC)
            or file_path.endswith(".gz")
            and not prefix.startswith(_RECORD_START)
        )
        for chunk in (_read_members if is_gzipped else _read_records)(
            file, chunk_bytes
        ):
            yield chunk | location
            location["record_no"] += chunk["is_last"]


def _read_members(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    offset = 0
    while offset is not None:
        reader = GzipMemberReader(file, offset)
        offset = None
        for chunk in _read_records(io.BufferedReader(reader, CHUNK_BYTES), chunk_bytes):
            yield chunk
            if "error" in chunk:
                offset = find_member_offset(
                    file, reader.member_start + 1, _RECORD_START
                )


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's chunks, stopping with an error row at the first corrupt record."""
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(_RECORD_START):
                yield from _read_record(stream, chunk_bytes)
            elif line.strip():
                raise ValueError("no WARC record begins here")
    except (ValueError, EOFError, zlib.error) as error:
        yield {"is_last": True, "error": str(error)}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    warc_headers, _ = _read_header_fields(stream, MAX_HEADER_BYTES)
    if (
        remaining := _parse_int64(warc_headers.get("content-length"))
    ) is None or remaining < 0:
        raise ValueError("the record has no length")
    http_headers = {}
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_header_fields(
            stream, min(remaining, MAX_HEADER_BYTES)
        )
        remaining -= bytes_read
    record = {
        column: warc_headers.get(field.lower())
        for column, field in HEADER_FIELDS.items()
    }
    record |= {
        "page_id": _parse_int64(record["page_id"]),
        "refers_to_page_id": _parse_int64(record["refers_to_page_id"]),
        "declared_digest": parse_digest(warc_headers.get("warc-payload-digest", "")),
        **_parse_http_headers(http_headers),
    }
    digest, size = hashlib.sha1(), remaining
    for chunk_no in count():
        if (
            len(data := stream.read(read_size := min(chunk_bytes, remaining)))
            < read_size
        ):
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        remaining -= read_size
        progress = {
            "running_bytes": size - remaining,
            "running_digest": digest.hexdigest(),
            "is_last": not remaining,
        }
        yield record | progress | {"chunk_no": chunk_no, "data": data}
        if not remaining:
            return


def _parse_http_headers(headers: dict[str, str]) -> dict:
    """Extract the status code and payload metadata from HTTP headers. The first key is the status line."""
    status_match = re.match(r"http/\S+ +([0-9]{3})\b", next(iter(headers), ""))
    encodings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().replace(
        ",", " "
    )
    return {
        "http_status": status_match and int(status_match[1]),
        "content_type": headers.get("content-type"),
        "codings": [
            encoding for encoding in encodings.split() if encoding != "identity"
        ],
        "declared_bytes": _parse_int64(headers.get("content-length")),
    }


def _read_header_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Read up to the next blank line and return the headers, keyed by lowercase name, and the bytes consumed."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes_read


def _parse_int64(text: str | None) -> int | None:
    is_integer = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None

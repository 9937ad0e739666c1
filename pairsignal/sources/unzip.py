"""Extract ZIP archives inside Spark tasks, since Spark has no built-in ZIP reader."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate amount of decompressed text buffered at a time, regardless of archive size.
BLOCK_BYTES = 8 << 20


class ZipMember(NamedTuple):
    """The first member of an archive: its validation status and, if valid, its non-empty lines in blocks."""

    status: str
    n_lines: int = 0
    blocks: Iterable[list[str]] = ()


def open_member(
    http_status: int | None, content: bytes | None, min_fields: int
) -> ZipMember:
    """Fully validate the first member before returning any lines, so an invalid archive is skipped entirely."""
    if http_status != 200:
        return ZipMember("no_answer" if http_status is None else "http_error")
    n_blocks = 0
    n_lines = 0
    is_valid_text = True
    lines = []
    try:
        for block in _iter_byte_blocks(content):
            n_blocks += 1
            try:
                lines = _split_lines(block)
            except UnicodeDecodeError:
                is_valid_text, lines = False, []
            if lines and not n_lines:
                is_valid_text &= lines[0].count("\t") + 1 >= min_fields
            n_lines += len(lines)
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many unrelated exception types, depending on which part is corrupt.
        return ZipMember("bad_zip")
    if not (is_valid_text and n_lines):
        return ZipMember("bad_text")
    return ZipMember(
        "ok",
        n_lines,
        [lines] if n_blocks == 1 else map(_split_lines, _iter_byte_blocks(content)),
    )


def status_batches(
    archives: Iterable[pa.RecordBatch], min_fields: int
) -> Iterator[pa.RecordBatch]:
    """Map (url, http_status, content) to (url, status, n_lines)."""
    for batch in archives:
        results = [
            (member.status, member.n_lines)
            for _, member in _iter_members([batch], min_fields)
        ]
        yield pa.record_batch(
            {
                "url": batch["url"],
                "status": pa.array([status for status, _ in results], pa.string()),
                "n_lines": pa.array([n_lines for _, n_lines in results], pa.int64()),
            }
        )


def line_batches(
    archives: Iterable[pa.RecordBatch], min_fields: int
) -> Iterator[pa.RecordBatch]:
    """Map (url, http_status, content) to (url, status, row_no, line).

    An invalid archive produces one row with null ``row_no`` and ``line``.
    """
    schema = pa.schema(
        {
            "url": pa.string(),
            "status": pa.string(),
            "row_no": pa.int64(),
            "line": pa.string(),
        }
    )
    buffer = {name: [] for name in schema.names}
    buffer_size = 0
    for url, member in _iter_members(archives, min_fields):
        next_row_no = 1
        for lines in member.blocks if member.status == "ok" else [[None]]:
            buffer["url"] += [url] * len(lines)
            buffer["status"] += [member.status] * len(lines)
            buffer["row_no"] += (
                range(next_row_no, next_row_no + len(lines))
                if member.n_lines
                else [None]
            )
            buffer["line"] += lines
            next_row_no += len(lines)
            buffer_size += len(url) * len(lines) + sum(map(len, filter(None, lines)))
            if buffer_size >= BLOCK_BYTES:
                yield pa.record_batch(buffer, schema=schema)
                buffer = {name: [] for name in schema.names}
                buffer_size = 0
    yield pa.record_batch(buffer, schema=schema)


def field_batches(
    archives: Iterable[pa.RecordBatch], positions: Mapping[str, int], min_fields: int
) -> Iterator[pa.RecordBatch]:
    """Like ``line_batches``, but project each line to the named fields. Empty and missing fields become null."""
    for batch in line_batches(archives, min_fields):
        fields = pc.split_pattern(
            batch["line"], "\t", max_splits=max(positions.values()) + 1
        )
        offsets = fields.offsets.to_numpy()
        projected = batch.drop_columns("line")
        for name, position in positions.items():
            values = fields.values.take(
                pa.array(offsets[:-1] + position, mask=np.diff(offsets) <= position)
            )
            projected = projected.append_column(
                name, pc.if_else(pc.equal(values, ""), None, values)
            )
        yield projected


def _iter_members(
    archives: Iterable[pa.RecordBatch], min_fields: int
) -> Iterator[tuple[str, ZipMember]]:
    for batch in archives:
        for url, http_status, content in zip(
            batch["url"], batch["http_status"], batch["content"]
        ):
            yield url.as_py(), open_member(
                http_status.as_py(), content.as_py(), min_fields
            )


def _iter_byte_blocks(content: bytes | None) -> Iterator[bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        archive.infolist()[0]
    ) as member:
        while block := member.read(BLOCK_BYTES):
            yield block + member.readline()


def _split_lines(block: bytes) -> list[str]:
    return list(filter(None, block.decode().replace("\r\n", "\n").split("\n")))

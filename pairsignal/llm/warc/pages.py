"""Extract HTML pages from WARC archives: reassemble each response, decode its HTTP encodings and convert it to text."""

import codecs
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.warc.layout import CHUNK_BYTES
from pairsignal.llm.warc.members import GZIP_WBITS
from pairsignal.llm.warc.reading import archive_chunks, map_archives
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PAGE_BYTES = 64 << 20

_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(("url", "html", "date"), pa.string()),
        "http_status": pa.int32(),
        "path": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(("record_id", "error"), pa.string()),
    }
)
# zlib wbits values to try for each HTTP encoding. Servers send deflate both with and without the zlib header.
_WBITS_BY_ENCODING = {
    "gzip": [GZIP_WBITS],
    "x-gzip": [GZIP_WBITS],
    "deflate": [zlib.MAX_WBITS, -zlib.MAX_WBITS],
}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset encoding.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_CHARSET_SNIFF_BYTES = 4096


def read_pages(archives: DataFrame, max_page_bytes: int = MAX_PAGE_BYTES) -> DataFrame:
    """Return ``page_id``, ``url``, ``html``, ``http_status`` and source metadata for each HTML or untyped response.

    Decodes chunked, gzip and deflate bodies. The charset comes from the byte order mark, the HTTP header or a
    meta element, in that order, and defaults to UTF-8; invalid bytes become U+FFFD. A missing page id falls back
    to a hash of the record id. Revisit records duplicate a response and are skipped.

    Records that are corrupt, use an unsupported encoding or exceed ``max_page_bytes`` (before or after
    decompression) produce a row with a null ``html`` and an ``error``. Use ``read_chunks`` for payloads of any
    size. Only file paths are shuffled.
    """
    pages = map_archives(
        archives,
        partial(_read_archive_pages, limit=max_page_bytes),
        _PAGE_SCHEMA,
        "html",
    )
    record_key = F.coalesce("record_id", F.concat_ws("#", "path", "record_no"))
    return pages.withColumn("page_id", F.coalesce("page_id", F.xxhash64(record_key)))


def _read_archive_pages(path: str, limit: int) -> Iterator[dict]:
    filtered_chunks = (
        chunk
        for chunk in archive_chunks(path, CHUNK_BYTES)
        if "error" in chunk or _is_html_response(chunk)
    )
    return (
        _parse_page(chunks, limit)
        for _, chunks in groupby(filtered_chunks, itemgetter("record_no"))
    )


def _is_html_response(chunk: dict) -> bool:
    is_response = (
        chunk["record_type"] == "response" and chunk["http_status"] is not None
    )
    return is_response and "html" in (chunk["content_type"] or "html").lower()


def _parse_page(chunks: Iterable[dict], limit: int) -> dict:
    record, body = {}, bytearray()
    for chunk in chunks:
        body += chunk.pop("data", b"")[: limit + 1 - len(body)]
        record |= chunk
    if "error" in record:
        return record
    try:
        for encoding in reversed(record["codings"]):
            body = _decode_http_body(encoding, _enforce_size_limit(body, limit), limit)
        return record | {
            "html": _decode_text(
                _enforce_size_limit(body, limit), record["content_type"] or ""
            )
        }
    except ValueError as error:
        return record | {"error": str(error)}


def _enforce_size_limit(body: bytes, limit: int) -> bytes:
    if len(body) > limit:
        raise ValueError(f"the page has more than {limit} bytes")
    return body


def _decode_http_body(encoding: str, body: bytes, limit: int) -> bytes:
    if encoding == "chunked":
        return b"".join(_iter_http_chunks(body))
    for wbits in _WBITS_BY_ENCODING.get(encoding, ()):
        with suppress(zlib.error):
            return zlib.decompressobj(wbits).decompress(body, limit + 1)
    raise ValueError(f"can't undo the coding {encoding}")


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(body)
    while line := stream.readline():
        if not (
            match := re.fullmatch(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n", line)
        ):
            raise ValueError("can't undo the coding chunked")
        if not (size := int(match[1], 16)):
            return
        yield stream.read(size)
        stream.readline()


def _decode_text(body: bytes, content_type: str) -> str:
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    meta_charsets = re.findall(
        f"(?i)<meta[^<>]*?{_CHARSET_PATTERN}",
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1"),
    )
    for label in (
        *bom_charsets,
        *re.findall(f"(?i){_CHARSET_PATTERN}", content_type),
        *meta_charsets,
    ):
        with suppress(LookupError, UnicodeError):
            charset = codecs.lookup(label).name
            # Some codecs can produce lone surrogates, which are invalid in a UTF-8 column.
            return (
                body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode()
                .decode()
            )
    return body.decode(errors="replace")

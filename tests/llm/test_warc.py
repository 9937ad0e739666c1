"""Test WARC round trips, conformance to the standard record layout, and bounded-memory reads."""

import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from pairsignal.llm import queries, warc
from pairsignal.llm.warc import reading
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some inject WARC and HTTP headers to verify that content cannot escape its record.
PAGES = [
    *((page_id, f"http://a.example/{page_id}", "é" * 500) for page_id in range(30)),
    (30, "http://a.example/short", "x" * 999),
    (31, "http://a.example/short", "x" * 999),
    (32, None, None),
    (33, "", ""),
    (
        34,
        "http://a.example/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
    ),
    (-35, "http://a.example/long", "😀 long " * 30_000),
    (36, "http://b.example/long", "😀 long " * 30_000),
    (36, "http://b.example/long", "😀 long " * 30_000),
    (37, "http://a.example/even", "y" * 8192),
    (None, "http://a.example/nameless", "é" * 500),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and other_html == html
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": canonical_id if is_revisit else None,
            "is_intact": True,
        }


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_payload_deduplication_keeps_max_page_id_as_response(
    spark, tmp_path, join_method, pages
):
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(
        queries.archive_pages(spark, str(tmp_path)).drop("n_chunks"),
        expected_records(pages),
    )


def test_chunks_have_running_digests_and_reassemble_into_original_payloads(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(PAGES, PAGE_SCHEMA).distinct()
    output_dir = f"{tmp_path}/a b"
    manifest_df = warc.write_chunks(
        warc.page_chunks(pages_df, chunk_bytes=1001), output_dir, archive_bytes=2000
    )
    assert manifest_df.count() > 3
    chunks_df = warc.read_chunks(
        warc.archive_paths(spark, output_dir), chunk_bytes=4096
    )
    record_buffers = defaultdict(bytes)
    for chunk in chunks_df.orderBy("chunk_no").collect():
        record_buffers[chunk.record_id] += chunk.data
        assert len(chunk.data) <= 4096
        assert (
            chunk.running_digest
            == hashlib.sha1(record_buffers[chunk.record_id]).hexdigest()
        )
    payloads = defaultdict(bytes)
    for chunk in warc.resolve_revisits(chunks_df).orderBy("chunk_no").collect():
        payloads[chunk.page_id] += chunk.data
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in PAGES}


def test_writes_standard_layout_and_ignores_files_not_in_manifest(spark, tmp_path):
    warc.write_pages(
        spark.createDataFrame([(7, "http://a.example/", "<p>hi")], PAGE_SCHEMA),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"], fields["WARC-Target-URI"]) == (
        "WARC/1.1",
        "response",
        "http://a.example/",
    )
    assert (
        body.endswith(b"\r\n\r\n<p>hi\r\n\r\n")
        and len(body) == int(fields["Content-Length"]) + 4
    )
    Path(tmp_path, "part-of-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    assert warc.archive_paths(spark, str(tmp_path)).count() == 1


def make_resource_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type:\r\n resource\r\n%sContent-Length: %d\r\n\r\n" % (
        extra_headers,
        len(payload),
    )
    return header + payload + b"\r\n\r\n"


def test_reads_third_party_archives_and_flags_corrupt_records(spark, tmp_path):
    # Synthetic archives, some deliberately corrupted.
    contents = {
        "plain.warc": make_resource_record(b"one") + make_resource_record(b"two"),
        "cut.warc.gz": gzip.compress(make_resource_record(b"whole"))
        + gzip.compress(make_resource_record(bytes(range(256)) * 9))[:150],
        "wrong.warc": make_resource_record(
            b"one", b"WARC-Payload-Digest: sha1:" + b"0" * 40 + b"\r\n"
        ),
        "noise.warc": b"not an archive",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records = warc.record_summaries(
        warc.read_chunks(warc.archive_paths(spark, str(tmp_path)))
    ).collect()
    assert sorted(
        (Path(row.path).name, row.record_no, row.record_type, row.is_intact)
        for row in records
    ) == [
        ("cut.warc.gz", 0, "resource", True),
        ("cut.warc.gz", 1, None, False),
        ("noise.warc", 0, None, False),
        ("plain.warc", 0, "resource", True),
        ("plain.warc", 1, "resource", True),
        ("wrong.warc", 0, "resource", False),
    ]


@pytest.mark.parametrize("seed", range(40))
def test_corrupt_gzip_member_does_not_affect_other_records(tmp_path, seed):
    rng = random.Random(seed)
    payloads = [
        rng.randbytes(rng.choice([0, 20, 3000, 90_000])).hex().encode()
        for _ in range(8)
    ]
    members = [
        gzip.compress(make_resource_record(payload, b"Page-ID: %d\r\n" % page_id))
        for page_id, payload in enumerate(payloads)
    ]
    # Corrupt one member by truncating it or splicing in random bytes.
    corrupt_index = seed % len(members)
    offset = rng.randrange(len(members[corrupt_index]) - 8) if seed else 0
    members[corrupt_index] = members[corrupt_index][:offset] + rng.choice(
        [b"?", rng.randbytes(9) + members[corrupt_index][offset + 4 :]]
    )
    (archive := tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    last_chunks = [
        chunk
        for chunk in reading.archive_chunks(archive.as_uri(), 4096)
        if chunk["is_last"]
    ]
    digests = [
        (chunk["page_id"], chunk["running_digest"])
        for chunk in last_chunks
        if chunk.get("page_id") not in (None, corrupt_index)
    ]
    assert digests == [
        (page_id, hashlib.sha1(payload).hexdigest())
        for page_id, payload in enumerate(payloads)
        if page_id != corrupt_index
    ]
    assert any("error" in chunk for chunk in last_chunks) and [
        chunk["record_no"] for chunk in last_chunks
    ] == list(range(len(last_chunks)))


def make_response_record(
    url: str, body: bytes, http_headers: str = "Content-Type: text/html"
) -> bytes:
    http_response = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_headers = f"WARC-Type: response\r\nWARC-Target-URI: {url}\r\nContent-Type: application/http\r\n"
    return gzip.compress(make_resource_record(http_response, warc_headers.encode()))


def test_read_pages_decodes_http_encodings_and_charsets(spark, tmp_path):
    # Synthetic responses, some deliberately corrupted.
    text = "<p>Grüße für 5 €"
    compressed = gzip.compress(text.encode())
    meta_tag = "<meta charset='ISO-8859-15'>"
    chunked = b"5;x=y\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = {
        "untyped": (text.encode(), "Content-Encoding: identity", text),
        "both": (chunked, "Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", text),
        "deflate": (zlib.compress(text.encode()), "Content-Encoding: deflate", text),
        "bare-deflate": (
            zlib.compress(text.encode(), wbits=-15),
            "Content-Encoding: deflate",
            text,
        ),
        "header": (
            text.encode("cp1252"),
            "Content-Type: text/html; Charset=latin1",
            text,
        ),
        "meta": (
            (meta_tag + text).encode("iso8859-15"),
            "Content-Type: text/html; charset=hex",
            meta_tag + text,
        ),
        "mark": (text.encode("utf-16"), "Content-Type: text/html; charset=utf-8", text),
        "misfit": (
            b"a\xff",
            "Content-Type: text/html; charset=none",
            "a\N{REPLACEMENT CHARACTER}",
        ),
        "unknown": (b"abc", "Content-Encoding: br", None),
        "not-chunked": (b"<p>abc", "Transfer-Encoding: chunked", None),
        "large": (bytes(200_000), "Server: made up", None),
        "swelling": (gzip.compress(bytes(10 << 20)), "Content-Encoding: gzip", None),
    }
    non_page_records = [
        make_response_record("image", b"GIF89a", "Content-Type: image/gif"),
        gzip.compress(make_resource_record(b"<p>")),
        b"noise",
    ]
    records = non_page_records + [
        make_response_record(url, body, headers)
        for url, (body, headers, _) in cases.items()
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    pages = warc.read_pages(
        warc.archive_paths(spark, str(tmp_path)), max_page_bytes=100_000
    ).collect()
    assert {page.url: page.html for page in pages} == {None: None} | {
        url: case[2] for url, case in cases.items()
    }
    assert all((page.html is None) == bool(page.error) for page in pages)
    assert len({page.page_id for page in pages} - {None}) == len(pages)


def test_reads_large_record_in_bounded_memory(tmp_path):
    archive = tmp_path / "huge.warc.gz"
    archive.write_bytes(gzip.compress(make_resource_record(bytes(64 << 20)), 1))
    tracemalloc.start()
    n_bytes = sum(
        len(chunk["data"])
        for chunk in reading.archive_chunks(archive.as_uri(), 1 << 16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 << 20 and peak_bytes < 8 << 20


def test_write_rejects_out_of_order_chunks(spark, tmp_path):
    chunks_df = warc.page_chunks(
        spark.createDataFrame([(1, "u", "abcdef")], PAGE_SCHEMA), chunk_bytes=2
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_chunks(
            chunks_df.sortWithinPartitions("chunk_no", ascending=False), str(tmp_path)
        )

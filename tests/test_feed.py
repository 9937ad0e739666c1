"""Test archive decoding and ingestion jobs against a pure-Python reference. The corrupt archives are synthetic."""

import io
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError

import pytest

from pairsignal import MissingInputError
from pairsignal.jobs import collect
from pairsignal.plans import feed
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.sources import unzip, web
from pairsignal.sources.archives import SHIFTED_FIELD_POSITIONS, read_archives
from pairsignal.sources.events import EVENT_COLUMNS
from tests import brute_force, sample_data
from tests.sample_data import HOST, archive_line, make_event, make_zip
from tests.support import assert_same_rows, make_df, run_named_sql, crash_at_commit

SINGLE_EVENT_ARCHIVE = make_zip(archive_line(make_event(1, date(2024, 3, 20))))


@pytest.fixture(scope="module")
def archives(awkward_dir):
    return {
        row["url"]: row for row in brute_force.read_rows(awkward_dir, "feed_archives")
    }


@pytest.fixture(scope="module")
def selected(awkward_dir):
    return run_named_sql(awkward_dir, "select_archives").to_pylist()


@pytest.fixture(scope="module")
def kept(archives):
    """Return events with both actors watched and a valid 2024 date, grouped by archive URL."""
    watched_actors = {row["actor"] for row in sample_data.make_watched_actor_rows()}
    valid_dates = {
        f"{date(2024, 1, 1) + timedelta(offset):%Y%m%d}" for offset in range(366)
    }
    events_by_url = defaultdict(list)
    for row in brute_force.decode(list(archives.values())):
        if {row["actor1"], row["actor2"]} <= watched_actors and row[
            "event_date"
        ] in valid_dates:
            events_by_url[row["url"]].append(
                {name: row[name] for name in EVENT_COLUMNS}
            )
    return events_by_url


@pytest.mark.parametrize("block_bytes", [1, 50, unzip.BLOCK_BYTES])
def test_open_member_returns_expected_status_per_response(monkeypatch, block_bytes):
    monkeypatch.setattr(unzip, "BLOCK_BYTES", block_bytes)
    for status, n_lines, http_status, body in sample_data.make_edge_case_responses():
        member = unzip.open_member(http_status, body, min_fields=35)
        _, expected_lines = brute_force.parse_archive(
            {"http_status": http_status, "content": body}
        )
        assert (member.status, member.n_lines) == (status, n_lines)
        assert [
            line.split("\t") for block in member.blocks for line in block
        ] == expected_lines


def test_row_numbers_are_preserved_across_blocks(monkeypatch, archives):
    monkeypatch.setattr(unzip, "BLOCK_BYTES", 3000)
    responses = sample_data.arrow_table("feed_archives", archives.values()).to_batches(
        max_chunksize=7
    )
    batches = unzip.field_batches(
        responses, dict(zip(EVENT_COLUMNS, (1, 7, 17, 30, 31, 32, 34))), min_fields=35
    )
    rows = [
        row
        for batch in batches
        for row in batch.to_pylist()
        if row.pop("status") == "ok"
    ]
    assert rows == brute_force.decode(list(archives.values()))


def test_decode_archives_matches_reference(spark, awkward_dir, supplied_dir):
    for data_dir in (awkward_dir, supplied_dir):
        expected = brute_force.decode(brute_force.read_rows(data_dir, "feed_archives"))
        assert_same_rows(feed.decode_archives(spark, data_dir), expected)


def test_decodes_directory_with_shifted_field_positions(spark, tmp_path):
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips/good.zip").write_bytes(make_zip("\t".join(map(str, range(40)))))
    (tmp_path / "zips/cut.zip").write_bytes(SINGLE_EVENT_ARCHIVE[:30])
    result = collect.decode_archives(
        spark, f"{tmp_path}/zips", f"{tmp_path}/out", SHIFTED_FIELD_POSITIONS
    )
    assert result.table.drop("url").collect() == [
        (1, "1", "7", "17", "29", "30", "31", "34")
    ]
    assert result.report == {"events_decoded": 1, "files_skipped": {"bad_zip": 1}}


def test_archive_status(spark, awkward_dir, archives, selected):
    expected = [
        {
            "line_no": entry["line_no"],
            "url": entry["url"],
            "status": status,
            "n_lines": len(lines),
        }
        for entry in selected
        for status, lines in [brute_force.parse_archive(archives.get(entry["url"]))]
    ]
    assert len({row["status"] for row in expected}) == 6
    assert_same_rows(feed.archive_status(spark, awkward_dir), expected)


def test_feed_coverage(spark, awkward_dir, archives, selected):
    expected = []
    for day in (DEFAULT_LOOKBACK.cutoff + timedelta(offset) for offset in range(181)):
        file_names = {entry["url"]: entry["file_name"] for entry in selected}
        day_files = {
            url: name
            for url, name in file_names.items()
            if re.match(rf"{day:%Y%m%d}\d{{6}}", name)
        }
        slots, line_counts = ["."] * 96, []
        for url, name in day_files.items():
            line_counts.append(len(brute_force.parse_archive(archives.get(url))[1]))
            if line_counts[-1]:
                timestamp = datetime.strptime(name[:14], "%Y%m%d%H%M%S")
                slots[timestamp.hour * 4 + timestamp.minute // 15] = "x"
        counts = {
            "n_listed": len(line_counts),
            "n_failed": line_counts.count(0),
            "n_lines": sum(line_counts),
        }
        slot_stats = {
            "slots_ok": slots.count("x"),
            "longest_gap": max(map(len, "".join(slots).split("x"))),
        }
        expected.append({"feed_day": day, **counts, **slot_stats})
    assert_same_rows(feed.feed_coverage(spark, awkward_dir), expected)


def test_archive_field_profile(spark, awkward_dir, archives):
    lines = [
        line
        for archive in archives.values()
        for line in brute_force.parse_archive(archive)[1]
    ]
    expected = []
    for field_no in range(61):
        values = [line[field_no] for line in lines if len(line) > field_no]
        decimals = [
            value
            for value in values
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value)
        ]
        numbers = [
            number for number in map(float, decimals) if abs(number) < float("inf")
        ]
        expected.append(
            {
                "field_no": field_no,
                "n_present": len(values),
                "n_filled": sum(map(bool, values)),
                "n_numeric": len(numbers),
                "n_fractional": sum(number % 1 != 0 for number in numbers),
                "n_class_like": sum(number in (1, 2, 3, 4) for number in numbers),
                "min_value": min(numbers, default=None),
                "max_value": max(numbers, default=None),
                "max_length": max(map(len, values)),
            }
        )
    assert_same_rows(feed.archive_field_profile(spark, awkward_dir), expected)


def test_collection_does_not_deduplicate_manifest_entries(
    spark, awkward_dir, tmp_path, archives, selected, kept
):
    table_paths = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("feed_manifest", "feed_archives", "watched_actors")
    ]
    result = collect.collect_events(
        spark, *table_paths, DEFAULT_LOOKBACK, f"{tmp_path}/events"
    )
    expected = [row for entry in selected for row in kept[entry["url"]]]
    skipped = Counter(
        brute_force.parse_archive(archives.get(entry["url"]))[0] for entry in selected
    )
    del skipped["ok"]
    assert_same_rows(result.table, expected)
    assert result.report == {
        "files_selected": len(selected),
        "events_kept": len(expected),
        "files_skipped": skipped,
    }


def test_collection_from_text_manifest_and_mirror_directory(spark, tmp_path):
    file_name = "20240320000000.export.CSV.zip"
    for folder in ("listed", "unlisted"):
        (tmp_path / "the mirror" / folder).mkdir(parents=True)
        (tmp_path / "the mirror" / folder / file_name).write_bytes(SINGLE_EVENT_ARCHIVE)
    (tmp_path / "manifest.txt").write_text(f"1 x {HOST}/listed/{file_name}\r\n\r\n")
    inputs = f"{tmp_path}/manifest.txt", read_archives(
        spark, f"{tmp_path}/the mirror/", HOST
    )

    empty_result = collect.collect_events(
        spark, *inputs, ["AAA"], DEFAULT_LOOKBACK, f"{tmp_path}/events"
    )
    assert empty_result.table.isEmpty() and not (tmp_path / "events").exists()
    result = collect.collect_events(
        spark, *inputs, ["AAA", "CCC"], DEFAULT_LOOKBACK, f"{tmp_path}/events"
    )
    assert result.table.collect() == [("20240320", "AAA", "CCC", "4", "-5", "2", "-6")]


def test_files_before_lookback_window_are_not_read(spark, settings, tmp_path):
    recent, old = (
        tmp_path / "zips" / f"{day}000000.export.CSV.zip"
        for day in ("20240320", "20230320")
    )
    recent.parent.mkdir()
    recent.write_bytes(SINGLE_EVENT_ARCHIVE)
    old.write_bytes(SINGLE_EVENT_ARCHIVE * 100)
    # The old file exceeds this limit, so reading it would fail the job.
    settings({"spark.sql.sources.binaryFile.maxLength": str(len(SINGLE_EVENT_ARCHIVE))})
    manifest_df = make_df(
        spark, "feed_manifest", [{"line_no": 1, "line": f"{HOST}/{recent.name}"}]
    )
    archives = read_archives(spark, str(recent.parent), HOST)
    result = collect.collect_events(
        spark,
        manifest_df,
        archives,
        ["AAA", "CCC"],
        DEFAULT_LOOKBACK,
        f"{tmp_path}/events",
    )
    assert result.report["events_kept"] == 1


def test_resume_does_not_read_loaded_or_unlisted_files(spark, settings, tmp_path):
    first, second, unlisted = (
        tmp_path / "zips" / f"2024032{day}000000.export.CSV.zip" for day in range(3)
    )
    first.parent.mkdir()
    lines = [{"line_no": 1, "line": f"{HOST}/{path.name}"} for path in (first, second)]
    manifest_df = make_df(spark, "feed_manifest", lines)

    def resume():
        archives = read_archives(spark, str(first.parent), HOST)
        return collect.resume_collection(
            spark,
            manifest_df,
            archives,
            ["AAA", "CCC"],
            DEFAULT_LOOKBACK,
            f"{tmp_path}/store",
        ).report

    first.write_bytes(
        make_zip(archive_line(make_event(1, date(2024, 3, 20))), "a second member")
    )
    assert resume()["files_loaded"] == 1
    second.write_bytes(SINGLE_EVENT_ARCHIVE)
    unlisted.write_bytes(first.read_bytes())
    # The loaded and unlisted files exceed this limit, so reading either would fail the job.
    settings({"spark.sql.sources.binaryFile.maxLength": str(len(SINGLE_EVENT_ARCHIVE))})
    assert resume()["files_loaded"] == 1


def test_collection_raises_on_missing_manifest(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError, match="manifest"):
        collect.collect_events(
            spark,
            f"{tmp_path}/none",
            awkward_dir,
            ["AAA"],
            DEFAULT_LOOKBACK,
            f"{tmp_path}/events",
        )


def test_ledger_after_two_runs(spark, awkward_dir, archives, selected, kept):
    expected = []
    for url in {entry["url"] for entry in selected}:
        status, _ = brute_force.parse_archive(archives.get(url))
        run = (
            None
            if status != "ok"
            else 1 if archives[url]["fetched_at"].month < 4 else 2
        )
        expected.append(
            {
                "url": url,
                "status": status,
                "loaded_in_run": run,
                "n_events": len(kept[url]),
            }
        )
    assert_same_rows(feed.resume_collection(spark, awkward_dir), expected)


def test_resume_is_idempotent_after_crash_before_ledger_commit(
    spark, awkward_dir, tmp_path, selected, kept
):
    data = Dataset(spark, awkward_dir)

    def resume():
        return collect.resume_collection(
            spark,
            data.manifest,
            data.archives,
            data.watched,
            DEFAULT_LOOKBACK,
            str(tmp_path),
        )

    with crash_at_commit(2), pytest.raises(InterruptedError):
        resume()
    assert collect.read_collected(spark, str(tmp_path)).isEmpty()

    resume()
    expected = [
        {"url": url, **row}
        for url in {entry["url"] for entry in selected}
        for row in kept[url]
    ]
    assert_same_rows(collect.read_collected(spark, str(tmp_path)), expected)
    stored_files = set(tmp_path.rglob("*"))
    assert resume().report["entries_changed"] == 0
    assert set(tmp_path.rglob("*")) == stored_files


def test_download_fetches_each_selected_archive_once(spark, tmp_path):
    valid, missing, old = (
        tmp_path / f"{day}000000.export.CSV.zip"
        for day in ("20240320", "20240321", "20230101")
    )
    valid.write_bytes(SINGLE_EVENT_ARCHIVE)
    manifest = tmp_path / "manifest.txt"
    manifest.write_text(
        "".join(f"1 x {path.as_uri()}\n" for path in (valid, valid, missing, old))
    )
    policy = web.FetchPolicy(connections=1, schemes=("file",), requests_per_task=1)
    result = collect.download_feed(
        spark, manifest.as_uri(), DEFAULT_LOOKBACK, f"{tmp_path}/landed", policy
    )
    downloaded = sorted(result.table.drop("fetched_at").collect())
    assert downloaded == [
        (valid.as_uri(), 200, SINGLE_EVENT_ARCHIVE),
        (missing.as_uri(), None, None),
    ]
    assert result.report == {"files_requested": 2, "files_received": 1}

    with pytest.raises(MissingInputError, match="manifest"):
        collect.download_feed(
            spark, missing.as_uri(), DEFAULT_LOOKBACK, f"{tmp_path}/landed", policy
        )
    assert Dataset(spark, f"{tmp_path}/landed").manifest.count() == 4


def test_mirror_feed_records_error_status_and_body(spark, tmp_path):
    responses = [
        (200, SINGLE_EVENT_ARCHIVE),
        (404, b"not here"),
        (503, b"busy"),
        (None, None),
        (None, None),
    ]
    urls = [
        f"{HOST}/2024032{day}000000(ü){'x' * 300}.export.CSV.zip" for day in range(5)
    ]
    rows = [
        {"url": url, "http_status": status, "content": body}
        for url, (status, body) in zip(urls[:4], responses)
    ]
    manifest_df = make_df(
        spark, "feed_manifest", [{"line_no": 1, "line": url} for url in urls * 2]
    )
    archives_df = make_df(spark, "feed_archives", rows)
    result = collect.mirror_feed(
        spark, manifest_df, archives_df, DEFAULT_LOOKBACK, str(tmp_path)
    )
    assert (
        result.table.orderBy("url").select("http_status", "content").collect()
        == responses
    )
    assert result.report == {"files_requested": 5, "files_received": 1}


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (HTTPError(HOST, 404, "", {}, io.BytesIO(b"gone")), (404, b"gone")),
        (TimeoutError(), (None, None)),
    ],
)
def test_failed_request_is_recorded_and_not_retried(monkeypatch, failure, expected):
    timeouts = []

    def failing_urlopen(url, timeout):
        timeouts.append(timeout)
        raise failure

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    assert web.fetch(HOST, web.FetchPolicy()) == expected
    assert timeouts == [20]


def test_fetch_rejects_file_urls_by_default():
    assert web.fetch(Path(__file__).as_uri(), web.FetchPolicy()) == (None, None)

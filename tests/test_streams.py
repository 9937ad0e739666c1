"""Streaming output must match batch results regardless of micro-batch boundaries, crashes and restarts."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pairsignal.model.bundle import load_bundle
from pairsignal.operators.labels import Thresholds
from pairsignal.plans import streams
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, SCHEMAS
from pairsignal.sources.versioned import read_versioned
from pairsignal.streaming import events, feed, layers, signals
from pairsignal.streaming.runner import TriggerConfig, read_clean_stream, read_stream
from tests import brute_force, sample_data
from tests.support import assert_same_rows, make_df, run_named_sql, crash_at_commit

EVENTS = sample_data.make_edge_case_events()
WATCHED_ACTORS = [row["actor"] for row in sample_data.make_watched_actor_rows()]
ONE_FILE_PER_TRIGGER = TriggerConfig(files_per_batch=1)


def write_batch_files(folder, table_name: str, *batches: list[dict]) -> str:
    """Write one Parquet file per batch, with modification times 30 days apart to enforce the read order."""
    folder.mkdir(exist_ok=True)
    for rows in batches:
        file_number = len(list(folder.iterdir())) + 1
        pq.write_table(
            sample_data.arrow_table(table_name, rows), folder / f"{file_number}.parquet"
        )
        os.utime(folder / f"{file_number}.parquet", (0, file_number * 30 * 86_400))
    return str(folder)


def make_out_of_order_batches() -> list[list[dict]]:
    """Split events into six batches: April, March, May, empty, late-arriving April, and the rest with a new pair."""
    batches = [[] for _ in range(6)]
    for row in EVENTS:
        month = (row["event_date"] or "")[:6]
        batch_index = {
            "202403": 1,
            "202404": 4 if row["event_id"] % 9 == 0 else 0,
            "202405": 2,
        }.get(month, 5)
        batches[batch_index].append(row)
    return batches


def run_with_crash_and_restart(start_query, commit: int, is_finished: bool) -> None:
    with crash_at_commit(commit, is_finished), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def cleaned(spark, tmp_path):
    folder = write_batch_files(
        tmp_path / "landing", "news_events", *make_out_of_order_batches()
    )
    return read_clean_stream(
        spark, folder, WATCHED_ACTORS, DEFAULT_LOOKBACK, ONE_FILE_PER_TRIGGER
    )


@pytest.fixture(autouse=True)
def frequent_folding(monkeypatch):
    monkeypatch.setattr(layers, "FAN_IN", 2)


@pytest.fixture
def store(tmp_path):
    return f"{tmp_path}/store"


def test_deduplicates_events_delivered_twice(spark, awkward_dir, tmp_path, store):
    folder = write_batch_files(
        tmp_path / "landing", "news_events", EVENTS[::2], EVENTS[1::2], EVENTS
    )
    raw_stream = read_stream(
        spark, folder, SCHEMAS["news_events"], ONE_FILE_PER_TRIGGER
    )
    run_with_crash_and_restart(
        lambda: events.keep_distinct_events(raw_stream, store),
        commit=2,
        is_finished=False,
    )
    assert_same_rows(
        read_versioned(spark, store),
        run_named_sql(awkward_dir, "stream_distinct_events"),
    )


def test_deduplication_shuffles_once_before_write(
    spark, tmp_path, store, monkeypatch, capsys
):
    april, may = (
        [sample_data.make_event(event_id, date(2024, month, 1)) for event_id in (1, 2)]
        for month in (4, 5)
    )
    folder = write_batch_files(tmp_path / "landing", "news_events", april * 2)
    original_write = DataFrameWriter.parquet
    raw_stream = read_stream(
        spark, folder, SCHEMAS["news_events"], ONE_FILE_PER_TRIGGER
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, *args: writer._df.explain() or original_write(writer, *args),
        )
        events.keep_distinct_events(raw_stream, store).awaitTermination()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_batch_files(tmp_path / "landing", "news_events", [], may, april)
    events.keep_distinct_events(raw_stream, store).awaitTermination()
    assert_same_rows(read_versioned(spark, store), april + may)


def test_daily_rollup_ignores_replayed_batch(spark, awkward_dir, cleaned, store):
    run_with_crash_and_restart(
        lambda: events.keep_daily_rollup(cleaned, store), commit=5, is_finished=True
    )
    assert_same_rows(
        events.read_daily_rollup(spark, store),
        run_named_sql(awkward_dir, "stream_daily_rollup"),
    )


def test_intraday_metrics_reprocess_uncommitted_batch(
    spark, awkward_dir, cleaned, store
):
    run_with_crash_and_restart(
        lambda: events.keep_intraday_pulse(cleaned, store), commit=3, is_finished=False
    )
    assert_same_rows(
        events.read_intraday_pulse(spark, store),
        run_named_sql(awkward_dir, "stream_intraday_pulse"),
    )


def test_sliding_window_aggregation_avoids_extra_shuffle(
    spark, tmp_path, store, monkeypatch, capsys
):
    # Cover gaps of up to five slide intervals around a DST change in the session time zone, plus duplicates and nulls.
    day = date(2024, 4, 5)
    hours = (0, 0, 5, 6, 18, 36, 60, 90)
    timestamps = [
        sample_data.make_utc_timestamp(day) + timedelta(hours=hour) for hour in hours
    ]
    rows = [
        sample_data.make_event(1, day, published_at=ts, tone=str(ts.hour))
        for ts in timestamps
    ]
    rows += [
        sample_data.make_event(2, day, tone=None, mentions=None),
        sample_data.make_event(3, day, None, None),
    ]
    data_dir = sample_data.write_tables(
        tmp_path,
        {"news_events": rows, "watched_actors": sample_data.make_watched_actor_rows()},
    )
    folder = write_batch_files(
        tmp_path / "landing", "news_events", [*rows, {**rows[0], "published_at": None}]
    )
    assert events.read_intraday_pulse(spark, store).isEmpty()

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args: writer._df.explain() or original_write(writer, *args),
    )
    events.keep_intraday_pulse(
        read_clean_stream(spark, folder, WATCHED_ACTORS, DEFAULT_LOOKBACK), store
    ).awaitTermination()
    metrics_df = events.read_intraday_pulse(spark, store)
    assert_same_rows(metrics_df, run_named_sql(data_dir, "stream_intraday_pulse"))
    assert sum(row.n_events for row in metrics_df.collect()) == 4 * (len(hours) + 1)
    assert capsys.readouterr().out.count("Exchange") == 3
    assert (
        "Exchange"
        not in metrics_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )


def test_latest_risk_recovers_from_crash_between_rollup_and_risk_commits(
    spark, awkward_dir, cleaned, store
):
    bundle = load_bundle(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda: signals.keep_latest_risk(cleaned, bundle, store),
        commit=11,
        is_finished=True,
    )
    assert_same_rows(
        signals.read_latest_risk(spark, store),
        run_named_sql(awkward_dir, "stream_latest_risk"),
    )


def test_matured_labels_are_updated_and_never_emitted_early(
    spark, awkward_dir, cleaned, store
):
    row = run_named_sql(awkward_dir, "frozen_threshold_labels").to_pylist()[0]
    thresholds = Thresholds(row["alpha"], row["v_critical"], n_rows=1)
    with crash_at_commit(6), pytest.raises(StreamingQueryException):
        signals.keep_matured_labels(cleaned, thresholds, store).awaitTermination()
    assert read_versioned(spark, store).selectExpr("max(event_date)").first()[
        0
    ] == date(2024, 4, 22)
    signals.keep_matured_labels(cleaned, thresholds, store).awaitTermination()
    assert_same_rows(
        signals.read_matured_labels(spark, store),
        run_named_sql(awkward_dir, "stream_matured_labels"),
    )
    with pytest.raises(ValueError, match="were made with"):
        signals.keep_matured_labels(cleaned, Thresholds(1.0, 2.0, n_rows=1), store)


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("daily_rollup", 1),
        ("intraday_pulse", 4),
        ("latest_risk", 1),
        ("matured_labels", 37),
    ],
)
def test_late_event_writes_only_affected_rows(
    spark, awkward_dir, tmp_path, store, name, most_rows
):
    row = run_named_sql(awkward_dir, "frozen_threshold_labels").to_pylist()[0]
    thresholds = Thresholds(row["alpha"], row["v_critical"], n_rows=1)
    extra_args = {
        "latest_risk": [load_bundle(spark, awkward_dir)],
        "matured_labels": [thresholds],
    }
    module = signals if name in extra_args else events
    late_index = next(
        i
        for i, row in enumerate(EVENTS)
        if (row["event_date"], row["event_class"]) == ("20240515", "4")
    )
    row_counts, files = [], []
    for batch in (EVENTS[:late_index] + EVENTS[late_index + 1 :], [EVENTS[late_index]]):
        stream = read_clean_stream(
            spark,
            write_batch_files(tmp_path / "landing", "news_events", batch),
            WATCHED_ACTORS,
            DEFAULT_LOOKBACK,
        )
        getattr(module, f"keep_{name}")(
            stream, *extra_args.get(name, ()), store
        ).awaitTermination()
        row_counts.append(read_versioned(spark, store).count())
        files.append(set(read_versioned(spark, store).inputFiles()))
    assert files[0] < files[1] and 0 < row_counts[1] - row_counts[0] <= most_rows
    assert_same_rows(
        getattr(module, f"read_{name}")(spark, store),
        run_named_sql(awkward_dir, f"stream_{name}"),
    )


def test_layer_count_and_write_amplification_are_logarithmic_in_batch_count(
    spark, store
):
    def open_table():
        return layers.LayeredTable(spark, store, "id bigint, n bigint", None, sum_by_id)

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    rows_written = 0
    for batch_id in range(32):
        open_table().append(
            spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n")
        )
        rows_written += open_table().read(newest=1).count()
        assert len(open_table().read().inputFiles()) <= 7
    assert dict(open_table().folded().collect()) == {
        0: 1,
        **dict.fromkeys(range(1, 32), 2),
        32: 1,
    }
    assert rows_written <= 33 * 6


def test_overdue_archives_when_manifest_and_responses_arrive_separately(
    spark, awkward_dir, tmp_path, store
):
    manifest_rows, responses = (
        brute_force.read_rows(awkward_dir, name)
        for name in ("feed_manifest", "feed_archives")
    )
    batches_by_table = {
        "feed_manifest": (manifest_rows[::2], [], manifest_rows[1::2]),
        "feed_archives": ([], responses),
    }
    sources = [
        read_stream(
            spark,
            write_batch_files(tmp_path / name, name, *batches),
            SCHEMAS[name],
            ONE_FILE_PER_TRIGGER,
        )
        for name, batches in batches_by_table.items()
    ]
    run_with_crash_and_restart(
        lambda: feed.monitor_arrivals(*sources, DEFAULT_LOOKBACK, store),
        commit=2,
        is_finished=True,
    )
    assert_same_rows(
        feed.read_overdue_archives(spark, store),
        run_named_sql(awkward_dir, "stream_overdue_archives"),
    )


def test_event_collection_resumes_after_restart(spark, awkward_dir, tmp_path, store):
    archives = brute_force.read_rows(awkward_dir, "feed_archives")
    watched_df = make_df(spark, "watched_actors", sample_data.make_watched_actor_rows())
    for batch in (archives[::2], archives[1::2]):
        stream = read_stream(
            spark,
            write_batch_files(tmp_path / "landing", "feed_archives", batch),
            SCHEMAS["feed_archives"],
        )
        feed.collect_events(
            stream, watched_df, DEFAULT_LOOKBACK, store
        ).awaitTermination()

    recent_archives = [
        row for row in archives if row["url"].rpartition("/")[2].startswith("2024")
    ]
    records = brute_force.decode(recent_archives)
    event_rows = [
        {**sample_data.make_event(i, date(2024, 1, 1)), **record}
        for i, record in enumerate(records)
    ]
    tables = {
        "news_events": event_rows,
        "watched_actors": sample_data.make_watched_actor_rows(),
    }
    expected = run_named_sql(
        sample_data.write_tables(tmp_path / "decoded", tables), "clean_events"
    )
    expected = expected.drop_columns(["published_at", "is_conflict"]).to_pylist()
    for row in expected:
        record = records[row.pop("event_id")]
        row |= {"url": record["url"], "row_no": record["row_no"]}
    assert_same_rows(feed.read_collected_events(spark, store), expected)
    assert_same_rows(streams.stream_collect_events(spark, awkward_dir), expected)

    statuses = [
        {"url": row["url"], "status": brute_force.parse_archive(row)[0]}
        for row in recent_archives
    ]
    assert_same_rows(
        feed.read_bad_archives(spark, store),
        [row for row in statuses if row["status"] != "ok"],
    )

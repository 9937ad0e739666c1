"""Tests for incremental batch jobs: idempotency, crash recovery and avoiding unnecessary rewrites."""

from collections import Counter
from datetime import date, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from pairsignal import Lookback
from pairsignal.designs import CURRENT_SPEC
from pairsignal.jobs import event_stores, features
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.plans.features import refresh_feature_table
from pairsignal.sources.events import read_events
from tests import sample_data
from tests.support import assert_same_rows, make_df, run_named_sql, crash_at_commit

EVENTS = sample_data.make_edge_case_events()


def events_published_between(spark, start_date: date, end_date: date):
    return make_df(
        spark,
        "news_events",
        [row for row in EVENTS if start_date <= row["published_at"].date() < end_date],
    )


def count_rows_written(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def monthly_events(ids_by_month: dict[int, list]) -> list[dict]:
    return [
        sample_data.make_event(event_id, date(2024, month, 1))
        for month, ids in ids_by_month.items()
        for event_id in ids
    ]


def get_latest_records(rows: list[dict]) -> list[dict]:
    latest, first_seen = {}, {}
    for row in sorted(rows, key=lambda row: row["published_at"]):
        latest[row["event_id"]] = {
            **row,
            "first_published_at": first_seen.setdefault(
                row["event_id"], row["published_at"]
            ),
        }
    return list(latest.values())


def test_quarantine_preserves_columns_and_counts_rows_by_reason(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    result = event_stores.quarantine_events(
        spark, dataset.raw_events, dataset.watched, DEFAULT_LOOKBACK, str(tmp_path)
    )
    assert result.table.columns == [*dataset.raw_events.columns, "reason"]
    assert Counter(result.report) == Counter(
        run_named_sql(awkward_dir, "quarantine_events")["reason"].to_pylist()
    )
    assert sum(result.report.values()) + dataset.events().count() == len(EVENTS)


def test_future_events_are_quarantined_only_when_days_ahead_is_set(spark, tmp_path):
    days = (date(2024, 6, 30), date(2024, 7, 1), date(2099, 1, 1))
    events_df = make_df(
        spark, "news_events", [sample_data.make_event(1, day) for day in days]
    )
    for days_ahead, n_dropped in ((None, 0), (1, 2)):
        lookback = Lookback(DEFAULT_LOOKBACK.run_date, days_ahead=days_ahead)
        result = event_stores.quarantine_events(
            spark, events_df, ["AAA", "CCC"], lookback, str(tmp_path)
        )
        assert result.report["too_far_ahead"] == result.table.count() == n_dropped


def test_upsert_is_order_independent_and_resumes_after_crash(
    spark, awkward_dir, tmp_path
):
    store, ids_per_range = str(tmp_path), 2000
    event_stores.upsert_events(
        spark,
        events_published_between(spark, date(2024, 6, 15), date.max),
        store,
        ids_per_range,
    )
    all_events_df = make_df(spark, "news_events", EVENTS)
    with crash_at_commit(2), pytest.raises(InterruptedError):
        event_stores.upsert_events(spark, all_events_df, store, ids_per_range)
    partial_df = read_events(spark, store)
    assert partial_df.count() == partial_df.select("event_id").distinct().count()

    result = event_stores.upsert_events(spark, all_events_df, store, ids_per_range)
    assert result.report["batches_skipped"] == 3
    assert_same_rows(result.table, run_named_sql(awkward_dir, "upsert_event_store"))
    assert (
        event_stores.upsert_events(spark, all_events_df, store, ids_per_range).report[
            "batches_merged"
        ]
        == 0
    )
    with pytest.raises(ValueError, match="ranges"):
        event_stores.upsert_events(spark, all_events_df, store)


@pytest.mark.parametrize("broadcast_ids", [0, event_stores.BROADCAST_IDS])
def test_inserting_large_ids_does_not_rewrite_existing_files(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(event_stores, "BROADCAST_IDS", broadcast_ids)
    ids = [5, 5 + 2**24, 5 + 2**40, 6 + 2**40, 5 + 2**40]
    files = []
    rows = [
        sample_data.make_event(event_id, date(2024, month, 1))
        for month, event_id in enumerate(ids, 1)
    ]
    for count in (1, 2, 5):
        stored_df = event_stores.upsert_events(
            spark, make_df(spark, "news_events", rows[:count]), str(tmp_path)
        ).table
        files.append(set(stored_df.inputFiles()))
    assert files[0] < files[1] < files[2]
    assert_same_rows(stored_df.drop("first_published_at"), rows[:2] + rows[3:])


def test_only_events_with_multiple_versions_are_merged(spark, tmp_path):
    april = [
        sample_data.make_event(event_id, date(2024, 4, 1)) for event_id in (1, 2, 3)
    ]
    may = [
        sample_data.make_event(event_id, date(2024, 5, 1))
        for event_id in (3, 4, None, None)
    ]
    with mock.patch.object(
        event_stores, "_newest_versions", wraps=event_stores._newest_versions
    ) as merge_spy:
        merged_ids = []
        merge_spy.side_effect = (
            lambda df: merged_ids.extend(row.event_id for row in df.collect())
            or mock.DEFAULT
        )
        stored_df = event_stores.upsert_events(
            spark, make_df(spark, "news_events", april + may), str(tmp_path)
        ).table
    assert Counter(merged_ids) == {3: 2, None: 2}
    assert_same_rows(stored_df.drop("first_published_at"), april[:2] + may[:3])


def test_upsert_compares_ids_once_and_rewrites_only_updated_events(spark, tmp_path):
    rows = monthly_events({1: [1, 2, 3, 4], 2: [1, 5, 6], 3: [7], 4: [1, 2, 8]})
    with mock.patch.object(
        event_stores, "materialize_measured", wraps=event_stores.materialize_measured
    ) as materialize_spy:
        result = event_stores.upsert_events(
            spark, make_df(spark, "news_events", rows), str(tmp_path)
        )
    assert_same_rows(result.table, get_latest_records(rows))
    assert result.report["batches_merged"] == 4
    assert (materialize_spy.call_count, count_rows_written(tmp_path)) == (1, len(rows))


@pytest.mark.parametrize("broadcast_ids", [0, event_stores.BROADCAST_IDS])
def test_interrupted_upsert_resumes_with_different_input(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(event_stores, "BROADCAST_IDS", broadcast_ids)
    february = monthly_events({2: [1, 2, 3, 4, 25]})
    uncommitted = monthly_events({5: [1, 2, 25]})
    with crash_at_commit(2), pytest.raises(InterruptedError):
        event_stores.upsert_events(
            spark,
            make_df(spark, "news_events", february + uncommitted),
            str(tmp_path),
            10,
        )
    assert_same_rows(read_events(spark, str(tmp_path)), get_latest_records(february))

    new_rows = monthly_events({1: [1, 5], 3: [3, 6, 6], 5: [2, 3, 6]})
    stored_df = event_stores.upsert_events(
        spark, make_df(spark, "news_events", new_rows), str(tmp_path), 10
    ).table
    assert_same_rows(stored_df, get_latest_records(february + new_rows))
    assert {file.split("/")[-2] for file in stored_df.inputFiles()} == {
        "part=0",
        "part=2",
    }


@pytest.mark.parametrize("broadcast_ids", [0, event_stores.BROADCAST_IDS])
def test_upsert_handles_empty_input_null_values_and_null_ids(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(event_stores, "BROADCAST_IDS", broadcast_ids)
    assert event_stores.upsert_events(
        spark, make_df(spark, "news_events", []), str(tmp_path)
    ).table.isEmpty()
    keyed_rows = [
        *monthly_events({4: [1, 1]}),
        sample_data.make_event(1, date(2024, 5, 1), None, None, tone=None),
    ]
    april = monthly_events({4: [None, None]})
    may = monthly_events({5: [None]})
    stored_df = event_stores.upsert_events(
        spark, make_df(spark, "news_events", keyed_rows + april + may), str(tmp_path)
    ).table
    assert_same_rows(
        stored_df,
        get_latest_records(keyed_rows)
        + get_latest_records(april)
        + get_latest_records(may),
    )


def test_upsert_merges_all_months_in_one_pass_and_scans_source_once_per_commit(
    spark, tmp_path
):
    rows = monthly_events({1: [1, 2, 2], 2: [1, 3], 3: [1, 2, 4]})
    source_df = Dataset(
        spark, sample_data.write_tables(tmp_path, {"news_events": rows})
    ).raw_events
    table_cls = event_stores.VersionedTable
    with (
        mock.patch.object(
            event_stores, "_newest_versions", wraps=event_stores._newest_versions
        ) as merge_spy,
        mock.patch.object(
            table_cls, "commit", autospec=True, side_effect=table_cls.commit
        ) as commit_spy,
    ):
        assert_same_rows(
            event_stores.upsert_events(spark, source_df, f"{tmp_path}/store").table,
            get_latest_records(rows),
        )
    plans = [
        call.args[1]._jdf.queryExecution().sparkPlan().toString()
        for call in commit_spy.call_args_list
    ]
    assert [
        plan.count("PushedFilters: [IsNotNull(published_at)") for plan in plans
    ] == [1, 1, 1]
    assert merge_spy.call_count == 1


@pytest.mark.parametrize("broadcast_ids", [6, event_stores.BROADCAST_IDS])
def test_upsert_stores_latest_versions_after_each_monthly_commit(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(event_stores, "BROADCAST_IDS", broadcast_ids)
    keyed_rows = monthly_events({3: [1, 9]})
    null_id_rows = []
    snapshots = []
    original_commit = event_stores.VersionedTable.commit
    event_stores.upsert_events(
        spark, make_df(spark, "news_events", keyed_rows), str(tmp_path)
    )

    def commit_and_snapshot(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        snapshots.append(table.read())

    monkeypatch.setattr(event_stores.VersionedTable, "commit", commit_and_snapshot)
    ids_by_month = {1: [2, 3, None], 2: [1, 2, 2, None, None], 4: [1, 3, 4, None]}
    event_stores.upsert_events(
        spark,
        make_df(spark, "news_events", monthly_events(ids_by_month)),
        str(tmp_path),
    )
    for month, snapshot_df in zip(ids_by_month, snapshots, strict=True):
        rows = monthly_events({month: ids_by_month[month]})
        keyed_rows += [row for row in rows if row["event_id"] is not None]
        null_id_rows += get_latest_records(
            [row for row in rows if row["event_id"] is None]
        )
        assert_same_rows(snapshot_df, get_latest_records(keyed_rows) + null_id_rows)


def test_upsert_handles_extreme_ids_and_timestamps(spark, tmp_path):
    earliest_ts, latest_ts = (
        sample_data.make_utc_timestamp(day)
        for day in (date(1500, 1, 1), date(9999, 12, 30))
    )
    rows = [
        sample_data.make_event(-(2**63), date(2024, 4, 1), published_at=ts)
        for ts in (latest_ts, earliest_ts)
    ]
    result = event_stores.upsert_events(
        spark, make_df(spark, "news_events", rows), str(tmp_path)
    )
    assert_same_rows(result.table, [{**rows[0], "first_published_at": earliest_ts}])


def test_rolling_window_matches_full_rebuild_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)

    def roll_window(day: int, store: str = "rolled"):
        lookback = Lookback(date(2024, 5, day), days=10)
        event_stores.roll_event_window(
            spark, dataset.raw_events, dataset.watched, lookback, f"{tmp_path}/{store}"
        )
        return read_events(spark, f"{tmp_path}/{store}")

    old_files = set(roll_window(20).inputFiles())
    rolled_df = roll_window(24)
    assert_same_rows(rolled_df, roll_window(24, "fresh"))
    dropped_days = {
        file.split("part=")[1][:8] for file in old_files - set(rolled_df.inputFiles())
    }
    assert dropped_days == {"20240510", "20240511", "20240512", "20240513"}
    assert set(roll_window(24).inputFiles()) == set(rolled_df.inputFiles())
    with pytest.raises(ValueError, match="forward"):
        roll_window(23)


def make_out_of_order_deliveries():
    """Return a (lookback, events received so far) tuple per run, with events arriving out of publication order.

    The first run is at noon and is missing two earlier days, plus half of each batch from a third day. The second,
    on the same date, adds the afternoon and one missing day. The third is a week later and is then replayed.
    """
    noon = sample_data.make_utc_timestamp(date(2024, 6, 22))
    delayed_days = {date(2024, 6, 20), date(2024, 5, 10)}

    def get_events_as_of(cutoff_ts, missing_days):
        return [
            row
            for row in EVENTS
            if row["published_at"] <= cutoff_ts
            and row["published_at"].date() not in missing_days
            if row["published_at"].date() != date(2024, 6, 21) or row["event_id"] % 2
        ]

    runs = [
        (22, get_events_as_of(noon, delayed_days)),
        (22, get_events_as_of(noon + timedelta(hours=11), {date(2024, 5, 10)})),
    ]
    return [
        (Lookback(date(2024, 6, day), days=60), rows)
        for day, rows in (*runs, (29, EVENTS), (29, EVENTS))
    ]


def test_rolling_window_retains_out_of_order_events(spark, awkward_dir, tmp_path):
    watched = Dataset(spark, awkward_dir).watched
    previous_counts = Counter()
    files = []
    actor_codes = {row["actor"] for row in sample_data.make_watched_actor_rows()}
    for lookback, rows in make_out_of_order_deliveries():
        events_df = make_df(spark, "news_events", rows)
        changes = event_stores.roll_event_window(
            spark, events_df, watched, lookback, str(tmp_path)
        )
        days = {f"{lookback.cutoff + timedelta(offset):%Y%m%d}" for offset in range(99)}
        expected = [
            row
            for row in rows
            if {row["actor1"], row["actor2"]} <= actor_codes
            and row["event_date"] in days
            if row["published_at"].date() <= lookback.run_date
        ]
        stored_df = read_events(spark, str(tmp_path))
        current_counts = Counter(tuple(row.values()) for row in expected)
        assert_same_rows(stored_df, expected)
        totals = changes.table.selectExpr("sum(n_added)", "sum(n_expired)").first()
        assert totals == (
            (current_counts - previous_counts).total(),
            (previous_counts - current_counts).total(),
        )
        previous_counts = current_counts
        files.append(set(stored_df.inputFiles()))
    assert max(previous_counts.values()) > 1 and files[-1] == files[-2]


def test_feature_refresh_reports_change_kind_per_row(spark, awkward_dir, tmp_path):
    older_events = [
        row for row in EVENTS if row["published_at"].date() < date(2024, 6, 23)
    ]
    older_dir = sample_data.write_tables(
        tmp_path,
        {
            "news_events": older_events,
            "watched_actors": sample_data.make_watched_actor_rows(),
        },
    )
    old_by_key = {
        (row["event_date"], row["pair_id"]): row
        for row in run_named_sql(older_dir, "build_feature_table").to_pylist()
    }

    def classify_change(row: dict) -> str:
        old_row = old_by_key.get((row["event_date"], row["pair_id"]))
        if old_row is None:
            return "inserted"
        # Summation order differs between SQL runs, which alone can shift the mean of large values by more than 1e-9.
        if any(
            row[name] != pytest.approx(old_row[name], rel=1e-14, abs=1e-9)
            for name in CURRENT_SPEC.table_features
        ):
            return "features"
        return "none" if row["label"] == old_row["label"] else "label"

    new_rows = run_named_sql(awkward_dir, "build_feature_table").to_pylist()
    expected = [{**row, "change_kind": classify_change(row)} for row in new_rows]
    assert {row["change_kind"] for row in expected} == set(features.CHANGE_KINDS)
    assert_same_rows(refresh_feature_table(spark, awkward_dir), expected)

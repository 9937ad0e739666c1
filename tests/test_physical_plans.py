"""Test the physical plan properties that scalability depends on."""

import re
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest

from pairsignal.jobs import collect, publish
from pairsignal.jobs.features import build_feature_table
from pairsignal.operators import alerts, live, panel
from pairsignal.operators.encoding import build_training_matrix
from pairsignal.operators.features import compute_feature_table
from pairsignal.operators.joins import BROADCAST_LIMIT_SETTING
from pairsignal.operators.panel import build_watched_rollup
from pairsignal.plans import evaluation
from pairsignal.plans.dataset import Dataset
from pairsignal.sources import archives
from tests.support import assert_same_rows, run_named_sql


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
        return plan

    return explain


def test_rollup_prunes_scan_and_partially_aggregates_before_single_shuffle(
    data, plan_of
):
    plan = plan_of(build_watched_rollup(data.raw_events, data.watched, data.lookback))
    assert "GreaterThanOrEqual(event_date,20240101)" in plan
    assert not re.search("source_url|published_at|Python", plan)
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan


def test_actor_list_over_broadcast_limit_is_joined_after_rollup(
    data, plan_of, settings
):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    plan = plan_of(build_watched_rollup(data.raw_events, data.watched, data.lookback))
    first_stage = plan.partition("news_events")[0].rpartition("Exchange")[2]
    assert "partial_count" in first_stage and "Broadcast" not in plan


def test_gap_filling_windows_labels_and_pair_history_share_one_shuffle(data, plan_of):
    plan = plan_of(build_training_matrix(compute_feature_table(data.panel)))
    assert plan.count("Exchange") == 1 and not re.search("Join|Python", plan)


def test_partition_count_scales_with_pair_count(data, plan_of):
    for n_pairs in (100_000, 1_000_000):
        plan = plan_of(replace(data.panel, approx_pairs=n_pairs).by_pair())
        n_partitions = int(
            re.search(r"hashpartitioning\(pair_id#\d+, (\d+)\)", plan)[1]
        )
        assert n_pairs * data.panel.calendar.n_days / n_partitions <= 250_000


def test_point_in_time_features_share_one_shuffle(data, plan_of):
    bitemporal_panel = live.build_bitemporal_panel(
        data.raw_events, data.watched, data.lookback
    )
    assert plan_of(live.live_features(bitemporal_panel)).count("Exchange") == 1


@pytest.mark.parametrize(
    "report", [alerts.daily_kpis, alerts.watchlist_history, alerts.alert_lead_times]
)
def test_reports_score_each_row_once(data, plan_of, report):
    assert plan_of(report(data.labelled_scores())).count("ArrowEvalPython") == 1


def test_watchlist_history_applies_window_group_limit_before_shuffle(data, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(alerts.watchlist_history(data.labelled_scores())),
    )


def test_contributions_are_computed_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(evaluation.drivers_by_volume(spark, awkward_dir)).count(
            "forest_contributions("
        )
        == 1
    )


@pytest.mark.parametrize("job", [collect.collect_events, collect.resume_collection])
def test_archive_bodies_are_never_shuffled(
    spark, data, plan_of, settings, tmp_path, monkeypatch, job
):
    inputs = data.manifest, data.archives, data.watched, data.lookback
    expected = job(spark, *inputs, f"{tmp_path}/usual").table
    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    monkeypatch.setattr(archives, "URLS_PER_PART", 20)
    plans = []

    def capture_plan_and_unpack(batch_df, positions):
        plans.append(plan_of(batch_df))
        return archives.unpack_events(batch_df, positions)

    monkeypatch.setattr(collect, "unpack_events", capture_plan_and_unpack)
    assert_same_rows(job(spark, *inputs, f"{tmp_path}/large").table, expected)
    assert len(plans) == 2 and not re.search("(?<!Broadcast)Exchange", "".join(plans))


def test_watchlist_reads_only_latest_partition_and_scores_inactive_pairs(
    spark, data, awkward_dir, tmp_path
):
    features_dir = tmp_path / "features"
    output_dir = f"{tmp_path}/list"
    build_feature_table(
        spark, data.raw_events, data.watched, data.lookback, str(features_dir)
    )
    earlier_report = publish.publish_watchlist(
        spark, str(features_dir), awkward_dir, output_dir, as_of=date(2024, 5, 17)
    ).report
    for file in features_dir.rglob("*.parquet"):
        if file.parent.name != "from_day=2024-06-29":
            file.write_text("deliberately unreadable")
    result = publish.publish_watchlist(
        spark, str(features_dir), awkward_dir, output_dir
    )
    assert_same_rows(result.table, run_named_sql(awkward_dir, "publish_watchlist"))
    last_seen = (
        run_named_sql(awkward_dir, "daily_pair_rollup")
        .to_pandas()
        .groupby("pair_id")
        .event_date.max()
    )
    assert last_seen.min() < date(2024, 5, 1) and result.report[
        "n_pairs"
    ] == earlier_report["n_pairs"] == len(last_seen)


def test_recent_panel_does_not_scan_measure_columns_for_older_dates(data, plan_of):
    with (
        mock.patch.object(
            panel, "materialize_measured", wraps=panel.materialize_measured
        ) as spans_spy,
        mock.patch.object(panel, "materialize", wraps=panel.materialize) as rollup_spy,
    ):
        panel.build_recent_panel(data.raw_events, data.watched, data.lookback, 30)
    assert (
        "ReadSchema: struct<event_date:string,actor1:string,actor2:string>"
        in plan_of(spans_spy.call_args.args[0])
    )
    assert "GreaterThanOrEqual(event_date,20240531)" in plan_of(
        rollup_spy.call_args.args[0]
    )

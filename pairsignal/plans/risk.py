"""Queries for risk scoring and reporting with the saved models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC, FeatureSpec
from pairsignal.jobs import publish
from pairsignal.model.bundle import read_bundle_tables
from pairsignal.model.scoring import score, trace_inputs
from pairsignal.operators import alerts, live, watchlist
from pairsignal.operators.cleaning import clean_events
from pairsignal.operators.features import (
    compute_feature_table,
    build_latest_features,
    build_unlabelled_features,
)
from pairsignal.operators.panel import build_panel_with_actors
from pairsignal.operators.windows import WEEK_DAYS
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import Lookback, format_feed_date
from pairsignal.sources.scratch import create_scratch_path


def score_history(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Write and return the margin and risk score for each pair and day."""
    features = compute_feature_table(Dataset(spark, data_dir, lookback).panel)
    return publish.score_history(
        spark, features, data_dir, create_scratch_path(spark, "scores")
    ).table


def publish_watchlist(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Publish the formatted watchlist of the twenty highest-risk pairs on the latest day."""
    return _publish(Dataset(spark, data_dir, lookback), CURRENT_SPEC)


def publish_earlier_watchlist(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Publish the legacy watchlist, with the daily baseline, latest tone and a lower alert threshold."""
    return _publish(Dataset(spark, data_dir, lookback), LEGACY_SPEC)


def headline_figures(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the latest day's KPIs: monitored pair count, alert count and highest-risk pair."""
    return (
        Dataset(spark, data_dir, lookback)
        .latest_scores()
        .agg(*watchlist.build_kpi_aggregates())
    )


def align_snapshot(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Align the latest features with each saved model's inputs and flag the zero-filled ones."""
    model_metadata, _, pair_stats = read_bundle_tables(spark, data_dir)
    return trace_inputs(
        build_latest_features(Dataset(spark, data_dir, lookback).recent_panel),
        model_metadata,
        pair_stats,
    )


def threat_tiers(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Rank all pairs by latest risk score and assign each to one of four threat tiers."""
    return watchlist.threat_tiers(Dataset(spark, data_dir, lookback).latest_scores())


def actor_exposure(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate the latest pair risk scores by actor."""
    data = Dataset(spark, data_dir, lookback)
    panel, actors = build_panel_with_actors(data.raw_events, data.watched, lookback)
    return watchlist.actor_exposure(
        score(build_latest_features(panel), data.bundle), actors
    )


def daily_kpis(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute daily KPIs, including alerts raised and cleared."""
    return alerts.daily_kpis(Dataset(spark, data_dir, lookback).scores())


def tier_transitions(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Count week-over-week transitions between threat tiers."""
    return alerts.tier_transitions(Dataset(spark, data_dir, lookback).scores())


def watchlist_history(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Replay the watchlist for every day, with each entry's rank change and observed outcome."""
    return alerts.watchlist_history(
        Dataset(spark, data_dir, lookback).labelled_scores()
    )


def alert_lead_time(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Report whether the model alerted on each escalation episode, and the lead time."""
    return alerts.alert_lead_times(Dataset(spark, data_dir, lookback).labelled_scores())


def alert_clusters(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Group each day's high-risk pairs into connected components."""
    data = Dataset(spark, data_dir, lookback)
    panel, actors = build_panel_with_actors(data.raw_events, data.watched, lookback)
    return alerts.alert_clusters(
        score(build_unlabelled_features(panel), data.bundle), actors
    )


def alert_evidence(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the past week's conflict events and sources for each pair with an active alert, most reported first."""
    data = Dataset(spark, data_dir, lookback)
    start_date = data.recent_panel.calendar.last - timedelta(WEEK_DAYS - 1)
    recent_events = data.raw_events.filter(
        F.col("event_date") >= format_feed_date(start_date)
    )
    return alerts.alert_evidence(
        data.latest_scores(), clean_events(recent_events, data.watched, lookback)
    )


def replay_live_alerts(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Replay daily scoring on point-in-time data and compare it with the scores computed in hindsight."""
    data = Dataset(spark, data_dir)
    bundle = data.bundle
    bitemporal_panel = live.build_bitemporal_panel(
        data.raw_events, data.watched, lookback
    )
    point_in_time_scores = score(
        live.live_features(bitemporal_panel).filter("is_known"), bundle
    )
    return live.compare_with_hindsight(
        point_in_time_scores,
        score(compute_feature_table(live.to_hindsight_panel(bitemporal_panel)), bundle),
    )


def _publish(data: Dataset, design: FeatureSpec) -> DataFrame:
    panel = data.recent_panel
    output_path = create_scratch_path(data.spark, "watchlist")
    features = build_latest_features(panel, design)
    return publish.publish_watchlist(
        data.spark, features, data.folder, output_path, design, panel.calendar.last
    ).table

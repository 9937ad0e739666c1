"""Queries on daily time series and feature tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC, KEY
from pairsignal.functions.clock import utc_midnight
from pairsignal.jobs import features as feature_jobs
from pairsignal.operators import drift, encoding, live, windows
from pairsignal.operators.features import (
    compute_feature_table,
    build_unlabelled_features,
)
from pairsignal.operators.labels import is_labelled
from pairsignal.operators.panel import build_watched_rollup
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import Lookback
from pairsignal.sources.scratch import create_scratch_path


def daily_pair_rollup(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate volume, conflict volume, mean impact, mean tone and mentions per pair and day with events."""
    data = Dataset(spark, data_dir)
    return build_watched_rollup(data.raw_events, data.watched, lookback)


def dense_pair_panel(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each pair's dense daily series over the full period, zero-filling days without events."""
    return Dataset(spark, data_dir, lookback).panel.dense()


def build_feature_table(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Write and return the table of daily features and 7-day escalation labels for each pair."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_path(spark, "features")
    return feature_jobs.build_feature_table(
        spark, data.raw_events, data.watched, lookback, output_path
    ).table


def build_earlier_feature_table(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Write and return the legacy feature table: per-pair date ranges, three window sizes and the legacy label."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_path(spark, "features")
    return feature_jobs.build_feature_table(
        spark, data.raw_events, data.watched, lookback, output_path, LEGACY_SPEC
    ).table


def export_feature_csv(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Export the feature table to CSV in date order and read it back with each row's position in the files."""
    features = build_feature_table(spark, data_dir, lookback)
    return feature_jobs.export_features(
        spark, features, create_scratch_path(spark, "export")
    ).table


def refresh_feature_table(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Build the feature table as of a week before the run date, refresh it and report changes per row."""
    data = Dataset(spark, data_dir)
    store_path = create_scratch_path(spark, "features")
    initial_events = data.raw_events.filter(
        F.col("published_at") < utc_midnight(lookback.run_date - timedelta(6))
    )
    feature_jobs.refresh_feature_table(
        spark, initial_events, data.watched, lookback, store_path
    )
    return feature_jobs.refresh_feature_table(
        spark, data.raw_events, data.watched, lookback, store_path
    ).table


def gap_aware_features(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute tone and impact features that skip days without events instead of treating them as zero."""
    return windows.build_gap_aware_features(
        Dataset(spark, data_dir, lookback).panel.dense()
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute each day's features using only events published as of that day."""
    data = Dataset(spark, data_dir)
    features = live.live_features(
        live.build_bitemporal_panel(data.raw_events, data.watched, lookback)
    )
    return features.select(
        *KEY, "n_events", "events_7d", "tone_mean_7d", "baseline", "unseen_7d"
    )


def feature_drift(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Measure each feature's distribution drift between the training rows and the latest, unlabelled days."""
    panel = Dataset(spark, data_dir, lookback).panel
    return drift.feature_drift(
        build_unlabelled_features(panel),
        CURRENT_SPEC.table_features,
        is_labelled(panel.calendar),
    )


def pair_statistics(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute each pair's escalation rate."""
    return encoding.compute_pair_statistics(
        compute_feature_table(Dataset(spark, data_dir, lookback).panel)
    )


def training_matrix(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the labelled rows with the model's 15 input features in order."""
    return encoding.build_training_matrix(
        compute_feature_table(Dataset(spark, data_dir, lookback).panel)
    )


def leak_free_pair_encoding(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each pair's point-in-time target encoding alongside its full-period escalation rate."""
    return encoding.with_leak_free_encoding(
        compute_feature_table(Dataset(spark, data_dir, lookback).panel)
    )

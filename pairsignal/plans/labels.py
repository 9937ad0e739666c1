"""Queries on labels, label thresholds and cross-validation folds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pairsignal.designs import KEY, LOOKAHEAD_COLUMNS
from pairsignal.jobs.features import freeze_thresholds, load_thresholds
from pairsignal.operators import folds, label_studies, sketches
from pairsignal.operators.features import (
    build_earlier_labelled_features,
    build_labelled_features,
    build_unlabelled_features,
)
from pairsignal.operators.labels import (
    compute_baselines,
    is_labelled,
    with_anomaly_label,
)
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import Lookback
from pairsignal.sources.scratch import create_scratch_path

# Default cutoff date (inclusive) for fitting frozen thresholds.
THRESHOLD_FREEZE_DATE = date(2024, 3, 31)


def escalation_labels(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return escalation labels (a dampened breakout or sustained hostility in the next week) and their inputs."""
    labelled = build_labelled_features(Dataset(spark, data_dir, lookback).panel)
    return labelled.select(
        *KEY, "baseline", *LOOKAHEAD_COLUMNS, "is_breakout", "is_hostile", "label"
    )


def earlier_labels(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the legacy labels: a breakout with a fixed dampener, or a sentiment crash."""
    labelled = build_earlier_labelled_features(Dataset(spark, data_dir, lookback).panel)
    return labelled.select(
        *KEY,
        "conflict_mean_30d",
        "tone_mean_30d",
        *LOOKAHEAD_COLUMNS,
        "is_breakout",
        "is_crash",
        "label"
    )


def anomaly_labels(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the original anomaly labels: next week's volume is two standard deviations above the rolling mean."""
    panel = Dataset(spark, data_dir, lookback).panel
    labelled = with_anomaly_label(build_unlabelled_features(panel), panel.calendar)
    return labelled.select(
        *KEY, "weekly_volume", "weekly_mean", "weekly_std", "future_volume", "label"
    )


def label_thresholds(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the label's exact noise dampener and volume floor from all pairs and days."""
    return label_studies.summarize_thresholds(Dataset(spark, data_dir, lookback).panel)


def approx_label_thresholds(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Estimate the label's noise dampener and volume floor with a quantile sketch."""
    return sketches.approx_thresholds(
        compute_baselines(Dataset(spark, data_dir, lookback).panel)
    )


def threshold_history(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Track drift in the two label thresholds over an expanding window of days."""
    return label_studies.threshold_history(Dataset(spark, data_dir, lookback).panel)


def frozen_threshold_labels(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    frozen_on: date = THRESHOLD_FREEZE_DATE,
) -> DataFrame:
    """Label the full history with thresholds frozen as of ``frozen_on`` and flag the labels that differ."""
    panel = Dataset(spark, data_dir, lookback).panel
    path = create_scratch_path(spark, "thresholds")
    freeze_thresholds(panel, frozen_on, path)
    return label_studies.compare_frozen_labels(panel, load_thresholds(spark, path))


def label_backtest(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Report how often each label definition flags each pair."""
    return label_studies.backtest_labels(Dataset(spark, data_dir, lookback).panel)


def label_sensitivity(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Measure label sensitivity to the growth threshold, tone floor and volume percentile."""
    return label_studies.label_sensitivity(Dataset(spark, data_dir, lookback).panel)


def class_balance(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute each class's row count and share; the share of label 1 is the base rate."""
    return label_studies.class_balance(
        build_labelled_features(Dataset(spark, data_dir, lookback).panel)
    )


def escalation_episodes(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Find runs of consecutive flagged days, with their length, peak and triggering rule."""
    panel = Dataset(spark, data_dir, lookback).panel
    return label_studies.find_escalation_episodes(
        build_labelled_features(panel), panel.calendar
    )


def time_folds(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Split the labelled rows by position into five expanding-window train/test folds."""
    panel = Dataset(spark, data_dir, lookback).panel
    return folds.with_time_folds(
        panel.dense().filter(is_labelled(panel.calendar)).select(*KEY)
    )


def purged_time_folds(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Summarize five day-aligned folds, each with a purge gap before the test set and its own thresholds."""
    panel = Dataset(spark, data_dir, lookback).panel
    return folds.summarize_purged_folds(
        folds.purged_rows(panel, folds.plan_purged_folds(panel))
    )

"""Queries that evaluate and explain the saved models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pairsignal.designs import LEGACY_SPEC
from pairsignal.jobs.publish import explain_pairs
from pairsignal.model import calibration, explanation, scoring
from pairsignal.model.bundle import load_bundle
from pairsignal.operators import metrics
from pairsignal.operators.features import (
    compute_earlier_feature_table,
    compute_feature_table,
    build_features_since,
    build_latest_features,
)
from pairsignal.operators.labels import learn_thresholds
from pairsignal.operators.panel import build_recent_panel
from pairsignal.operators.windows import BASELINE_DAYS
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import HORIZON_DAYS, Lookback


def saved_model_fold_auc(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the saved model's exact ROC AUC per time fold and the mean across folds."""
    return metrics.auc_by_time_fold(
        Dataset(spark, data_dir, lookback).labelled_scores()
    )


def compare_saved_models(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Evaluate the current and legacy models on the same rows under both label definitions."""
    data = Dataset(spark, data_dir, lookback)
    legacy_scores = scoring.score(
        compute_earlier_feature_table(data.panel),
        load_bundle(spark, data_dir, LEGACY_SPEC.name),
        LEGACY_SPEC,
    )
    return metrics.compare_designs(data.labelled_scores(), legacy_scores)


def alert_threshold_sweep(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Count true and false positives at each alert threshold from 5% to 95%."""
    return metrics.threshold_sweep(Dataset(spark, data_dir, lookback).labelled_scores())


def calibration_table(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compare predicted and observed escalation rates across ten risk bins."""
    return metrics.calibration_table(
        Dataset(spark, data_dir, lookback).labelled_scores()
    )


def recalibrate_risk(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Recalibrate the latest risk scores with Platt scaling fitted on the lookback period's labels."""
    data = Dataset(spark, data_dir, lookback)
    scaling = calibration.fit_platt_scaling(data.labelled_scores())
    calibrated_scores = calibration.with_calibrated_risk(data.latest_scores(), scaling)
    return calibrated_scores.select(
        "pair_id", "risk", "calibrated_risk", "slope", "intercept"
    )


def log_loss_by_trees(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the saved model's log loss after each tree to show where it stops improving."""
    data = Dataset(spark, data_dir, lookback)
    return scoring.compute_staged_log_loss(
        compute_feature_table(data.panel), data.bundle
    )


def snapshot_attributions(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Decompose each pair's latest score into exact per-feature contributions."""
    data = Dataset(spark, data_dir, lookback)
    attributions = explanation.compute_attributions(
        data.latest_scores(), data.bundle.forest, ["pair_id", "margin"]
    )
    return attributions.select(
        "pair_id", "feature", "feature_value", "contribution", "base_value", "margin"
    )


def explain_top_pairs(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the attribution waterfall from base value to score for the ten highest-risk pairs."""
    panel = Dataset(spark, data_dir, lookback).recent_panel
    return explain_pairs(
        spark, build_latest_features(panel), data_dir, as_of=panel.calendar.last
    ).table


def explain_earlier_top_pairs(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the legacy model's attribution waterfall for the ten highest-risk pairs on its watchlist."""
    panel = Dataset(spark, data_dir, lookback).recent_panel
    features = build_latest_features(panel, LEGACY_SPEC)
    return explain_pairs(
        spark, features, data_dir, design=LEGACY_SPEC, as_of=panel.calendar.last
    ).table


def drivers_by_volume(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute feature importance over the full history for low-volume and high-volume pairs."""
    data = Dataset(spark, data_dir, lookback)
    return explanation.compute_importance_by_regime(
        data.scores(), data.bundle.forest, learn_thresholds(data.panel)
    )


def risk_change_drivers(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Attribute the past week's threat tier increases to individual features."""
    data = Dataset(spark, data_dir, lookback)
    panel = build_recent_panel(
        data.raw_events, data.watched, lookback, BASELINE_DAYS + HORIZON_DAYS
    )
    end_date = panel.calendar.last
    start_date = end_date - timedelta(HORIZON_DAYS)
    scored = scoring.score(build_features_since(panel, start_date), data.bundle)
    return explanation.explain_tier_increases(
        scored, data.bundle.forest, start_date, end_date
    )

"""Build feature tables from a panel, for the current and legacy feature specs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC, LOOKAHEAD_COLUMNS, FeatureSpec
from pairsignal.operators.labels import (
    Thresholds,
    learn_thresholds,
    compute_exact_thresholds,
    with_earlier_label,
    with_escalation_label,
)
from pairsignal.operators.panel import Panel
from pairsignal.operators.windows import BASELINE_DAYS, with_measures
from pairsignal.sources.scratch import materialize


def build_unlabelled_features(
    panel: Panel, spec: FeatureSpec = CURRENT_SPEC
) -> DataFrame:
    """Return one row per pair and day, with the spec's features and the measures its label is derived from.

    Spark prunes the windows whose columns a query doesn't use.
    """
    if spec == LEGACY_SPEC:
        return with_measures(panel.own_spans(), (*spec.windowed, *spec.withheld))
    return with_measures(panel.dense(), (*spec.windowed, *LOOKAHEAD_COLUMNS))


def build_labelled_features(
    panel: Panel, thresholds: Thresholds | None = None, store: bool = False
) -> DataFrame:
    """Build the current spec's features, look-ahead measures, flags and label.

    If ``thresholds`` is omitted, they are learned from the whole panel. With ``store``, the window columns are
    materialized once and reused for the thresholds and all downstream reads.
    """
    features = build_unlabelled_features(panel)
    if store:
        features = materialize(features)
        thresholds = thresholds or compute_exact_thresholds(features)
    return with_escalation_label(
        features, thresholds or learn_thresholds(panel), panel.calendar
    )


def build_earlier_labelled_features(panel: Panel) -> DataFrame:
    """Build the legacy spec's features, look-ahead measures, flags and label."""
    return with_earlier_label(
        build_unlabelled_features(panel, LEGACY_SPEC), panel.calendar
    )


def compute_feature_table(
    panel: Panel, thresholds: Thresholds | None = None, store: bool = False
) -> DataFrame:
    """Compute the current spec's feature table. Only the label uses future data."""
    return build_labelled_features(panel, thresholds, store).select(
        *CURRENT_SPEC.columns
    )


def compute_earlier_feature_table(panel: Panel) -> DataFrame:
    """Compute the legacy spec's feature table."""
    return build_earlier_labelled_features(panel).select(*LEGACY_SPEC.columns)


def get_feature_window_start(day: date) -> date:
    """Return the earliest date needed to compute the features for ``day``."""
    return day - timedelta(BASELINE_DAYS - 1)


def build_features_since(
    panel: Panel,
    start_date: date,
    spec: FeatureSpec = CURRENT_SPEC,
    older_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``build_unlabelled_features`` from ``start_date`` on, using only the history they need."""
    recent_panel = panel.since(get_feature_window_start(start_date), older_pairs)
    return build_unlabelled_features(recent_panel, spec).filter(
        f"event_date >= DATE '{start_date}'"
    )


def build_latest_features(panel: Panel, spec: FeatureSpec = CURRENT_SPEC) -> DataFrame:
    """Return the rows of ``build_unlabelled_features`` for the latest date across all pairs."""
    return build_features_since(panel, panel.calendar.last, spec)

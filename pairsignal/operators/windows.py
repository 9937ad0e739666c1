"""Trailing and forward-looking window measures over each pair's daily time series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pairsignal.designs import KEY
from pairsignal.functions.frames import (
    ORDERED_WINDOW,
    forward_window,
    expanding_window,
    trailing_window,
)
from pairsignal.settings import HORIZON_DAYS

WEEK_DAYS = 7
BASELINE_DAYS = 30
FRAME_WIDTHS = (3, WEEK_DAYS, 14, BASELINE_DAYS)

_ROLLING_AGGREGATES = {
    "events": "sum(n_events)",
    "conflict_mean": "avg(n_conflict)",
    "impact_mean": "avg(avg_impact)",
    "tone_mean": "avg(avg_tone)",
}

# Window frames count idle days as zeros, and are truncated at the start and end of the series.
MEASURES = {
    **{
        f"{name}_{days}d": f"{sql} {trailing_window(days)}"
        for name, sql in _ROLLING_AGGREGATES.items()
        for days in FRAME_WIDTHS
    },
    "impact_delta": f"coalesce(avg_impact - lag(avg_impact) {ORDERED_WINDOW}, 0)",
    "tone_std_7d": f"coalesce(stddev_samp(avg_tone) {trailing_window(WEEK_DAYS)}, 0)",
    "baseline": f"avg(n_conflict) {trailing_window(BASELINE_DAYS)} * {WEEK_DAYS}",
    "weekly_volume": f"sum(n_conflict) {trailing_window(WEEK_DAYS)}",
    "future_volume": f"coalesce(sum(n_conflict) {forward_window(HORIZON_DAYS)}, 0)",
    "future_tone": f"coalesce(avg(avg_tone) {forward_window(HORIZON_DAYS)}, 0)",
}


def with_measures(daily_df: DataFrame, measure_names: Iterable[str]) -> DataFrame:
    """Add the named ``MEASURES`` to a DataFrame with one row per pair and day."""
    return daily_df.selectExpr(
        "*", *[f"{MEASURES[name]} AS {name}" for name in measure_names]
    )


def build_gap_aware_features(daily_df: DataFrame) -> DataFrame:
    """Build tone and impact features that ignore idle days, so that inactivity doesn't bias them toward zero."""
    week_window = trailing_window(WEEK_DAYS)
    masked = daily_df.selectExpr(
        *KEY,
        "if(n_events > 0, event_date, NULL) AS active_day",
        "if(n_events > 0, avg_tone, NULL) AS tone",
        "if(n_events > 0, avg_impact, NULL) AS impact",
    )
    return masked.selectExpr(
        *KEY,
        f"int(count(active_day) {week_window}) AS active_days_7d",
        f"avg(tone) {week_window} AS tone_mean_7d",
        f"avg(impact) {week_window} AS impact_mean_7d",
        f"if(count(active_day) {week_window} = 1, 0, stddev_samp(tone) {week_window}) AS tone_std_7d",
        f"impact - last(impact) IGNORE NULLS {expanding_window(1)} AS impact_delta",
        f"datediff(event_date, max(active_day) {expanding_window()}) AS idle_days",
    )

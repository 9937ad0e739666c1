"""Point-in-time features: each day uses only the events published by then, as a live run would."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import KEY
from pairsignal.functions.clock import utc_day
from pairsignal.functions.frames import expanding_window
from pairsignal.functions.risk import ALERT_THRESHOLD
from pairsignal.operators.ordering import rank_within_group
from pairsignal.operators.panel import (
    Panel,
    fill_idle_days,
    merge_rollups,
    build_partial_rollup,
    clamp_mentions_to_bigint,
)
from pairsignal.operators.windows import BASELINE_DAYS, FRAME_WIDTHS, WEEK_DAYS
from pairsignal.settings import Lookback
from pairsignal.sources.scratch import materialize

# Rolling sums: output column -> (daily measure, window size in days).
_ROLLING_SUMS = {
    **{f"events_{days}d": ("n_events", days) for days in FRAME_WIDTHS[:-1]},
    "conflicts_30d": ("n_conflict", BASELINE_DAYS),
}
_MEAN_MEASURES = ("impact", "tone")


def build_bitemporal_panel(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback
) -> Panel:
    """Materialize the rollup with an extra ``known_on`` key: the later of the event and publication dates."""
    known_on = F.greatest(utc_day("published_at"), F.col("event_date"))
    return Panel.stored(
        build_partial_rollup(raw_events, watched, lookback, known_on=known_on)
    )


def to_hindsight_panel(bitemporal_panel: Panel) -> Panel:
    """Collapse a bitemporal panel into the standard panel of all events, without rescanning them."""
    return Panel.stored(
        clamp_mentions_to_bigint(merge_rollups(bitemporal_panel.active_days))
    )


def live_features(bitemporal_panel: Panel) -> DataFrame:
    """Build the 13 features for every pair and day, using only the data available on that day.

    ``unseen_7d`` counts the events in the trailing week that were not yet published, and ``is_known`` indicates
    whether any event for the pair had been published. All steps share a single shuffle by pair.
    """
    calendar = bitemporal_panel.calendar
    deltas = _compute_daily_deltas(
        clamp_mentions_to_bigint(bitemporal_panel.by_pair())
    ).filter(f"event_date <= DATE '{calendar.last}'")
    dense_deltas = fill_idle_days(deltas, deltas.drop(*KEY).columns, calendar)
    elapsed_days = f"datediff(event_date, DATE '{calendar.first}') + 1"
    ages_desc = range(WEEK_DAYS - 1, -1, -1)
    weekly_sums = {
        name: " + ".join(f"{name}_{age}" for age in ages_desc)
        for name in _MEAN_MEASURES
    }
    # Center on the current day's tone so that a constant week has a standard deviation of exactly zero.
    tone_diffs = [f"if({age} < n_days, tone_{age} - tone_0, 0)" for age in ages_desc]
    sum_of_squares = f"{' + '.join(f'pow({diff}, 2)' for diff in tone_diffs)} - pow({' + '.join(tone_diffs)}, 2) / n_days"
    return dense_deltas.withColumn(
        "n_days", F.expr(f"least({elapsed_days}, {WEEK_DAYS})")
    ).selectExpr(
        *KEY,
        "n_events",
        "n_conflict",
        "impact_0 AS avg_impact",
        "tone_0 AS avg_tone",
        "n_mentions",
        *(
            f"sum({name}) {expanding_window()} AS {name}"
            for name in ("events_3d", "events_7d", "events_14d", "unseen_7d")
        ),
        *(
            f"({weekly_sums[name]}) / n_days AS {name}_mean_7d"
            for name in _MEAN_MEASURES
        ),
        "if(n_days = 1, 0, impact_0 - impact_1) AS impact_delta",
        f"if(n_days = 1, 0, sqrt(greatest({sum_of_squares}, 0) / (n_days - 1))) AS tone_std_7d",
        f"sum(conflicts_30d) {expanding_window()} / least({elapsed_days}, {BASELINE_DAYS}) * {WEEK_DAYS} AS baseline",
        f"sum(n_deliveries) {expanding_window()} > 0 AS is_known",
    )


def compare_with_hindsight(
    live_scores: DataFrame, final_scores: DataFrame
) -> DataFrame:
    """Rank live risks per day, and classify each row as alerting in the live scores, final scores, both or neither."""
    # Hint a sort-merge join: both sides scale with pairs times days, far beyond the materialized rows that
    # Spark bases its size estimate on.
    joined = live_scores.selectExpr(*KEY, "risk AS live_risk").join(
        final_scores.selectExpr(*KEY, "risk AS final_risk", "label").hint("merge"),
        list(KEY),
    )
    is_live_alert, is_final_alert = (
        f"{prefix}_risk > {ALERT_THRESHOLD}" for prefix in ("live", "final")
    )
    return rank_within_group(
        materialize(joined), "event_date", [F.desc("live_risk"), "pair_id"], "live_rank"
    ).selectExpr(
        "event_date AS as_of",
        "pair_id",
        "live_risk",
        "live_rank",
        "final_risk",
        "label",
        f"""CASE WHEN {is_live_alert} AND {is_final_alert} THEN 'both' WHEN {is_live_alert} THEN 'live_only'
                 WHEN {is_final_alert} THEN 'final_only' ELSE 'neither' END AS alert_state""",
    )


def _compute_daily_deltas(bitemporal_rollup: DataFrame) -> DataFrame:
    """Compute, per pair and day, each rolling sum's delta and the point-in-time means of the last seven days by age.

    Each input row is exploded into a row for the day it enters the window frames, each day it leaves one, and
    each day of its first week on which it is the latest version for its event date.
    """
    version_window = "OVER (PARTITION BY pair_id, event_date ORDER BY known_on)"
    weighted_mean_template = f"if(count(*) {version_window} = 1, avg_{{0}}, sum(avg_{{0}} * n_events) {version_window} / sum(n_events) {version_window})"
    versions = bitemporal_rollup.selectExpr(
        "*",
        "datediff(known_on, event_date) AS delay",
        f"least(datediff(lead(known_on) {version_window}, event_date), {WEEK_DAYS}) AS until",
        *(
            f"{weighted_mean_template.format(name)} AS known_{name}"
            for name in _MEAN_MEASURES
        ),
    )
    frame_bounds = ", ".join(map(str, (0, *FRAME_WIDTHS)))
    relevant_ages = (
        f"array_union(sequence(delay, greatest(delay, until)), array({frame_bounds}))"
    )
    exploded = versions.selectExpr("*", f"explode({relevant_ages}) AS age")
    delta_exprs = {
        **{
            name: f"if(age = 0 AND delay = 0, {name}, 0)"
            for name in ("n_events", "n_conflict", "n_mentions")
        },
        **{
            name: f"if(delay < {days}, {measure} * (int(age = delay) - int(age = {days})), 0)"
            for name, (measure, days) in _ROLLING_SUMS.items()
        },
        **{
            f"{name}_{age}": f"if(age = {age} AND age >= delay AND age < until, known_{name}, 0)"
            for name in _MEAN_MEASURES
            for age in range(WEEK_DAYS)
        },
        "unseen_7d": f"n_events * (int(age = 0) - int(age = least(delay, {WEEK_DAYS})))",
        "n_deliveries": "int(age = delay)",
    }
    shifted = exploded.withColumn("event_date", F.expr("event_date + age"))
    return shifted.groupBy(*KEY).agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in delta_exprs.items())
    )

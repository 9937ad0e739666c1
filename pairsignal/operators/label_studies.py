"""Label analysis: positive rates, episode durations and sensitivity to the label parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import KEY
from pairsignal.functions.frames import ORDERED_WINDOW
from pairsignal.operators import labels
from pairsignal.operators.features import (
    build_earlier_labelled_features,
    build_labelled_features,
    build_unlabelled_features,
)
from pairsignal.operators.grids import build_parameter_grid
from pairsignal.operators.panel import Calendar, Panel
from pairsignal.operators.quantiles import (
    compute_exact_quantiles,
    compute_running_quantiles,
)


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, distinct pair count and percentage of rows for each label."""
    per_pair = df.filter("label IS NOT NULL").groupBy("pair_id", "label").count()
    class_counts = per_pair.groupBy("label").agg(
        F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_pairs")
    )
    return class_counts.withColumn(
        "share_pct", F.expr("n_rows / sum(n_rows) OVER () * 100")
    )


def aggregate_episodes(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the date range and given aggregates for each episode: a pair's consecutive days with label 1."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_key = F.expr(f"event_date - row_number() {ORDERED_WINDOW}")
    episodes = (
        df.filter("label = 1").withColumn("run", episode_key).groupBy("pair_id", "run")
    )
    date_bounds = F.expr("min(event_date) AS start_date"), F.expr(
        "max(event_date) AS end_date"
    )
    return episodes.agg(*date_bounds, *aggregates).drop("run")


def find_escalation_episodes(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each episode with its duration, days flagged per rule, peak, and whether it is still open."""
    return aggregate_episodes(
        df,
        F.expr("int(count(*)) AS n_days"),
        F.expr("int(sum(is_breakout)) AS breakout_days"),
        F.expr("int(sum(is_hostile)) AS hostile_days"),
        F.expr("max(future_volume) AS peak_volume"),
        F.expr("min_by(event_date, struct(-future_volume, event_date)) AS peak_date"),
        F.expr(f"max(event_date) = DATE '{calendar.labelled.last}' AS is_open"),
    )


def backtest_labels(panel: Panel) -> DataFrame:
    """Compute the share of labelled days flagged, for each pair and label rule."""
    current_counts = (
        labels.with_anomaly_label(
            build_labelled_features(panel), panel.calendar, "anomaly_label"
        )
        .groupBy("pair_id")
        .agg(
            F.expr("count(label) AS n_days"),
            F.expr("count_if(anomaly_label = 1) AS n_anomaly"),
            F.expr("count_if(label = 1 AND is_breakout = 1) AS n_breakout"),
            F.expr("count_if(label = 1 AND is_hostile = 1) AS n_hostile"),
            F.expr("count_if(label = 1) AS n_current"),
            F.expr("avg(baseline) AS mean_baseline"),
        )
    )
    legacy_counts = (
        build_earlier_labelled_features(panel)
        .groupBy("pair_id")
        .agg(
            F.expr("count(label) AS n_own_days"),
            F.expr("count_if(label = 1) AS n_earlier"),
        )
    )
    rule_counts = current_counts.join(legacy_counts, "pair_id").selectExpr(
        "*",
        """stack(5, 'anomaly', n_days, n_anomaly, 'earlier', n_own_days, n_earlier,
                    'breakout', n_days, n_breakout, 'hostility', n_days, n_hostile,
                    'current', n_days, n_current) AS (label_rule, labelled_days, flagged_days)""",
    )
    share = "try_divide(flagged_days, labelled_days) AS flagged_share"
    return rule_counts.selectExpr(
        "pair_id", "label_rule", "labelled_days", "flagged_days", share, "mean_baseline"
    )


def label_sensitivity(
    panel: Panel,
    growth_pcts: Sequence[int] = (20, 30, 40, 50, 60),
    tone_floors: Sequence[int] = (-3, -4, -5),
    volume_percentiles: Sequence[int] = (50, 75, 90),
) -> DataFrame:
    """Count flags, positives and changed labels for every combination of the three parameters.

    Rows are pre-aggregated by their flags under all variants of the two rules, so only those few distinct
    flag patterns are replicated per combination.
    """
    fractions = [
        *labels.THRESHOLD_FRACTIONS.values(),
        *(percentile / 100 for percentile in volume_percentiles),
    ]
    _, (alpha, v_critical, *volume_floors) = compute_exact_quantiles(
        labels.compute_baselines(panel), "baseline", fractions
    )
    breakout_flags = {
        (growth,): labels.is_breakout(alpha, growth / 100) for growth in growth_pcts
    }
    hostile_flags = {
        (tone, percentile): labels.is_hostile(volume, tone)
        for tone in tone_floors
        for percentile, volume in zip(volume_percentiles, volume_floors)
    }
    flag_patterns = (
        build_unlabelled_features(panel)
        .filter(labels.is_labelled(panel.calendar))
        .groupBy(
            labels.is_escalation(alpha, v_critical).alias("usual"),
            *[
                flag.alias(f"breakout_{i}")
                for i, flag in enumerate(breakout_flags.values())
            ],
            *[
                flag.alias(f"hostile_{i}")
                for i, flag in enumerate(hostile_flags.values())
            ],
        )
        .count()
    )
    params = {
        "growth_pct": growth_pcts,
        "tone_floor": tone_floors,
        "volume_percentile": volume_percentiles,
    }
    counts = (
        flag_patterns.selectExpr(
            "*",
            f"{_stack_flags(list(breakout_flags), 'breakout')} AS (growth_pct, breakout)",
        )
        .selectExpr(
            "*",
            f"{_stack_flags(list(hostile_flags), 'hostile')} AS (tone_floor, volume_percentile, hostile)",
        )
        .groupBy(*params)
        .agg(
            F.expr("sum(count) AS n_labelled"),
            F.expr("sum(count) FILTER (WHERE breakout) AS n_breakout"),
            F.expr("sum(count) FILTER (WHERE hostile) AS n_hostile"),
            F.expr("sum(count) FILTER (WHERE breakout OR hostile) AS n_positive"),
            F.expr(
                "sum(count) FILTER (WHERE (breakout OR hostile) <> usual) AS n_changed"
            ),
        )
    )
    return (
        build_parameter_grid(counts.sparkSession, **params)
        .join(counts, list(params), "left")
        .fillna(0)
    )


def summarize_thresholds(panel: Panel) -> DataFrame:
    """Return one row with the two label thresholds, and the size and date range of their source panel."""
    thresholds = labels.learn_thresholds(panel)
    return panel.active_days.agg(
        *[column.alias(name) for name, column in thresholds.as_columns().items()],
        F.expr(f"bigint({thresholds.n_rows}) AS n_rows"),
        F.expr("count(DISTINCT pair_id) AS n_pairs"),
        F.expr("min(event_date) AS first_date"),
        F.expr("max(event_date) AS last_date"),
    )


def threshold_history(panel: Panel) -> DataFrame:
    """Compute the two label thresholds as of each day. Threshold drift changes historical labels."""
    first_date = f"DATE '{panel.calendar.first}'"
    day_no = F.expr(f"datediff(event_date, {first_date})")
    fractions = labels.THRESHOLD_FRACTIONS
    history = compute_running_quantiles(
        labels.compute_baselines(panel),
        "baseline",
        day_no,
        panel.calendar.n_days,
        fractions,
    )
    return history.selectExpr(f"{first_date} + step AS as_of", "n_rows", *fractions)


def compare_frozen_labels(panel: Panel, frozen: labels.Thresholds) -> DataFrame:
    """Compare each row's label under frozen thresholds and under thresholds learned from the whole panel."""
    frozen_label = labels.as_label(
        labels.is_escalation(frozen.alpha, frozen.v_critical), panel.calendar
    )
    return (
        build_labelled_features(panel)
        .withColumns({**frozen.as_columns(), "frozen_label": frozen_label})
        .filter("alpha IS NOT NULL")
        .selectExpr(
            *KEY,
            "alpha",
            "v_critical",
            "frozen_label",
            "label",
            "NOT frozen_label <=> label AS changed",
        )
    )


def _stack_flags(param_sets: Sequence[tuple[int, ...]], prefix: str) -> str:
    """Build a ``stack`` expression with one row per parameter set: its values, then its numbered flag column."""
    rows = (
        ", ".join([*map(str, params), f"{prefix}_{i}"])
        for i, params in enumerate(param_sets)
    )
    return f"stack({len(param_sets)}, {', '.join(rows)})"

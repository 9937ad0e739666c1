"""Escalation labels for the week following each day.

* The *current* label is positive for a dampened breakout or sustained hostility, with thresholds learned
  from all pairs.
* The *earlier* (legacy) label is positive for a breakout with a fixed dampener or a sentiment crash.
* The *anomaly* label is positive when the week's volume is far above the pair's rolling mean. It was
  replaced because it misses sustained conflicts, and is kept for comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.frames import trailing_window
from pairsignal.operators.panel import Calendar, Panel
from pairsignal.operators.quantiles import (
    compute_exact_quantiles,
    compute_running_quantiles,
)
from pairsignal.operators.windows import BASELINE_DAYS, WEEK_DAYS, with_measures
from pairsignal.settings import TOLERANCE

# Current label: the growth rate for a breakout, the tone at or below which a high-volume week is hostile,
# and the baseline quantiles used as the noise dampener and volume floor.
BREAKOUT_GROWTH_RATE = 0.40
TONE_FLOOR = -4.0
THRESHOLD_FRACTIONS = {"alpha": 0.5, "v_critical": 0.75}

# Earlier label: the fixed dampener, and the tone drop, tone and volume thresholds for a sentiment crash.
FIXED_DAMPENER = 35.0
CRASH_FALL = 1.5
CRASH_TONE = -5.0
CRASH_VOLUME = 25

# Anomaly label: the number of standard deviations above the rolling mean beyond which a week is anomalous.
ANOMALY_DEVIATIONS = 2


@dataclass(frozen=True)
class Thresholds:
    """The noise dampener and volume floor, in conflict events per week, learned from ``n_rows`` baselines."""

    alpha: float | None
    v_critical: float | None
    n_rows: int

    def as_columns(self) -> dict[str, Column]:
        """Return both thresholds as literal columns, keyed by name."""
        return {
            "alpha": F.lit(self.alpha).cast("double"),
            "v_critical": F.lit(self.v_critical).cast("double"),
        }


def compute_baselines(panel: Panel) -> DataFrame:
    """Compute the weekly ``baseline`` for every pair and day, including idle and unlabelled days."""
    return with_measures(panel.dense(), ["baseline"])


def learn_thresholds(panel: Panel, cutoff_date: date | None = None) -> Thresholds:
    """Learn exact thresholds from all days, or from those up to and including ``cutoff_date``."""
    baselines = compute_baselines(panel)
    if cutoff_date is not None:
        baselines = baselines.filter(f"event_date <= DATE '{cutoff_date}'")
    return compute_exact_thresholds(baselines)


def compute_exact_thresholds(baselines: DataFrame) -> Thresholds:
    """Compute exact thresholds from a DataFrame that already has a ``baseline`` column."""
    n_rows, (alpha, v_critical) = compute_exact_quantiles(
        baselines, "baseline", list(THRESHOLD_FRACTIONS.values())
    )
    return Thresholds(alpha, v_critical, n_rows)


def learn_thresholds_as_of(
    panel: Panel, cutoff_dates: Sequence[date]
) -> list[Thresholds]:
    """Compute the ``learn_thresholds`` result for a few ascending dates within the calendar, in one pass."""
    if not cutoff_dates:
        return []
    cutoff_index = F.expr(
        " + ".join(f"int(event_date > DATE '{cutoff}')" for cutoff in cutoff_dates)
    )
    quantiles = compute_running_quantiles(
        compute_baselines(panel),
        "baseline",
        cutoff_index,
        len(cutoff_dates),
        THRESHOLD_FRACTIONS,
    )
    return [
        Thresholds(row.alpha, row.v_critical, row.n_rows)
        for row in sorted(quantiles.collect())
    ]


def is_breakout(
    alpha: Column | float | None,
    growth_rate: float = BREAKOUT_GROWTH_RATE,
    baseline: str = "baseline",
) -> Column:
    """Check whether next week's conflict volume exceeds the baseline by more than ``growth_rate``.

    ``alpha`` dampens spikes for low-volume pairs.
    """
    future_volume = F.col("future_volume")
    weekly_baseline = F.expr(baseline)
    return F.coalesce(
        F.try_divide(future_volume - weekly_baseline, weekly_baseline + alpha)
        > growth_rate + TOLERANCE,
        future_volume > 0,
    )


def is_hostile(
    v_critical: Column | float | None, tone_floor: float = TONE_FLOOR
) -> Column:
    """Check whether next week meets the absolute volume and tone thresholds, regardless of the pair's history."""
    is_high_volume = F.col("future_volume") >= F.lit(v_critical) - TOLERANCE
    return is_high_volume & (F.col("future_tone") <= tone_floor + TOLERANCE)


def is_escalation(
    alpha: Column | float | None, v_critical: Column | float | None
) -> Column:
    """Check whether the current label's breakout or hostility rule is met."""
    return is_breakout(alpha) | is_hostile(v_critical)


def is_labelled(calendar: Calendar) -> Column:
    """Check whether ``event_date`` is old enough for the outcome to be known."""
    return F.expr(f"event_date <= DATE '{calendar.labelled.last}'")


def as_label(outcome: Column, calendar: Calendar) -> Column:
    """Cast an outcome to a 0/1 label, or null for days too recent to be labelled."""
    return F.when(is_labelled(calendar), outcome.cast("int"))


def with_escalation_label(
    df: DataFrame, thresholds: Thresholds, calendar: Calendar
) -> DataFrame:
    """Add ``is_breakout``, ``is_hostile`` and ``label``. Requires the baseline and look-ahead measures."""
    flags = {
        "is_breakout": is_breakout(thresholds.alpha),
        "is_hostile": is_hostile(thresholds.v_critical),
    }
    return _with_flags_and_label(df, flags, calendar)


def with_earlier_label(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``is_breakout``, ``is_crash`` and ``label``. Requires the 30-day and look-ahead measures."""
    flags = {
        "is_breakout": is_breakout(
            FIXED_DAMPENER, baseline=f"conflict_mean_30d * {WEEK_DAYS}"
        ),
        "is_crash": (F.expr("future_tone - tone_mean_30d") < -CRASH_FALL - TOLERANCE)
        & (F.col("future_tone") < CRASH_TONE - TOLERANCE)
        & (F.col("future_volume") >= CRASH_VOLUME),
    }
    return _with_flags_and_label(df, flags, calendar)


def with_anomaly_label(
    df: DataFrame, calendar: Calendar, label_col: str = "label"
) -> DataFrame:
    """Add the weekly volume, its rolling mean and standard deviation, and the label. Requires ``future_volume``."""
    baseline_window = trailing_window(BASELINE_DAYS)
    rolling_stats = with_measures(df, ["weekly_volume"]).selectExpr(
        "*",
        f"avg(weekly_volume) {baseline_window} AS weekly_mean",
        f"coalesce(stddev_samp(weekly_volume) {baseline_window}, 0) AS weekly_std",
    )
    is_anomaly = F.expr(
        f"future_volume - (weekly_mean + {ANOMALY_DEVIATIONS} * weekly_std) > {TOLERANCE}"
    )
    return rolling_stats.withColumn(label_col, as_label(is_anomaly, calendar))


def _with_flags_and_label(
    df: DataFrame, flags: dict[str, Column], calendar: Calendar
) -> DataFrame:
    flagged = df.withColumns({name: flag.cast("int") for name, flag in flags.items()})
    return flagged.withColumn("label", as_label(F.greatest(*flags), calendar))

"""Approximate aggregations using fixed-size sketches, for when an exact result isn't worth the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.pairs import has_distinct_actors, pair_id
from pairsignal.operators.labels import THRESHOLD_FRACTIONS, TONE_FLOOR
from pairsignal.operators.panel import Calendar
from pairsignal.operators.windows import WEEK_DAYS
from pairsignal.sources.scratch import materialize_measured

# A quantile sketch's relative rank error is at most 1 / accuracy.
THRESHOLD_ACCURACY = 10_000
TONE_ACCURACY = 500
TONE_FRACTIONS = {"tone_p05": 0.05, "tone_p50": 0.5, "tone_p95": 0.95}

# A theta sketch is exact up to 2**THETA_BITS distinct values; above that, its standard error is 0.8%.
THETA_BITS = 14

# Pairs with at least this share of all events are reported. With this many counters, the estimation
# error is below 0.03% of all events.
HEAVY_HITTER_SHARE = 0.0015
HEAVY_HITTER_COUNTERS = 10_000


def approx_thresholds(baselines: DataFrame) -> DataFrame:
    """Estimate both label thresholds in a single pass, returning one row per threshold."""
    fractions = ", ".join(f"{fraction}D" for fraction in THRESHOLD_FRACTIONS.values())
    summary = baselines.selectExpr(
        "count(*) AS n_rows",
        f"percentile_approx(baseline, array({fractions}), {THRESHOLD_ACCURACY}) AS found",
    )
    threshold_structs = ", ".join(
        f"struct('{name}' AS threshold_name, {fraction}D AS fraction, n_rows, found[{index}] AS estimate)"
        for index, (name, fraction) in enumerate(THRESHOLD_FRACTIONS.items())
    )
    return summary.selectExpr(f"inline(array({threshold_structs}))")


def approx_tone_quantiles(events: DataFrame) -> DataFrame:
    """Estimate each pair's tone quantiles, and compute the exact share of its events at or below ``TONE_FLOOR``."""
    pair_stats = events.groupBy("pair_id").agg(
        F.expr("count(*) AS n_events"),
        F.expr(f"avg(int(tone <= {TONE_FLOOR}D)) AS hostile_share"),
        F.percentile_approx("tone", list(TONE_FRACTIONS.values()), TONE_ACCURACY).alias(
            "found"
        ),
    )
    return pair_stats.selectExpr(
        "* EXCEPT (found)",
        *[f"found[{index}] AS {name}" for index, name in enumerate(TONE_FRACTIONS)],
    )


def approx_active_pairs(events: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Estimate each day's distinct counts of pairs, pairs in conflict and actors over the trailing ``window_days``.

    Events are aggregated into daily sketches, and only those are replicated per window. A theta sketch retains
    the smallest hashes, so the estimates are unaffected by row order or duplicates.
    """
    sketch_inputs = {
        "pairs": "pair_id",
        "conflicts": "if(is_conflict = 1, pair_id, NULL)",
        # Hash the actor codes because the sketch ignores empty strings.
        "sources": "xxhash64(actor1)",
        "targets": "xxhash64(actor2)",
    }
    sketches = [
        F.expr(f"theta_sketch_agg({sql}, {THETA_BITS}) AS {name}")
        for name, sql in sketch_inputs.items()
    ]
    daily_sketches = events.groupBy("event_date").agg(
        F.expr("count(*) AS n"), *sketches
    )
    materialized, bounds = materialize_measured(daily_sketches, **Calendar.bounds())
    pairs, conflicts, sources, targets = (
        f"theta_union_agg({name}, {THETA_BITS})" for name in sketch_inputs
    )
    rolling_counts = (
        materialized.withColumn(
            "event_date",
            F.expr(f"explode(sequence(event_date, event_date + {window_days - 1}))"),
        )
        .groupBy("event_date")
        .agg(
            F.expr("sum(n) AS n_events"),
            F.expr(f"theta_sketch_estimate({pairs}) AS active_pairs"),
            F.expr(f"theta_sketch_estimate({conflicts}) AS conflict_pairs"),
            F.expr(
                f"theta_sketch_estimate(theta_union({sources}, {targets}, {THETA_BITS})) AS active_actors"
            ),
        )
    )
    return (
        Calendar.from_bounds(bounds)
        .days(events.sparkSession)
        .join(rolling_counts, "event_date", "left")
        .fillna(0)
    )


def approx_heavy_pairs(raw_events: DataFrame) -> DataFrame:
    """Find the heavy-hitter pairs in the unfiltered feed, in a single pass that shuffles one sketch per task."""
    # Counts may be slightly overestimated, so allow twice as many pairs as can actually reach the minimum share.
    top_k = int(2 / HEAVY_HITTER_SHARE)
    pairs = raw_events.filter(has_distinct_actors()).select(pair_id().alias("pair_id"))
    summary = pairs.selectExpr(
        "count(*) AS n_total",
        f"approx_top_k(pair_id, {top_k}, {HEAVY_HITTER_COUNTERS}) AS top",
    )
    estimates = summary.selectExpr("inline(top) AS (pair_id, n_events)", "n_total")
    return estimates.filter(f"n_events >= {HEAVY_HITTER_SHARE}D * n_total")

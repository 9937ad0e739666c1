"""Audits of issues that cleaning masks: values coerced to zero, late-arriving events and unwatched conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.clock import utc_day
from pairsignal.functions.pairs import has_distinct_actors
from pairsignal.functions.parsing import parse_day
from pairsignal.operators.cleaning import (
    MEASURE_PARSERS,
    flag_watched,
    is_in_period,
    parse_events,
)
from pairsignal.operators.ordering import get_top_n
from pairsignal.operators.panel import build_partial_rollup
from pairsignal.settings import Lookback

N_HOTSPOTS = 20


def audit_coercion(raw_events: DataFrame) -> DataFrame:
    """Report the values coerced to 0 in selected raw events and their effect on the mean, per day and measure."""
    parsed = raw_events.withColumns(
        {f"{name}_value": parse(name) for name, parse in MEASURE_PARSERS.items()}
    )
    audit_structs = ", ".join(f"""struct('{name}' AS measure,
                   count(*) AS n_rows,
                   count_if(coalesce({name}, '') = '') AS n_missing,
                   count_if({name} <> '') - count({name}_value) AS n_unreadable,
                   avg(coalesce({name}_value, 0)) AS mean_as_used,
                   avg({name}_value) AS mean_readable)""" for name in MEASURE_PARSERS)
    daily_audits = parsed.groupBy("event_date").agg(
        F.expr(f"array({audit_structs}) AS audits")
    )
    return daily_audits.select(
        parse_day("event_date").alias("event_date"), F.inline("audits")
    )


def compute_reporting_lags(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute the publication lag distribution of cleaned events, which shows how incomplete recent days are."""
    lag = F.datediff(utc_day("published_at"), "event_date")
    pair_days = build_partial_rollup(raw_events, watched, lookback, lag_days=lag)
    lags = pair_days.groupBy("lag_days").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_conflict) AS n_conflict"),
        F.expr("count(*) AS n_pair_days"),
    )
    # These unpartitioned windows process only one row per lag value.
    cumulative_share = F.expr(
        "sum(n_events) OVER (ORDER BY lag_days) / sum(n_events) OVER ()"
    )
    return lags.withColumn("cumulative_share", cumulative_share)


def find_unwatched_hotspots(
    raw_events: DataFrame,
    watched: DataFrame,
    lookback: Lookback,
    top_n: int = N_HOTSPOTS,
) -> DataFrame:
    """Return the top pairs by conflict event count, among those with at least one unwatched actor."""
    flagged = flag_watched(
        raw_events.filter(has_distinct_actors() & is_in_period(lookback)), watched
    )
    pairs = (
        parse_events(flagged.filter("n_unwatched > 0"))
        .groupBy("pair_id")
        .agg(
            F.expr("max(n_unwatched) AS n_unwatched"),
            F.expr("count(*) AS n_events"),
            F.expr("sum(is_conflict) AS n_conflict"),
            F.expr("avg(tone) AS avg_tone"),
        )
    )
    ranked = get_top_n(
        pairs, [F.desc("n_conflict"), F.asc("pair_id")], top_n, "conflict_rank"
    )
    return ranked.select("conflict_rank", *pairs.columns)

"""Clean raw string events into typed events between watched actors. Supports batch and streaming DataFrames."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.functions.pairs import ordered_actors, pair_id
from pairsignal.functions.parsing import parse_day, parse_double, parse_int, parse_long
from pairsignal.operators.joins import fits_broadcast, skew_safe_join
from pairsignal.settings import Lookback, format_feed_date

MEASURE_PARSERS = {
    "event_class": parse_int,
    "impact": parse_double,
    "mentions": parse_long,
    "tone": parse_double,
}

# Classes 1 and 2 are verbal and material cooperation; 3 and 4 are verbal and material conflict.
FIRST_CONFLICT_CLASS = 3

REJECTION_REASONS = (
    "missing_actor",
    "unwatched_actor",
    "bad_date",
    "before_cutoff",
    "too_far_ahead",
    "same_actor",
)


def is_in_period(lookback: Lookback) -> Column:
    """Check that the ``event_date`` string is a valid date within the lookback period."""
    # Valid dates sort lexicographically, and the string comparison is pushed down to the Parquet reader.
    is_in_range = F.expr(
        f"event_date BETWEEN '{lookback.cutoff_text}' AND '{lookback.end_text}'"
    )
    # Nearly all remaining rows are dated on or before the run date, and an IN lookup is faster than parsing.
    known_dates = ", ".join(
        f"'{format_feed_date(lookback.cutoff + timedelta(days))}'"
        for days in range(lookback.days + 1)
    )
    return is_in_range & (
        F.expr(f"event_date IN ({known_dates})") | parse_day("event_date").isNotNull()
    )


def keep_watched(events: DataFrame, watched: DataFrame) -> DataFrame:
    """Keep the events whose actors are both in ``watched``. Actor codes must match exactly."""
    filtered = events
    for actor_col in ("actor1", "actor2"):
        filtered = skew_safe_join(
            filtered,
            watched.selectExpr(f"actor AS {actor_col}"),
            actor_col,
            "left_semi",
        )
    return filtered


def flag_watched(events: DataFrame, watched: DataFrame) -> DataFrame:
    """Add ``n_unwatched``: how many of an event's two actors are missing from ``watched``."""
    actor_codes = watched.select("actor").distinct()
    flagged = events
    for key in ("actor1", "actor2"):
        flagged = skew_safe_join(
            flagged,
            actor_codes.selectExpr(f"actor AS {key}", f"1 AS {key}_listed"),
            key,
            "left",
        )
    n_unwatched = F.expr("2 - coalesce(actor1_listed, 0) - coalesce(actor2_listed, 0)")
    return flagged.withColumn("n_unwatched", n_unwatched).drop(
        "actor1_listed", "actor2_listed"
    )


def select_events(
    events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the raw events to ingest: those with both actors watched and a date in the lookback period."""
    return keep_watched(events.filter(is_in_period(lookback)), watched)


def mark_selected(
    events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Keep all rows and add ``is_selected``, which is true for the rows that ``select_events`` returns."""
    return (
        flag_watched(events, watched)
        .withColumn("is_selected", _is_selected(lookback))
        .drop("n_unwatched")
    )


def select_cross_border(
    events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the raw events that pass cleaning: ``select_events`` without domestic (same-actor) events."""
    return select_events(events.filter("actor1 <> actor2"), watched, lookback)


def parse_events(events: DataFrame) -> DataFrame:
    """Parse the date and measures, and add ``pair_id`` and ``is_conflict``. Unparseable measures default to 0."""
    measures = {
        name: F.coalesce(parse(name), F.lit(0))
        for name, parse in MEASURE_PARSERS.items()
    }
    typed = events.withColumns(
        {"event_date": parse_day("event_date"), "pair_id": pair_id(), **measures}
    )
    return typed.withColumn(
        "is_conflict", F.expr(f"int(event_class >= {FIRST_CONFLICT_CLASS})")
    )


def clean_events(
    events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return typed cross-border events between watched actors, preserving duplicates and extra columns."""
    return parse_events(select_cross_border(events, watched, lookback))


def aggregate_clean_events(
    events: DataFrame,
    watched: DataFrame,
    lookback: Lookback,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the cleaned events. The grouping keys must include ``actor1`` and ``actor2`` (smaller actor first).

    If ``watched`` is small enough to broadcast, events are filtered as they are read. Otherwise the filter
    requires shuffles, so it is applied after aggregation and individual events are never shuffled.
    """
    if fits_broadcast(watched):
        return aggregate(
            clean_events(events, watched, lookback).withColumns(ordered_actors())
        )
    typed = parse_events(
        events.filter("actor1 <> actor2").filter(is_in_period(lookback))
    )
    return keep_watched(aggregate(typed.withColumns(ordered_actors())), watched)


def get_rejected_events(
    events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the rows that cleaning rejects, with all original columns and the first matching ``reason``."""
    checks = (
        F.expr("coalesce(actor1, '') = '' OR coalesce(actor2, '') = ''"),
        F.expr("n_unwatched > 0"),
        parse_day("event_date").isNull(),
        F.col("event_date") < lookback.cutoff_text,
        F.col("event_date") > lookback.end_text,
        F.expr("actor1 = actor2"),
    )
    reason = F.coalesce(
        *[
            F.when(check, name)
            for name, check in zip(REJECTION_REASONS, checks, strict=True)
        ]
    )
    rejected = flag_watched(events, watched).filter(
        ~_is_selected(lookback).eqNullSafe(True) | F.expr("actor1 = actor2")
    )
    return rejected.select(*events.columns, reason.alias("reason"))


def _is_selected(lookback: Lookback) -> Column:
    return F.expr("n_unwatched = 0") & is_in_period(lookback)

"""Aggregate events into one daily time series per pair.

The rollup is the only step that scans every event. It aggregates map-side before the shuffle, so each task
emits only one row per day even for a hot key. All downstream steps work at the pair-day grain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.designs import DAILY_MEASURES, KEY
from pairsignal.functions.frames import ORDERED_WINDOW
from pairsignal.operators.cleaning import aggregate_clean_events, clean_events
from pairsignal.operators.joins import fits_broadcast
from pairsignal.operators.partitioning import compute_task_count
from pairsignal.settings import UNLABELLED_DAYS, Lookback, format_feed_date
from pairsignal.sources.scratch import materialize, materialize_measured

# Minimum number of pair-day rows that justifies the overhead of a separate task.
MIN_DAYS_PER_TASK = 15_000
# A task buffers its rows in several sorts and aggregations at once, using up to 1 KB per pair-day.
MAX_DAYS_PER_TASK = 250_000

# Partial rollups store mentions as a wide decimal so that merging them cannot overflow.
ROLLUP_SCHEMA = """event_date date, pair_id string, n_events bigint, n_conflict bigint, avg_impact double,
    avg_tone double, n_mentions decimal(38, 0)"""


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``. It is empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @staticmethod
    def bounds() -> dict[str, Column]:
        """Return named aggregates for the minimum and maximum ``event_date``."""
        return {"first": F.min("event_date"), "last": F.max("event_date")}

    @classmethod
    def from_bounds(cls, metrics: Mapping[str, Any]) -> "Calendar":
        """Build a calendar from the results of the ``bounds`` aggregates."""
        return (
            cls(metrics["first"], metrics["last"])
            if metrics["first"]
            else EMPTY_CALENDAR
        )

    @property
    def n_days(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def labelled(self) -> "Calendar":
        """The range of days old enough to have a label."""
        return Calendar(self.first, self.last - timedelta(UNLABELLED_DAYS))

    def spanning(self, other: "Calendar") -> "Calendar":
        """Return the shortest calendar that covers both date ranges."""
        if not self.n_days or not other.n_days:
            return self if self.n_days else other
        return Calendar(min(self.first, other.first), max(self.last, other.last))

    def days(self, spark: SparkSession, name: str = "event_date") -> DataFrame:
        """Return a date spine with one row per day."""
        return spark.range(self.n_days, numPartitions=1).selectExpr(
            f"DATE '{self.first}' + int(id) AS {name}"
        )


EMPTY_CALENDAR = Calendar(date(1970, 1, 2), date(1970, 1, 1))


@dataclass(frozen=True)
class Panel:
    """Sparse daily measures per pair (days with events only), and the calendar shared by all pairs.

    ``approx_pairs`` is only used to choose the partition count. Without it, Spark sizes the partitions from the
    materialized rows.
    """

    active_days: DataFrame
    calendar: Calendar
    approx_pairs: int | None = None

    @classmethod
    def stored(cls, active_days: DataFrame) -> "Panel":
        """Materialize the rows, collecting their date range and approximate pair count in the same pass."""
        materialized, metrics = materialize_measured(
            active_days, **Calendar.bounds(), pairs=F.approx_count_distinct("pair_id")
        )
        return cls(materialized, Calendar.from_bounds(metrics), metrics["pairs"])

    def by_pair(self) -> DataFrame:
        """Repartition the active days by pair, sized for the dense panel, as gap filling greatly expands sparse pairs."""
        if self.approx_pairs is None:
            return self.active_days.repartition("pair_id")
        spark = self.active_days.sparkSession
        n_rows = self.approx_pairs * self.calendar.n_days
        n_tasks = compute_task_count(
            spark, n_rows, MIN_DAYS_PER_TASK, max_rows_per_task=MAX_DAYS_PER_TASK
        )
        # With one partition Spark would drop the hash partitioning, and small inputs would get a different plan.
        return self.active_days.repartition(max(n_tasks, 2), "pair_id")

    def dense(self) -> DataFrame:
        """Return one row per pair and calendar day. All measures, including means, are zero on idle days."""
        return fill_idle_days(self.by_pair(), DAILY_MEASURES, self.calendar)

    def own_spans(self) -> DataFrame:
        """Fill gaps like ``dense``, but only between each pair's first and last active day."""
        return fill_idle_days(self.by_pair(), DAILY_MEASURES)

    def since(self, day: date, older_pairs: DataFrame | None = None) -> "Panel":
        """Replace the history before ``day`` with one zero-filled row per pair, so that inactive pairs are retained.

        Window frames that don't extend before ``day`` give the same values as on the full panel, at lower cost.
        Pass ``older_pairs`` to avoid scanning the earlier days for those pairs.
        """
        if (
            day <= self.calendar.first
            or older_pairs is None
            and day == self.calendar.first + timedelta(1)
        ):
            return self
        if older_pairs is None:
            older_pairs = self.active_days.filter(f"event_date < DATE '{day}'")
        previous_day = day - timedelta(1)
        zero_exprs = [f"0 AS {name}" for name in DAILY_MEASURES]
        placeholders = (
            older_pairs.select("pair_id")
            .distinct()
            .selectExpr("*", f"DATE '{previous_day}' AS event_date", *zero_exprs)
        )
        recent_rollup = self.active_days.filter(f"event_date >= DATE '{day}'").select(
            *KEY, *DAILY_MEASURES
        )
        return Panel(
            recent_rollup.unionByName(placeholders),
            Calendar(previous_day, self.calendar.last),
            self.approx_pairs,
        )


def daily_rollup(
    events: DataFrame, *more_aggregates: Column, more_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate cleaned events by day and pair into event, conflict and mention counts, mean impact and mean tone."""
    return events.groupBy(*KEY, *more_keys).agg(
        F.expr("count(*) AS n_events"),
        F.expr("sum(is_conflict) AS n_conflict"),
        F.expr("avg(impact) AS avg_impact"),
        F.expr("avg(tone) AS avg_tone"),
        mention_sum(),
        *more_aggregates,
    )


def merge_rollups(
    rollups: DataFrame, *more_aggregates: Column, more_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial rollups of disjoint sets of events into a single rollup."""
    return rollups.groupBy(*KEY, *more_keys).agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_conflict) AS n_conflict"),
        pooled_mean("avg_impact"),
        pooled_mean("avg_tone"),
        F.expr("sum(n_mentions) AS n_mentions"),
        *more_aggregates,
    )


def pooled_mean(name: str) -> Column:
    """Average a column of means, weighted by ``n_events``. A single mean is passed through to avoid rounding error."""
    return F.expr(
        f"if(count(*) = 1, max({name}), sum({name} * n_events) / sum(n_events)) AS {name}"
    )


def mention_sum() -> Column:
    """Sum mentions into an exact ``n_mentions``, using a decimal to avoid overflow."""
    return F.expr("sum(CAST(mentions AS DECIMAL(28, 0))) AS n_mentions")


def clamp_mentions_to_bigint(rollup: DataFrame) -> DataFrame:
    """Cast ``n_mentions`` to bigint, clamping out-of-range values. Apply after the final aggregation."""
    return rollup.withColumn(
        "n_mentions",
        F.expr(f"bigint(greatest(least(n_mentions, {2**63 - 1}), {-(2**63)}))"),
    )


def build_actor_rollup(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback, **more_keys: Column
) -> DataFrame:
    """Clean raw events and aggregate them by day, pair, both actors and any additional keys."""
    group_keys = [
        "actor1",
        "actor2",
        *(column.alias(name) for name, column in more_keys.items()),
    ]
    return aggregate_clean_events(
        raw_events,
        watched,
        lookback,
        lambda events: daily_rollup(events, more_keys=group_keys),
    )


def build_partial_rollup(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback, **more_keys: Column
) -> DataFrame:
    """Clean raw events and aggregate them into a mergeable rollup by day, pair and any additional keys."""
    if fits_broadcast(watched):
        group_keys = [column.alias(name) for name, column in more_keys.items()]
        return daily_rollup(
            clean_events(raw_events, watched, lookback), more_keys=group_keys
        )
    return merge_rollups(
        build_actor_rollup(raw_events, watched, lookback, **more_keys),
        more_keys=list(more_keys),
    )


def build_watched_rollup(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute the daily measures for each watched pair on its active days."""
    return clamp_mentions_to_bigint(build_partial_rollup(raw_events, watched, lookback))


def build_panel(raw_events: DataFrame, watched: DataFrame, lookback: Lookback) -> Panel:
    """Materialize the rollup of the watched pairs so that downstream steps don't rescan the events."""
    return Panel.stored(build_watched_rollup(raw_events, watched, lookback))


def build_panel_with_actors(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback
) -> tuple[Panel, DataFrame]:
    """Build the panel and a mapping from ``pair_id`` to its actors (``actor1`` < ``actor2``) in one pass.

    Actor codes may contain hyphens, so several actor pairs can share one key.
    """
    actor_panel = Panel.stored(build_actor_rollup(raw_events, watched, lookback))
    panel = replace(
        actor_panel,
        active_days=clamp_mentions_to_bigint(merge_rollups(actor_panel.by_pair())),
    )
    return (
        panel,
        actor_panel.active_days.select("pair_id", "actor1", "actor2").distinct(),
    )


def build_recent_panel(
    raw_events: DataFrame, watched: DataFrame, lookback: Lookback, n_days: int
) -> Panel:
    """Build the panel's last ``n_days`` as ``Panel.since`` would, reading only the date and actors of older events."""

    def aggregate_date_ranges(events: DataFrame) -> DataFrame:
        date_bounds = (
            bound.alias(f"{name}_day") for name, bound in Calendar.bounds().items()
        )
        return events.groupBy("pair_id", "actor1", "actor2").agg(*date_bounds)

    pair_date_ranges, metrics = materialize_measured(
        aggregate_clean_events(raw_events, watched, lookback, aggregate_date_ranges),
        first=F.min("first_day"),
        last=F.max("last_day"),
        pairs=F.count("*"),
    )
    calendar = Calendar.from_bounds(metrics)
    start_date = calendar.last - timedelta(n_days - 1)
    recent_rollup = materialize(
        build_watched_rollup(
            raw_events.filter(F.col("event_date") >= format_feed_date(start_date)),
            watched,
            lookback,
        )
    )
    return Panel(recent_rollup, calendar, metrics["pairs"]).since(
        start_date, older_pairs=pair_date_ranges.filter(F.col("first_day") < start_date)
    )


def fill_idle_days(
    df: DataFrame, measures: Sequence[str], calendar: Calendar | None = None
) -> DataFrame:
    """Zero-fill each pair's missing days across the calendar, or across its own date range if none is given.

    Each row is exploded to fill the gap after it. This avoids a join and preserves the partitioning by
    pair that downstream window functions require.
    """
    start_expr, end_expr = "event_date", "event_date"
    if calendar is not None:
        start_expr = f"if(lag(event_date) {ORDERED_WINDOW} IS NULL, DATE '{calendar.first}', event_date)"
        end_expr = f"DATE '{calendar.last}'"
    intervals = df.selectExpr(
        "pair_id",
        *measures,
        "event_date AS active_day",
        f"{start_expr} AS from_day",
        f"coalesce(lead(event_date) {ORDERED_WINDOW} - 1, {end_expr}) AS to_day",
    )
    exploded = intervals.selectExpr(
        "*", "explode(sequence(from_day, to_day)) AS event_date"
    )
    return exploded.selectExpr(
        *KEY,
        *[f"if(event_date = active_day, {name}, 0) AS {name}" for name in measures],
    )

"""Streams that compute the latest risk scores and matured labels from cleaned events."""

from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsignal.designs import KEY
from pairsignal.functions.clock import week_start
from pairsignal.functions.risk import ALERT_THRESHOLD
from pairsignal.model.bundle import ModelBundle
from pairsignal.model.scoring import score
from pairsignal.operators.features import (
    build_features_since,
    get_feature_window_start,
    build_unlabelled_features,
)
from pairsignal.operators.labels import Thresholds, is_labelled, with_escalation_label
from pairsignal.operators.panel import (
    EMPTY_CALENDAR,
    ROLLUP_SCHEMA,
    Calendar,
    Panel,
    daily_rollup,
    merge_rollups,
    clamp_mentions_to_bigint,
)
from pairsignal.operators.windows import BASELINE_DAYS
from pairsignal.settings import HORIZON_DAYS
from pairsignal.streaming.layers import LayeredTable, latest_by_key
from pairsignal.streaming.runner import (
    TriggerConfig,
    is_batch_committed,
    start_table_updates,
)

_REQUIRED_COLUMNS = (
    "event_date",
    "pair_id",
    "is_conflict",
    "impact",
    "tone",
    "mentions",
)
_LATEST_RISK_SCHEMA = """pair_id string, as_of date, n_events bigint, events_7d bigint, tone_mean_7d double,
    baseline double, risk double, is_alert boolean, batch bigint"""
_MATURED_LABELS_SCHEMA = """event_date date, pair_id string, baseline double, future_volume bigint,
    future_tone double, label int, batch bigint"""


class StoredPanel:
    """The daily rollup of all batches so far, stored as per-batch partial aggregates partitioned by week."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = LayeredTable(
            spark, root, ROLLUP_SCHEMA, week_start(F.col("event_date")), merge_rollups
        )

    @property
    def calendar(self) -> Calendar:
        """The date range from the earliest to the latest ingested event."""
        return _read_stored_calendar(self._table)

    def take_in(self, events: DataFrame, batch_id: int) -> Panel:
        """Ingest a batch of cleaned events and return its rollup. Skip the write if committed before a restart."""
        batch_panel = Panel.stored(daily_rollup(events))
        if not is_batch_committed(self._table, batch_id):
            metadata = _calendar_to_metadata(
                self.calendar.spanning(batch_panel.calendar)
            )
            self._table.append(batch_panel.active_days, batch=batch_id, **metadata)
        return batch_panel

    def features(self, day: date, pairs: DataFrame, only_those: bool) -> DataFrame:
        """Build features for ``pairs`` from ``day`` onwards, reading only the required weekly partitions.

        Other pairs in those partitions are also included unless ``only_those`` is set.
        """
        window_start = get_feature_window_start(day)
        first_week = str(window_start - timedelta(window_start.weekday()))
        rollups = self._table.read(
            week for week in self._table.partitions if week >= first_week
        )
        if only_those:
            rollups = rollups.join(pairs.select("pair_id"), "pair_id", "semi")
        return build_features_since(
            Panel(clamp_mentions_to_bigint(merge_rollups(rollups)), self.calendar),
            day,
            older_pairs=pairs,
        )


def keep_latest_risk(
    events: DataFrame,
    bundle: ModelBundle,
    store: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that maintains a risk score for every pair seen, as of the latest date across all pairs.

    A batch rescores only its own pairs, unless it extends the date range, which changes every pair's window frames.
    """
    table = _latest_risk_table(events.sparkSession, store)
    history = StoredPanel(events.sparkSession, f"{store}/rollup")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = history.take_in(batch, batch_id).active_days.select("pair_id")
        calendar = history.calendar
        is_same_calendar = calendar == _read_stored_calendar(table)
        if not is_same_calendar:
            pairs = pairs.union(table.read().select("pair_id"))
        risk_scores = score(
            history.features(calendar.last, pairs, only_those=is_same_calendar), bundle
        ).withColumns(
            {
                "as_of": F.col("event_date"),
                "is_alert": F.col("risk") > ALERT_THRESHOLD,
                "batch": F.lit(batch_id).cast("long"),
            }
        )
        (table.append if is_same_calendar else table.replace)(
            risk_scores, batch=batch_id, **_calendar_to_metadata(calendar)
        )

    return start_table_updates(
        events.select(*_REQUIRED_COLUMNS), table, process_batch, pace
    )


def read_latest_risk(spark: SparkSession, store: str) -> DataFrame:
    """Read the latest risk score for each pair, as written by ``keep_latest_risk``."""
    return _latest_risk_table(spark, store).folded().drop("batch")


def keep_matured_labels(
    events: DataFrame,
    frozen: Thresholds,
    store: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that labels each pair and day, using frozen thresholds, once the following week is complete.

    Each batch writes the newly matured days. Older days are relabelled only for the pairs and dates it can affect.
    """
    if not frozen.n_rows:
        raise ValueError("The frozen thresholds were learned from no rows.")
    table = _matured_labels_table(events.sparkSession, store)
    thresholds = [frozen.alpha, frozen.v_critical]
    if table.notes.get("thresholds", thresholds) != thresholds:
        raise ValueError(
            f"The labels at {store} were made with the thresholds {table.notes['thresholds']}."
        )
    history = StoredPanel(events.sparkSession, f"{store}/rollup")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_panel = history.take_in(batch, batch_id)
        previous_calendar = _read_stored_calendar(table)
        calendar = history.calendar
        known_pairs = (
            table.read(table.partitions[-1:])
            .filter(F.col("event_date") == previous_calendar.labelled.last)
            .select("pair_id")
        )
        features = reduce(
            DataFrame.unionByName,
            _iter_features_to_label(
                history, batch_panel, previous_calendar, known_pairs
            ),
        )
        matured_labels = with_escalation_label(
            features.filter(is_labelled(calendar)), frozen, calendar
        )
        metadata = {
            "batch": batch_id,
            "thresholds": thresholds,
            **_calendar_to_metadata(calendar),
        }
        table.append(
            matured_labels.withColumn("batch", F.lit(batch_id).cast("long")), **metadata
        )

    return start_table_updates(
        events.select(*_REQUIRED_COLUMNS), table, process_batch, pace
    )


def read_matured_labels(spark: SparkSession, store: str) -> DataFrame:
    """Read the latest label for each pair and matured day, as written by ``keep_matured_labels``."""
    return _matured_labels_table(spark, store).folded().drop("batch")


def _iter_features_to_label(
    history: StoredPanel, batch_panel: Panel, before: Calendar, known: DataFrame
) -> Iterator[DataFrame]:
    """Yield features for all rows whose labels are missing or may be stale after a batch. The results may overlap."""
    calendar = history.calendar
    last_labelled_day = before.labelled.last
    if not before.labelled.n_days:
        yield history.features(calendar.first, known, only_those=False)
        return
    if calendar.last > before.last:
        yield history.features(
            last_labelled_day + timedelta(1), known, only_those=False
        )
    if calendar.first < before.first:
        # An earlier start date adds days to every pair and extends the window frames of the days that follow.
        needs_backfill = F.col("event_date") < before.first + timedelta(BASELINE_DAYS)
        yield history.features(calendar.first, known, only_those=False).filter(
            needs_backfill
        )

    existing_pairs = known.join(batch_panel.active_days, "pair_id", "semi")
    new_pair_rollups = batch_panel.active_days.join(existing_pairs, "pair_id", "anti")
    yield build_unlabelled_features(
        Panel(clamp_mentions_to_bigint(new_pair_rollups), calendar)
    )

    # An event affects the look-ahead windows of the preceding week and the baselines of the month starting on its date.
    if (
        batch_panel.calendar.n_days
        and (start_date := batch_panel.calendar.first - timedelta(HORIZON_DAYS))
        <= last_labelled_day
    ):
        affected_ranges = (
            batch_panel.active_days.filter(
                f"event_date - {HORIZON_DAYS} <= DATE '{last_labelled_day}'"
            )
            .groupBy("pair_id")
            .agg(
                F.expr(f"min(event_date) - {HORIZON_DAYS} AS from_day"),
                F.expr(f"max(event_date) + {BASELINE_DAYS - 1} AS to_day"),
            )
        )
        updated_features = history.features(
            start_date, affected_ranges, only_those=True
        ).join(affected_ranges, "pair_id")
        yield updated_features.filter("event_date BETWEEN from_day AND to_day").drop(
            "from_day", "to_day"
        )


def _latest_risk_table(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(
        spark, store, _LATEST_RISK_SCHEMA, None, latest_by_key("pair_id")
    )


def _matured_labels_table(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(
        spark,
        store,
        _MATURED_LABELS_SCHEMA,
        week_start(F.col("event_date")),
        latest_by_key(*KEY),
    )


def _calendar_to_metadata(calendar: Calendar) -> dict[str, list[str]]:
    return {"calendar": [str(calendar.first), str(calendar.last)]}


def _read_stored_calendar(table: LayeredTable) -> Calendar:
    return (
        Calendar(*map(date.fromisoformat, table.notes["calendar"]))
        if table.version
        else EMPTY_CALENDAR
    )

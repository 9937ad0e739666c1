"""Streams that deduplicate and aggregate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsignal.functions.checksums import DELIVERY_KEY
from pairsignal.functions.clock import week_start, utc_day
from pairsignal.operators.panel import (
    ROLLUP_SCHEMA,
    daily_rollup,
    mention_sum,
    merge_rollups,
    pooled_mean,
    clamp_mentions_to_bigint,
)
from pairsignal.operators.partitioning import compute_task_count
from pairsignal.sources.events import NEWS_EVENT_SCHEMA
from pairsignal.streaming.layers import LayeredTable
from pairsignal.streaming.runner import TriggerConfig, start_table_updates

PULSE_WINDOW_SECONDS = 24 * 3600
PULSE_SLIDE_SECONDS = 6 * 3600

# The lower bound avoids small files; the upper bound lets a task sort its raw events in memory.
MIN_EVENTS_PER_TASK = 50_000
MAX_EVENTS_PER_TASK = 400_000

_INTRADAY_METRICS_SCHEMA = """pair_id string, window_start timestamp, window_end timestamp, n_events bigint, n_conflict bigint,
    avg_tone double, n_mentions decimal(38, 0)"""


def keep_distinct_events(
    raw_events: DataFrame, store: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that appends the first delivery of each event version, however late its duplicates arrive."""
    table = _open_distinct_events_table(raw_events.sparkSession, store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.withColumn("is_new", F.lit(True))
        if table.partitions:
            existing_keys = _read_existing_keys(table, batch).withColumn(
                "is_new", F.lit(False)
            )
            deliveries = deliveries.unionByName(existing_keys, allowMissingColumns=True)
        table.append(
            _deduplicate_new_events(deliveries), is_gathered=True, batch=batch_id
        )

    return start_table_updates(raw_events, table, process_batch, pace)


def read_distinct_events(spark: SparkSession, store: str) -> DataFrame:
    """Read the events written by ``keep_distinct_events``."""
    return _open_distinct_events_table(spark, store).folded()


def keep_daily_rollup(
    events: DataFrame, store: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that aggregates cleaned events by pair and day. Late events update past days."""
    table = _open_daily_rollup_table(events.sparkSession, store)
    n_late = F.count_if(utc_day("published_at") > F.col("event_date")).alias("n_late")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(
            daily_rollup(
                batch, n_late, F.expr("max(published_at) AS last_published_at")
            ),
            batch=batch_id,
        )

    projected_events = events.select(
        "event_date",
        "pair_id",
        "published_at",
        "is_conflict",
        "impact",
        "tone",
        "mentions",
    )
    return start_table_updates(projected_events, table, process_batch, pace)


def read_daily_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per pair and day, merging the partial aggregates written by ``keep_daily_rollup``."""
    return clamp_mentions_to_bigint(_open_daily_rollup_table(spark, store).folded())


def keep_intraday_pulse(
    events: DataFrame, store: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that aggregates cleaned events by pair over sliding windows of publication time."""
    table = _open_intraday_metrics_table(events.sparkSession, store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by slide interval so that hot pairs don't skew the window computation.
        slide_start = F.unix_seconds(
            F.window("published_at", f"{PULSE_SLIDE_SECONDS} seconds").start
        )
        slide_aggregates = batch.groupBy("pair_id", slide_start.alias("slide")).agg(
            F.expr("count(*) AS n_events"),
            F.expr("sum(is_conflict) AS n_conflict"),
            F.expr("avg(tone) AS avg_tone"),
            mention_sum(),
        )
        table.append(_aggregate_sliding_windows(slide_aggregates), batch=batch_id)

    projected_events = events.select(
        "pair_id", "published_at", "is_conflict", "tone", "mentions"
    )
    return start_table_updates(projected_events, table, process_batch, pace)


def read_intraday_pulse(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per pair and window, merging the partial aggregates written by ``keep_intraday_pulse``."""
    table = _open_intraday_metrics_table(spark, store)
    # Each layer has one row per pair and window, so single-layer weeks need no merge.
    single_layer_weeks = {
        week
        for week, levels in table.notes.get("levels", {}).items()
        if len(levels) == 1
    }
    return clamp_mentions_to_bigint(
        table.read(single_layer_weeks).unionByName(
            table.folded(set(table.partitions) - single_layer_weeks)
        )
    )


def _open_distinct_events_table(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(
        spark,
        store,
        NEWS_EVENT_SCHEMA,
        week_start(utc_day("published_at")),
        fold=lambda df: df,
    )


def _read_existing_keys(table: LayeredTable, batch: DataFrame) -> DataFrame:
    """Read only the stored keys with a publication time in the batch, since duplicates share that timestamp."""
    batch_timestamps, weeks = table.stage(batch.select("published_at").distinct())
    min_micros, max_micros = batch_timestamps.selectExpr(
        "unix_micros(min(published_at))", "unix_micros(max(published_at))"
    ).first()
    is_in_range = F.col("published_at").between(
        *(
            F.timestamp_micros(F.lit(bound).cast("long"))
            for bound in (min_micros, max_micros)
        )
    )
    return (
        table.read(weeks)
        .filter(is_in_range)
        .join(batch_timestamps, "published_at", "semi")
        .select(*DELIVERY_KEY)
    )


def _deduplicate_new_events(deliveries: DataFrame) -> DataFrame:
    """Return one row per key not yet stored. A single shuffle co-locates duplicates and clusters rows by week."""
    spark = deliveries.sparkSession
    n_rows = deliveries.count()
    n_tasks = compute_task_count(
        spark, n_rows, MIN_EVENTS_PER_TASK, max_rows_per_task=MAX_EVENTS_PER_TASK
    )
    return (
        deliveries.repartitionByRange(n_tasks, "published_at", "event_id")
        .withColumn(
            "copy_no",
            F.expr(
                "row_number() OVER (PARTITION BY published_at, event_id ORDER BY is_new)"
            ),
        )
        .filter("copy_no = 1 AND is_new")
    )


def _open_daily_rollup_table(spark: SparkSession, store: str) -> LayeredTable:
    def merge_layers(rollups: DataFrame) -> DataFrame:
        last_published_at = F.expr("max(last_published_at) AS last_published_at")
        return merge_rollups(
            rollups, F.expr("sum(n_late) AS n_late"), last_published_at
        )

    schema = f"{ROLLUP_SCHEMA}, n_late bigint, last_published_at timestamp"
    return LayeredTable(
        spark, store, schema, week_start(F.col("event_date")), merge_layers
    )


def _open_intraday_metrics_table(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(
        spark,
        store,
        _INTRADAY_METRICS_SCHEMA,
        week_start(utc_day("window_start")),
        _merge_window_aggregates,
    )


def _aggregate_sliding_windows(slide_aggregates: DataFrame) -> DataFrame:
    """Compute each pair's sliding windows from its aggregates per ``slide`` (in Unix seconds), in a single shuffle.

    Each slide is exploded into the starts of the windows in which it is the first non-empty slide. A range frame
    then aggregates forward from each start.
    """
    step = PULSE_SLIDE_SECONDS
    lookahead = PULSE_WINDOW_SECONDS - PULSE_SLIDE_SECONDS
    previous_slide = "lag(slide) OVER (PARTITION BY pair_id ORDER BY slide)"
    metric_exprs = [
        f"if(start = slide, {name}, NULL) AS {name}"
        for name in slide_aggregates.drop("pair_id", "slide").columns
    ]
    window_starts = (
        slide_aggregates.selectExpr(
            "*",
            f"greatest(slide - {lookahead}, {previous_slide} + {step}) AS first_start",
        )
        .selectExpr("*", f"explode(sequence(first_start, slide, {step})) AS start")
        .selectExpr("pair_id", "start", *metric_exprs)
    )
    frame = f"OVER (PARTITION BY pair_id ORDER BY start RANGE BETWEEN CURRENT ROW AND {lookahead} FOLLOWING)"
    return window_starts.selectExpr(
        "pair_id",
        "timestamp_seconds(start) AS window_start",
        f"timestamp_seconds(start + {PULSE_WINDOW_SECONDS}) AS window_end",
        f"sum(n_events) {frame} AS n_events",
        f"sum(n_conflict) {frame} AS n_conflict",
        f"""if(count(n_events) {frame} = 1, max(avg_tone) {frame},
               sum(avg_tone * n_events) {frame} / sum(n_events) {frame}) AS avg_tone""",
        f"sum(n_mentions) {frame} AS n_mentions",
    )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pair_id", "window_start", "window_end").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_conflict) AS n_conflict"),
        pooled_mean("avg_tone"),
        F.expr("sum(n_mentions) AS n_mentions"),
    )

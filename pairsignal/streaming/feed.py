"""Streams over the feed's manifest and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsignal.functions.clock import utc_day
from pairsignal.functions.parsing import parse_file_timestamp
from pairsignal.operators.cleaning import mark_selected, parse_events
from pairsignal.settings import Lookback
from pairsignal.sources.archives import FIELD_POSITIONS, FieldPositions, unpack_events
from pairsignal.sources.manifest import file_name, is_recent_file, select_archives
from pairsignal.sources.parquet import column_names, read_table
from pairsignal.streaming.layers import LayeredTable
from pairsignal.streaming.runner import TriggerConfig, start, start_table_updates

# An archive is on time if it is fetched within this many seconds of the timestamp in its file name.
GRACE_SECONDS = 3600

_UNPACKED_SCHEMA = """url string, row_no bigint, event_date date, actor1 string, actor2 string, pair_id string,
    event_class int, impact double, mentions bigint, tone double, status string"""
_ARRIVAL_SCHEMA = """url string, stamped_at timestamp, is_listed boolean, fetched_at timestamp, http_status int,
    state string, delay_seconds bigint"""


def collect_events(
    archives: DataFrame,
    watched_actors: DataFrame,
    lookback: Lookback,
    store: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    positions: FieldPositions = FIELD_POSITIONS,
) -> StreamingQuery:
    """Append cleaned, typed events from a stream of archives to a table, plus one row for each bad archive.

    Both go through one file sink, so each archive is unpacked once and written exactly once.
    """
    selected_archives = select_archives(
        archives.withColumnRenamed("url", "line"), lookback
    )
    responses = selected_archives.selectExpr("line AS url", "http_status", "content")
    flagged_events = mark_selected(
        unpack_events(responses, positions), watched_actors, lookback
    )
    parsed_events = parse_events(
        flagged_events.filter("status <> 'ok' OR (is_selected AND actor1 <> actor2)")
    )
    writer = (
        parsed_events.select(*column_names(_UNPACKED_SCHEMA))
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    return start(writer.option("path", f"{store}/data"), store, trigger_config)


def read_collected_events(spark: SparkSession, store: str) -> DataFrame:
    """Read the events written by ``collect_events``."""
    return _read_unpacked(spark, store).filter("status = 'ok'").drop("status")


def read_bad_archives(spark: SparkSession, store: str) -> DataFrame:
    """Read the ``url`` and ``status`` of the archives skipped by ``collect_events``."""
    return _read_unpacked(spark, store).filter("status <> 'ok'").select("url", "status")


def monitor_arrivals(
    manifest: DataFrame,
    archives: DataFrame,
    lookback: Lookback,
    store: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Merge the manifest and archive streams into one row per archive that tracks whether it is overdue.

    A manifest entry and its HTTP response may arrive in either order and any time apart; the later one updates
    the row. Response bodies are never read.
    """
    manifest_entries = select_archives(manifest, lookback).selectExpr(
        "url", "true AS is_listed"
    )
    responses = archives.filter(is_recent_file(lookback)).select(
        "url", "fetched_at", "http_status"
    )
    arrival_updates = (
        manifest_entries.unionByName(responses, allowMissingColumns=True)
        .withColumn("name", file_name())
        .withColumn("stamped_at", parse_file_timestamp("name"))
        .filter("stamped_at IS NOT NULL")
    )
    table = _arrivals_table(manifest.sparkSession, store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(_deduplicate_arrivals(batch), batch=batch_id)

    return start_table_updates(arrival_updates, table, process_batch, trigger_config)


def read_overdue_archives(spark: SparkSession, store: str) -> DataFrame:
    """Read the archives in the manifest that ``monitor_arrivals`` marked as ``missing``, ``failed`` or ``late``."""
    overdue = (
        _arrivals_table(spark, store)
        .folded()
        .filter("is_listed AND state <> 'on_time'")
    )
    return overdue.select("url", "stamped_at", "state", "delay_seconds")


def _read_unpacked(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, f"{store}/data", _UNPACKED_SCHEMA, "the collected events")


def _arrivals_table(spark: SparkSession, store: str) -> LayeredTable:
    return LayeredTable(
        spark,
        store,
        _ARRIVAL_SCHEMA,
        F.trunc(utc_day("stamped_at"), "month"),
        _deduplicate_arrivals,
    )


def _deduplicate_arrivals(sightings: DataFrame) -> DataFrame:
    """Return one row per URL with its arrival state, preferring the earliest successful response."""
    response_expr = "min(struct(NOT http_status <=> 200, fetched_at, http_status)) FILTER (WHERE fetched_at IS NOT NULL)"
    arrivals = sightings.groupBy("url", "stamped_at").agg(
        F.expr("count_if(is_listed) > 0 AS is_listed"),
        F.expr(f"{response_expr} AS answer"),
    )
    delay_expr = "(unix_micros(answer.fetched_at) - unix_micros(stamped_at))"
    classified = arrivals.selectExpr(
        "*",
        "answer.fetched_at",
        "answer.http_status",
        f"""CASE WHEN answer IS NULL THEN 'missing' WHEN NOT answer.http_status <=> 200 THEN 'failed'
                 WHEN {delay_expr} > {GRACE_SECONDS * 1_000_000} THEN 'late' ELSE 'on_time' END AS state""",
    )
    return classified.selectExpr(
        "* EXCEPT (answer)",
        f"if(state = 'late', {delay_expr} DIV 1000000, NULL) AS delay_seconds",
    )

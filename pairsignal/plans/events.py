"""Event-level queries: cleaning, audits, storage and approximate aggregates."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pairsignal.jobs import event_stores
from pairsignal.operators import event_audits, sketches
from pairsignal.operators.cleaning import MEASURE_PARSERS, select_cross_border
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import Lookback
from pairsignal.sources.csv import write_csv
from pairsignal.sources.events import read_events_csv
from pairsignal.sources.scratch import create_scratch_path

_EVENT_KEY_COLUMNS = ("event_id", "published_at", "event_date", "actor1", "actor2")


def clean_events(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return typed cross-border events between watched actors, keyed by unordered pair."""
    return (
        Dataset(spark, data_dir, lookback)
        .events()
        .select(*_EVENT_KEY_COLUMNS, "pair_id", *MEASURE_PARSERS, "is_conflict")
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the events dropped during cleaning, each with its rejection reason."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_path(spark, "quarantine")
    result = event_stores.quarantine_events(
        spark, data.raw_events, data.watched, lookback, output_path
    )
    return result.table.select(*_EVENT_KEY_COLUMNS, "reason")


def coercion_audit(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Report values coerced to zero during cleaning and their effect on the mean, per day and measure."""
    data = Dataset(spark, data_dir)
    return event_audits.audit_coercion(
        select_cross_border(data.raw_events, data.watched, lookback)
    )


def reporting_lag_profile(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Profile the lag in days between event date and publication."""
    data = Dataset(spark, data_dir)
    return event_audits.compute_reporting_lags(data.raw_events, data.watched, lookback)


def unwatched_hotspots(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the twenty unwatched pairs with the most conflict events."""
    data = Dataset(spark, data_dir)
    return event_audits.find_unwatched_hotspots(data.raw_events, data.watched, lookback)


def raw_events_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw events to CSV and read them back as the downstream stage would."""
    events = Dataset(spark, data_dir).raw_events
    csv_path = create_scratch_path(spark, "events")
    write_csv(events, csv_path)
    return read_events_csv(spark, csv_path, events.columns)


def upsert_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all events into a store in monthly batches and return the latest version of each."""
    events = Dataset(spark, data_dir).raw_events
    return event_stores.upsert_events(
        spark, events, create_scratch_path(spark, "event_store")
    ).table


def roll_event_window(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return daily row counts before and after advancing the event window by one week to the run date."""
    data = Dataset(spark, data_dir)
    store_path = create_scratch_path(spark, "event_window")
    previous_lookback = replace(
        lookback, run_date=lookback.run_date - timedelta(weeks=1)
    )
    event_stores.roll_event_window(
        spark, data.raw_events, data.watched, previous_lookback, store_path
    )
    return event_stores.roll_event_window(
        spark, data.raw_events, data.watched, lookback, store_path
    ).table


def approx_tone_quantiles(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Estimate each pair's tone quantiles for comparison with the hostility threshold."""
    return sketches.approx_tone_quantiles(Dataset(spark, data_dir, lookback).events())


def approx_active_pairs(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Estimate distinct counts of active pairs and actors over each day's trailing week."""
    return sketches.approx_active_pairs(Dataset(spark, data_dir, lookback).events())


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent pairs in the full feed, watched or not, with approximate counts."""
    return sketches.approx_heavy_pairs(Dataset(spark, data_dir).raw_events)

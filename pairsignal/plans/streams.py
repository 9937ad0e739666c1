"""Queries that run a streaming job until all available input is processed, then return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pairsignal.operators.labels import learn_thresholds
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.plans.labels import THRESHOLD_FREEZE_DATE
from pairsignal.settings import Lookback
from pairsignal.sources.scratch import create_scratch_path
from pairsignal.streaming import events, feed, signals


def stream_collect_events(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Append cleaned, typed events as their archives arrive."""
    data = Dataset(spark, data_dir)
    store_path = create_scratch_path(spark, "events")
    feed.collect_events(
        data.stream("feed_archives"), data.watched, lookback, store_path
    ).awaitTermination()
    return feed.read_collected_events(spark, store_path)


def stream_overdue_archives(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Find archives listed in the manifest that did not arrive within an hour."""
    data = Dataset(spark, data_dir)
    store_path = create_scratch_path(spark, "arrivals")
    feed.monitor_arrivals(
        data.stream("feed_manifest"), data.stream("feed_archives"), lookback, store_path
    ).awaitTermination()
    return feed.read_overdue_archives(spark, store_path)


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw event stream."""
    store_path = create_scratch_path(spark, "events")
    events.keep_distinct_events(
        Dataset(spark, data_dir).stream("news_events"), store_path
    ).awaitTermination()
    return events.read_distinct_events(spark, store_path)


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate daily measures per pair, including corrections from late-arriving events."""
    store_path = create_scratch_path(spark, "rollup")
    events.keep_daily_rollup(
        Dataset(spark, data_dir, lookback).event_stream(), store_path
    ).awaitTermination()
    return events.read_daily_rollup(spark, store_path)


def stream_intraday_pulse(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Aggregate each pair's events over 24-hour windows that slide every six hours."""
    store_path = create_scratch_path(spark, "pulse")
    events.keep_intraday_pulse(
        Dataset(spark, data_dir, lookback).event_stream(), store_path
    ).awaitTermination()
    return events.read_intraday_pulse(spark, store_path)


def stream_latest_risk(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each pair's latest features, risk score and alert flag."""
    data = Dataset(spark, data_dir, lookback)
    store_path = create_scratch_path(spark, "risk")
    signals.keep_latest_risk(
        data.event_stream(), data.bundle, store_path
    ).awaitTermination()
    return signals.read_latest_risk(spark, store_path)


def stream_matured_labels(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    frozen_on: date = THRESHOLD_FREEZE_DATE,
) -> DataFrame:
    """Return training labels for days with a complete 7-day horizon, using frozen thresholds."""
    data = Dataset(spark, data_dir, lookback)
    store_path = create_scratch_path(spark, "labels")
    thresholds = learn_thresholds(data.panel, frozen_on)
    if thresholds.n_rows:
        signals.keep_matured_labels(
            data.event_stream(), thresholds, store_path
        ).awaitTermination()
    return signals.read_matured_labels(spark, store_path)

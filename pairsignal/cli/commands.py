"""CLI command handlers. Each passes its options to one job, and its docstring is used as the help text."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairsignal.cli.options import (
    STREAM_READERS,
    actors,
    boosting_from_args,
    design,
    trigger_config_from_args,
    lookback_from_args,
)
from pairsignal.jobs import collect, end_to_end, event_stores, features, publish, train
from pairsignal.jobs.outcome import JobResult
from pairsignal.model.bundle import load_bundle
from pairsignal.operators.watchlist import HEADINGS
from pairsignal.plans.catalog import run_query
from pairsignal.sources.archives import ARCHIVE_SCHEMA, read_archives
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.events import NEWS_EVENT_SCHEMA, read_events, read_watched
from pairsignal.sources.files import require_path
from pairsignal.sources.manifest import MANIFEST_SCHEMA
from pairsignal.sources.parquet import write_table
from pairsignal.sources.versioned import list_stale_folders
from pairsignal.sources.web import FetchPolicy
from pairsignal.streaming import events as event_streams
from pairsignal.streaming import feed as feed_streams
from pairsignal.streaming import signals
from pairsignal.streaming.runner import read_clean_stream, read_stream

PRINTED_ROWS = 100

Command = Callable[[SparkSession, Namespace], JobResult | None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def register_command(name: str, *option_groups: str) -> Callable[[Command], Command]:
    """Register the decorated function as a command that accepts the given option groups."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = (handler, option_groups)
        return handler

    return decorator


@register_command("download", "host", "period", "output")
def _download(spark: SparkSession, args: Namespace) -> JobResult:
    """Download the feed manifest and the archives for the lookback period."""
    policy = FetchPolicy(args.connections, args.timeout, tuple(args.schemes))
    return collect.download_feed(
        spark, args.manifest_url, lookback_from_args(args), args.output, policy
    )


@register_command("mirror", "manifest", "archives", "mirror", "period", "output")
def _mirror(spark: SparkSession, args: Namespace) -> JobResult:
    """Copy the lookback period's archives from a previous download or ZIP directory, without contacting the host."""
    archives_df = read_archives(spark, args.archives, args.base_url)
    return collect.mirror_feed(
        spark, args.manifest, archives_df, lookback_from_args(args), args.output
    )


@register_command(
    "collect",
    "manifest",
    "archives",
    "mirror",
    "positions",
    "actors",
    "period",
    "output",
    "statuses",
)
def _collect(spark: SparkSession, args: Namespace) -> JobResult:
    """Extract the lookback period's events between watched actors to CSV."""
    return collect.collect_events(
        spark,
        *_load_feed_inputs(spark, args),
        args.output,
        args.positions,
        args.status_output
    )


@register_command(
    "features", "events", "actors", "period", "design", "optional thresholds", "output"
)
def _features(spark: SparkSession, args: Namespace) -> JobResult:
    """Build the table of daily features and labels."""
    thresholds = (
        features.load_thresholds(spark, args.thresholds) if args.thresholds else None
    )
    return features.build_feature_table(
        spark, *_load_event_inputs(spark, args), args.output, design(args), thresholds
    )


@register_command("train", "features", "design", "boosting", "bundle")
def _train(spark: SparkSession, args: Namespace) -> JobResult:
    """Run five-fold time series cross-validation, then fit on all labelled rows and save the model."""
    return train.train_model(
        spark, args.features, args.bundle, design(args), boosting_from_args(args)
    )


@register_command("watchlist", "features", "bundle", "design", "as of", "output")
def _watchlist(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish and print the 20 highest-risk pairs for the latest date."""
    result = publish.publish_watchlist(
        spark, args.features, args.bundle, args.output, design(args), args.as_of
    )
    result.table.orderBy("risk_rank").withColumnsRenamed(HEADINGS).show(truncate=False)
    return result


@register_command(
    "explain", "features", "bundle", "design", "as of", "pair", "optional output"
)
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Break down a pair's latest score into the model's base value and feature contributions."""
    result = publish.explain_pairs(
        spark,
        args.features,
        args.bundle,
        args.pair,
        design=design(args),
        as_of=args.as_of,
    )
    _write_or_show(result.table.orderBy("risk_rank", "step"), args)


@register_command(
    "run",
    "manifest",
    "archives",
    "mirror",
    "positions",
    "actors",
    "period",
    "boosting",
    "store",
)
def _run(spark: SparkSession, args: Namespace) -> JobResult:
    """Collect events, build features, train and rank, resuming after the last completed stage."""
    return end_to_end.run_all_stages(
        spark,
        *_load_feed_inputs(spark, args),
        args.store,
        boosting_from_args(args),
        args.positions
    )


@register_command("decode", "archives", "mirror", "positions", "output")
def _decode(spark: SparkSession, args: Namespace) -> JobResult:
    """Unpack all landed archives without filtering."""
    archives_df = read_archives(spark, args.archives, args.base_url)
    return collect.decode_archives(spark, archives_df, args.output, args.positions)


@register_command(
    "resume", "manifest", "archives", "mirror", "positions", "actors", "period", "store"
)
def _resume(spark: SparkSession, args: Namespace) -> JobResult:
    """Ingest only the archives not yet marked as loaded in the store's ledger."""
    return collect.resume_collection(
        spark, *_load_feed_inputs(spark, args), args.store, args.positions
    )


@register_command("quarantine", "events", "actors", "period", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> JobResult:
    """Write the events rejected during cleaning, with the rejection reason."""
    return event_stores.quarantine_events(
        spark, *_load_event_inputs(spark, args), args.output
    )


@register_command("upsert", "events", "id ranges", "store")
def _upsert(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert events into a store, keeping the latest version of each."""
    return event_stores.upsert_events(
        spark, _read_raw_events(spark, args), args.store, args.ids_per_range
    )


@register_command("roll", "events", "actors", "period", "store")
def _roll(spark: SparkSession, args: Namespace) -> JobResult:
    """Advance a stored rolling window of events to the run date."""
    return event_stores.roll_event_window(
        spark, *_load_event_inputs(spark, args), args.store
    )


@register_command("refresh", "events", "actors", "period", "store")
def _refresh(spark: SparkSession, args: Namespace) -> JobResult:
    """Refresh a stored feature table with newly published events."""
    return features.refresh_feature_table(
        spark, *_load_event_inputs(spark, args), args.store
    )


@register_command("freeze", "events", "actors", "period", "through", "output")
def _freeze(spark: SparkSession, args: Namespace) -> JobResult:
    """Save a snapshot of the label thresholds as of a given date."""
    return features.freeze_thresholds(
        features.read_panel(spark, *_load_event_inputs(spark, args)),
        args.through,
        args.output,
    )


@register_command("export", "features", "design", "output")
def _export(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a feature table as CSV in date order."""
    return features.export_features(spark, args.features, args.output, design(args))


@register_command("tune", "events", "actors", "period", "bundle")
def _tune(spark: SparkSession, args: Namespace) -> JobResult:
    """Tune depth and tree count on the latest leakage-free fold, and save the best model."""
    return train.tune_model(
        features.read_panel(spark, *_load_event_inputs(spark, args)), args.bundle
    )


@register_command("retrain", "events", "actors", "period", "boosting", "bundle")
def _retrain(spark: SparkSession, args: Namespace) -> JobResult:
    """Train a challenger and promote it only if it outperforms the saved model on the most recent days."""
    return train.retrain_and_promote(
        features.read_panel(spark, *_load_event_inputs(spark, args)),
        args.bundle,
        boosting_from_args(args),
    )


@register_command("score", "features", "bundle", "design", "output")
def _score(spark: SparkSession, args: Namespace) -> JobResult:
    """Write risk scores for every pair and date."""
    return publish.score_history(
        spark, args.features, args.bundle, args.output, design(args)
    )


@register_command(
    "stream-collect", "archives", "positions", "actors", "period", "store", "pace"
)
def _stream_collect(spark: SparkSession, args: Namespace) -> None:
    """Append cleaned events as their archives arrive."""
    archives_df = read_stream(
        spark, args.archives, ARCHIVE_SCHEMA, trigger_config_from_args(args)
    )
    watched_actors = read_watched(spark, actors(args))
    query = feed_streams.collect_events(
        archives_df,
        watched_actors,
        lookback_from_args(args),
        args.store,
        trigger_config_from_args(args),
        args.positions,
    )
    query.awaitTermination()


@register_command("stream-overdue", "manifest", "archives", "period", "store", "pace")
def _stream_overdue(spark: SparkSession, args: Namespace) -> None:
    """Flag archives in the manifest that don't arrive within an hour."""
    manifest_df = read_stream(
        spark, args.manifest, MANIFEST_SCHEMA, trigger_config_from_args(args)
    )
    archives_df = read_stream(
        spark, args.archives, ARCHIVE_SCHEMA, trigger_config_from_args(args)
    )
    feed_streams.monitor_arrivals(
        manifest_df,
        archives_df,
        lookback_from_args(args),
        args.store,
        trigger_config_from_args(args),
    ).awaitTermination()


@register_command("stream-distinct", "events", "store", "pace")
def _stream_distinct(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate events that were delivered more than once."""
    raw_events_df = read_stream(
        spark, args.events, NEWS_EVENT_SCHEMA, trigger_config_from_args(args)
    )
    event_streams.keep_distinct_events(
        raw_events_df, args.store, trigger_config_from_args(args)
    ).awaitTermination()


@register_command("stream-rollup", "events", "actors", "period", "store", "pace")
def _stream_rollup(spark: SparkSession, args: Namespace) -> None:
    """Update each pair's daily aggregates as events arrive."""
    event_streams.keep_daily_rollup(
        _open_clean_stream(spark, args), args.store, trigger_config_from_args(args)
    ).awaitTermination()


@register_command("stream-pulse", "events", "actors", "period", "store", "pace")
def _stream_pulse(spark: SparkSession, args: Namespace) -> None:
    """Update each pair's 24-hour sliding window metrics as events arrive."""
    event_streams.keep_intraday_pulse(
        _open_clean_stream(spark, args), args.store, trigger_config_from_args(args)
    ).awaitTermination()


@register_command(
    "stream-risk", "events", "actors", "period", "bundle", "store", "pace"
)
def _stream_risk(spark: SparkSession, args: Namespace) -> None:
    """Update each pair's latest risk score as events arrive."""
    bundle = load_bundle(spark, args.bundle)
    signals.keep_latest_risk(
        _open_clean_stream(spark, args),
        bundle,
        args.store,
        trigger_config_from_args(args),
    ).awaitTermination()


@register_command(
    "stream-labels", "events", "actors", "period", "thresholds", "store", "pace"
)
def _stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Label each day once its seven-day lookahead window is complete."""
    thresholds = features.load_thresholds(spark, args.thresholds)
    signals.keep_matured_labels(
        _open_clean_stream(spark, args),
        thresholds,
        args.store,
        trigger_config_from_args(args),
    ).awaitTermination()


@register_command("result", "stream", "store", "optional output")
def _result(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current result of a stream."""
    require_path(spark, args.store, "the stream's store")
    _write_or_show(STREAM_READERS[args.stream](spark, args.store), args)


@register_command("stale", "store")
def _stale(spark: SparkSession, args: Namespace) -> None:
    """List the directories no longer referenced by a store's latest version."""
    for folder in list_stale_folders(spark, args.store):
        print(folder)


@register_command("locate", "stored output")
def _locate(spark: SparkSession, args: Namespace) -> None:
    """Print the directory containing an output's current files, for use by other tools."""
    require_path(spark, args.output, "the output")
    print(resolve_output_path(spark, args.output))


@register_command("query", "query", "period", "optional output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of tables."""
    _write_or_show(
        run_query(args.name, spark, args.data_dir, lookback_from_args(args)), args
    )


def _load_feed_inputs(spark: SparkSession, args: Namespace) -> tuple:
    return (
        args.manifest,
        read_archives(spark, args.archives, args.base_url),
        actors(args),
        lookback_from_args(args),
    )


def _read_raw_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_events(spark, args.events, line_breaks=not args.no_line_breaks)


def _load_event_inputs(spark: SparkSession, args: Namespace) -> tuple:
    return _read_raw_events(spark, args), actors(args), lookback_from_args(args)


def _open_clean_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_clean_stream(
        spark,
        args.events,
        actors(args),
        lookback_from_args(args),
        trigger_config_from_args(args),
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show(PRINTED_ROWS, truncate=False)

"""Sources, triggers and checkpoints shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairsignal.operators.cleaning import clean_events
from pairsignal.settings import Lookback
from pairsignal.sources import files
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.events import NEWS_EVENT_SCHEMA, ActorSource, read_watched
from pairsignal.sources.scratch import short_lived_scratch
from pairsignal.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval`` (such as ``"15 minutes"``), or use ``availableNow`` if it is unset."""

    interval: str | None = None
    files_per_batch: int | None = None


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream Parquet files as they land in a directory. A path to a single file produces one micro-batch."""
    files.require_path(spark, path, "the stream's source")
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if (
        resolved_path := resolve_output_path(spark, path)
    ) != path or not files.is_folder(spark, path):
        # The file source accepts only directories and globs, and only a glob may change between runs.
        parent, separator, name = resolved_path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_clean_stream(
    spark: SparkSession,
    path: str,
    watched_actors: ActorSource,
    lookback: Lookback,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream raw events from a directory and apply the same cleaning as the batch jobs."""
    return clean_events(
        read_stream(spark, path, NEWS_EVENT_SCHEMA, trigger_config),
        read_watched(spark, watched_actors),
        lookback,
    )


def start(
    writer: DataStreamWriter, store: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, checkpointing under ``store`` because output and checkpoint are only valid together."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{store}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_table_updates(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch not yet committed to the table.

    The callback must commit with ``batch=batch_id`` so that replays are idempotent.
    """

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with short_lived_scratch():
                process_batch(batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_if_uncommitted),
        table.root,
        trigger_config,
    )


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    return table.notes.get("batch", -1) >= batch_id

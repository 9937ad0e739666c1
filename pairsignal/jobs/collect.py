"""Stage 1: ingest raw events from the feed host."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.errors import MissingInputError
from pairsignal.jobs.outcome import JobResult, finish_job, log
from pairsignal.operators.cleaning import mark_selected
from pairsignal.operators.partitioning import batch_keys_by_size
from pairsignal.settings import Lookback
from pairsignal.sources.archives import (
    ARCHIVE_SCHEMA,
    FAILURE_STATUSES,
    FIELD_POSITIONS,
    FieldPositions,
    iter_listed_archive_batches,
    read_archives,
    unpack_events,
)
from pairsignal.sources.csv import write_csv
from pairsignal.sources.editions import new_edition
from pairsignal.sources.events import (
    EVENT_COLUMNS,
    ActorSource,
    read_events_csv,
    read_watched,
)
from pairsignal.sources.manifest import read_manifest, select_archives
from pairsignal.sources.parquet import Source, write_measured, write_table
from pairsignal.sources.scratch import (
    materialize,
    materialize_measured,
    create_scratch_path,
    short_lived_scratch,
)
from pairsignal.sources.versioned import VersionedTable
from pairsignal.sources.web import FetchPolicy, download_archives, download_manifest

LEDGER_SCHEMA = "url string, status string, loaded_in_run int, n_events bigint"
COLLECTED_EVENTS_SCHEMA = ", ".join(
    ["url string", "run int", *(f"{name} string" for name in EVENT_COLUMNS)]
)

_SKIPPED_STATUSES = ("missing", *FAILURE_STATUSES)
_STORED_ROWS_FILTER = "is_selected OR coalesce(row_no, 1) = 1"


@short_lived_scratch()
def download_feed(
    spark: SparkSession,
    manifest_url: str,
    lookback: Lookback,
    output: str,
    policy: FetchPolicy = FetchPolicy(),
) -> JobResult:
    """Download the manifest and the lookback period's archive responses into two tables under ``output``.

    Failed archive downloads are recorded with their status. A failed manifest download aborts the job.
    """
    try:
        manifest_df = materialize(download_manifest(spark, manifest_url, policy))
    except PythonException as error:
        raise MissingInputError(
            f"Can't download the manifest from {manifest_url}."
        ) from error
    urls_df = _land_manifest(manifest_df, lookback, output)
    return _land_responses(
        spark,
        (
            download_archives(batch_df, policy)
            for batch_df in _batch_urls(urls_df, policy)
        ),
        output,
    )


@short_lived_scratch()
def mirror_feed(
    spark: SparkSession,
    manifest: Source,
    archives: Source,
    lookback: Lookback,
    output: str,
) -> JobResult:
    """Write the same tables as ``download_feed`` from recorded responses, without contacting the host.

    All statuses and bodies are preserved, including those of error responses. An archive with no recorded
    response gets a null status, as if the request had timed out.
    """
    recorded_df = read_archives(spark, archives)
    urls_df = _land_manifest(read_manifest(spark, manifest), lookback, output).select(
        "url"
    )
    missing_df = recorded_df.limit(0).unionByName(
        urls_df.join(recorded_df, "url", "anti"), allowMissingColumns=True
    )
    return _land_responses(
        spark, [*iter_listed_archive_batches(recorded_df, urls_df), missing_df], output
    )


def decode_archives(
    spark: SparkSession,
    archives: Source,
    output: str,
    positions: FieldPositions = FIELD_POSITIONS,
) -> JobResult:
    """Unpack all landed archives into unfiltered events with their source file and line number.

    The output table also contains one row per skipped archive, with its ``status``.
    """
    unpacked_df = unpack_events(read_archives(spark, archives), positions)
    output_df, metrics = write_measured(
        unpacked_df, output, *_skip_aggregates(), events=F.count("row_no")
    )
    events_df = output_df.filter("status = 'ok'").drop("status")
    return finish_job(
        "decode",
        events_df,
        events_decoded=metrics["events"],
        files_skipped=_log_skipped_archives(metrics),
    )


@short_lived_scratch()
def collect_events(
    spark: SparkSession,
    manifest: Source,
    archives: Source,
    watched: ActorSource,
    lookback: Lookback,
    output: str,
    positions: FieldPositions = FIELD_POSITIONS,
    status_output: str | None = None,
) -> JobResult:
    """Overwrite ``output`` with the lookback period's events between watched actors, as CSV with a header.

    Only archives selected from the manifest are read, once each, but an archive listed twice yields its events
    twice. If no events match, ``output`` is unchanged. Archive statuses are written to ``status_output`` if set.
    """
    urls_df = select_archives(read_manifest(spark, manifest), lookback).select("url")
    unpacked_df = _unpack_listed_archives(
        urls_df, archives, watched, lookback, positions
    )
    _, metrics = write_measured(
        _get_archive_statuses(urls_df, unpacked_df),
        status_output or create_scratch_path(spark),
        *_skip_aggregates(),
        files_selected=F.count("*"),
        events_kept=F.expr("coalesce(sum(n_events), 0)"),
    )
    report = {name: metrics[name] for name in ("files_selected", "events_kept")}

    events_df = (
        unpacked_df.filter("is_selected").join(urls_df, "url").select(*EVENT_COLUMNS)
    )
    if report["events_kept"]:
        write_csv(events_df, output)
        events_df = read_events_csv(spark, output)
    else:
        events_df = events_df.limit(0)
        log.warning(
            "No event of the period is between watched actors; %s is left as it was.",
            output,
        )
    return finish_job(
        "collect", events_df, **report, files_skipped=_log_skipped_archives(metrics)
    )


@short_lived_scratch()
def resume_collection(
    spark: SparkSession,
    manifest: Source,
    archives: Source,
    watched: ActorSource,
    lookback: Lookback,
    store: str,
    positions: FieldPositions = FIELD_POSITIONS,
) -> JobResult:
    """Append events from archives not yet marked as loaded in the ledger, and return the ledger.

    Events are partitioned by run number and become visible only after the run is committed to the ledger. If
    the job fails between the two commits, the next run reuses the number and overwrites that partition. A run
    with no new or changed archive statuses is a no-op.
    """
    ledger, events_table = _collection_tables(spark, store)
    ledger_df = ledger.read()
    run_id = ledger.version + 1
    urls_df = (
        select_archives(read_manifest(spark, manifest), lookback)
        .select("url")
        .distinct()
    )
    pending_df = urls_df.join(ledger_df.filter("status = 'ok'"), "url", "left_anti")
    unpacked_df = _unpack_listed_archives(
        pending_df, archives, watched, lookback, positions
    )
    updates_df, metrics = materialize_measured(
        _get_archive_statuses(pending_df, unpacked_df)
        .join(ledger_df, ["url", "status"], "left_anti")
        .withColumn("loaded_in_run", F.expr(f"if(status = 'ok', {run_id}, NULL)")),
        entries_changed=F.count("*"),
        files_loaded=F.count("loaded_in_run"),
        events_added=F.expr("coalesce(sum(n_events), 0)"),
    )
    if metrics["entries_changed"]:
        events_table.commit(
            unpacked_df.filter("is_selected").withColumn("run", F.lit(run_id)),
            drop=[str(run_id)],
        )
        ledger.commit(
            ledger_df.join(updates_df, "url", "left_anti").unionByName(updates_df),
            drop=ledger.partitions,
        )
    return finish_job("resume", ledger.read(), **metrics)


def read_collected(spark: SparkSession, store: str) -> DataFrame:
    """Read the raw events, with their source ``url``, from all committed runs of ``resume_collection``."""
    ledger, events_table = _collection_tables(spark, store)
    return events_table.read(
        run_id for run_id in events_table.partitions if int(run_id) <= ledger.version
    ).drop("run")


def _land_manifest(manifest: DataFrame, lookback: Lookback, output: str) -> DataFrame:
    """Write the manifest and return the distinct ``url`` and ``file_day`` of archives in the lookback period."""
    landed_df = write_table(manifest, f"{output}/feed_manifest.parquet")
    return materialize(
        select_archives(landed_df, lookback).select("url", "file_day").distinct()
    )


def _batch_urls(urls_df: DataFrame, policy: FetchPolicy) -> Iterator[DataFrame]:
    """Yield URLs in batches of a few days, so tasks stay short and each output file covers a narrow date range."""
    batch_size = policy.connections * policy.requests_per_task
    for days, n_urls in batch_keys_by_size(
        dict(urls_df.groupBy("file_day").count().collect()), batch_size
    ):
        date_range_df, n_batches = urls_df.filter(
            F.col("file_day").between(days[0], days[-1])
        ), -(-n_urls // batch_size)
        yield from (
            date_range_df.filter(f"pmod(xxhash64(url), {n_batches}) = {bucket}")
            for bucket in range(n_batches)
        )


def _land_responses(
    spark: SparkSession, parts: Iterable[DataFrame], output: str
) -> JobResult:
    with new_edition(spark, f"{output}/feed_archives.parquet") as path:
        write_table(spark.createDataFrame([], ARCHIVE_SCHEMA).limit(0), path)
        for batch_df in parts:
            batch_df.write.parquet(path, "append")
    responses_df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    counts_df = responses_df.selectExpr(
        "count(*) AS files_requested", "count_if(http_status = 200) AS files_received"
    )
    return finish_job("download", responses_df, **counts_df.first().asDict())


def _collection_tables(
    spark: SparkSession, store: str
) -> tuple[VersionedTable, VersionedTable]:
    ledger = VersionedTable(spark, f"{store}/ledger", LEDGER_SCHEMA)
    return ledger, VersionedTable(spark, store, COLLECTED_EVENTS_SCHEMA, F.col("run"))


def _unpack_listed_archives(
    urls_df: DataFrame,
    archives: Source,
    watched: ActorSource,
    lookback: Lookback,
    positions: FieldPositions,
) -> DataFrame:
    """Unpack each listed archive once, materializing the ``is_selected`` events and at least one row per file."""
    spark = urls_df.sparkSession
    watched_actors = read_watched(spark, watched)
    unpacked_batches = (
        materialize(
            mark_selected(
                unpack_events(batch_df, positions), watched_actors, lookback
            ).filter(_STORED_ROWS_FILTER)
        )
        for batch_df in iter_listed_archive_batches(
            read_archives(spark, archives), urls_df
        )
    )
    return reduce(DataFrame.union, unpacked_batches)


def _get_archive_statuses(urls_df: DataFrame, unpacked_df: DataFrame) -> DataFrame:
    statuses_df = unpacked_df.groupBy("url", "status").agg(
        F.expr("count_if(is_selected) AS n_events")
    )
    return urls_df.join(statuses_df, "url", "left").fillna(
        {"status": "missing", "n_events": 0}
    )


def _skip_aggregates() -> list[Column]:
    """Return one aggregate per skip status, containing the archive count and an example URL."""
    return [
        F.expr(
            f"struct(count_if(status = '{status}'), max(if(status = '{status}', url, NULL))) AS {status}"
        )
        for status in _SKIPPED_STATUSES
    ]


def _log_skipped_archives(metrics: dict[str, Any]) -> dict[str, int]:
    counts = {}
    for status in _SKIPPED_STATUSES:
        count, example_url = metrics[status]
        if count:
            log.warning(
                "Skipped %d archives as %s, such as %s", count, status, example_url
            )
            counts[status] = count
    return counts

"""Queries on the feed's manifest and archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.functions.clock import utc_midnight
from pairsignal.jobs import collect
from pairsignal.operators import feed_audits
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from pairsignal.settings import Lookback
from pairsignal.sources.archives import inspect_archives, unpack_lines
from pairsignal.sources.manifest import is_recent_file
from pairsignal.sources.scratch import create_scratch_path


def select_archives(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the manifest entries for event archives in the lookback period."""
    return (
        Dataset(spark, data_dir, lookback)
        .selected()
        .select("line_no", "url", "file_name", "file_day")
    )


def download_feed_archives(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Mirror the selected archives from recorded HTTP responses and return their status, size and MD5."""
    data = Dataset(spark, data_dir)
    landed = collect.mirror_feed(
        spark,
        data.manifest,
        data.archives,
        lookback,
        create_scratch_path(spark, "landed"),
    ).table
    return landed.selectExpr(
        "url",
        "http_status",
        "bigint(octet_length(content)) AS n_bytes",
        "md5(content) AS md5",
    )


def archive_status(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each selected archive's read status, including the reason for any failure."""
    data = Dataset(spark, data_dir, lookback)
    return _with_status(data.selected(), data).select(
        "line_no", "url", "status", "n_lines"
    )


def feed_coverage(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the 15-minute feed's coverage and longest gap for each day."""
    data = Dataset(spark, data_dir, lookback)
    return feed_audits.compute_feed_coverage(
        _with_status(data.selected().select("url").distinct(), data), lookback
    )


def archive_checksum_audit(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Validate each selected archive's size and MD5 against the manifest."""
    data = Dataset(spark, data_dir, lookback)
    return feed_audits.audit_checksums(data.selected(), data.archives)


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values at each field position across all readable archives."""
    return feed_audits.profile_fields(unpack_lines(Dataset(spark, data_dir).archives))


def decode_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed archives into unfiltered events with their source file and line number."""
    return collect.decode_archives(
        spark, Dataset(spark, data_dir).archives, create_scratch_path(spark, "decoded")
    ).table


def collect_events(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Extract the lookback period's raw events between watched actors from the archives to CSV and return them."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_path(spark, "events")
    return collect.collect_events(
        spark, data.manifest, data.archives, data.watched, lookback, output_path
    ).table


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    stopped_on: date = date(2024, 4, 1),
) -> DataFrame:
    """Ingest the archives fetched before ``stopped_on``, resume with all archives and return the ledger."""
    data = Dataset(spark, data_dir)
    store_path = create_scratch_path(spark, "collection")
    initial_archives = data.archives.filter(
        F.col("fetched_at") < utc_midnight(stopped_on)
    )
    collect.resume_collection(
        spark, data.manifest, initial_archives, data.watched, lookback, store_path
    )
    return collect.resume_collection(
        spark, data.manifest, data.archives, data.watched, lookback, store_path
    ).table


def _with_status(manifest_entries: DataFrame, data: Dataset) -> DataFrame:
    # Filter archives by file name and inspect them before the join to avoid shuffling their contents.
    return feed_audits.with_status(
        manifest_entries,
        inspect_archives(data.archives.filter(is_recent_file(data.lookback))),
    )

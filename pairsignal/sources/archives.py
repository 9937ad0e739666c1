"""Readers for the feed's archives: ZIP files whose first member is TSV with no header or quoting.

An archive's ``status`` is the first match among ``no_answer``, ``http_error``, ``bad_zip`` (can't be
extracted), ``bad_text`` (not UTF-8, empty or too few fields) and ``ok``. An invalid archive never fails a job.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.operators.partitioning import batch_keys_by_size
from pairsignal.sources import files, unzip
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.events import EVENT_COLUMNS
from pairsignal.sources.parquet import Source
from pairsignal.sources.scratch import materialize

ARCHIVE_SCHEMA = "url string, fetched_at timestamp, http_status int, content binary"
FAILURE_STATUSES = ("no_answer", "http_error", "bad_zip", "bad_text")

# Zero-based field positions of the event columns. In the second layout, class, impact and mentions are
# shifted left by one; use the archive field profile to determine which layout a feed has.
FIELD_POSITIONS = dict(zip(EVENT_COLUMNS, (1, 7, 17, 30, 31, 32, 34)))
SHIFTED_FIELD_POSITIONS = dict(zip(EVENT_COLUMNS, (1, 7, 17, 29, 30, 31, 34)))

# Target number of URLs per broadcast, and the number of hash buckets used to track their source files.
URLS_PER_PART = 250_000
FILE_GROUPS = 4096

FieldPositions = Mapping[str, int]


def read_archives(
    spark: SparkSession, source: Source, base_url: str | None = None
) -> DataFrame:
    """Read landed archives from a Parquet table of HTTP responses or a folder of ZIP files.

    Pass ``base_url`` for a folder that mirrors the feed's host; see ``read_zip_folder``.
    """
    if isinstance(source, DataFrame):
        return source
    files.require_path(spark, source, "the archives")
    source = resolve_output_path(spark, source)
    if base_url is None and files.find_first_file_name(spark, source).endswith(
        ".parquet"
    ):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(source)
    return read_zip_folder(spark, source, base_url)


def read_zip_folder(
    spark: SparkSession, folder: str, base_url: str | None = None
) -> DataFrame:
    """Recursively read the ZIP files in a folder as successful downloads.

    A file's ``url`` is ``base_url`` plus its relative path, or its own URI if ``base_url`` is unset. It is derived
    from file metadata, so Spark pushes filters on it down to the file listing and skips non-matching files.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    url = F.regexp_replace("_metadata.file_path", r"\Afile:/+", "file:///")
    if base_url is not None:
        root = urlsplit(files.to_uri(spark, folder)).path.rstrip("/")
        url_path = F.regexp_replace(url, r"\A[^:/]+:(//[^/]*)?", "")
        url = F.concat(
            F.lit(base_url.rstrip("/")), F.substr(url_path, F.lit(len(root) + 1))
        )
    return reader.load(folder).select(
        url.alias("url"),
        F.expr("modificationTime AS fetched_at"),
        F.expr("200 AS http_status"),
        "content",
    )


def iter_listed_archive_batches(
    archives: DataFrame, urls_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield the archives listed in ``urls_df`` in batches for sequential processing, without shuffling content.

    A semi join on URLs alone identifies the source files of the requested archives. Each batch scans a subset of
    those files and selects its archives with a size-bounded broadcast join, so other files are pruned.
    """
    bucketed = archives.withColumn(
        "file_group",
        F.pmod(F.xxhash64(_source_file_column(archives)), F.lit(FILE_GROUPS)),
    )
    matched = materialize(
        bucketed.select("url", "file_group").join(urls_df, "url", "semi")
    )
    bucket_sizes = dict(matched.groupBy("file_group").count().collect())
    if not bucket_sizes:
        yield archives.limit(0)
    for buckets, n_urls in batch_keys_by_size(bucket_sizes, URLS_PER_PART):
        n_passes = -(-n_urls // URLS_PER_PART)
        for pass_idx in range(n_passes):
            predicate = f"file_group IN ({', '.join(map(str, buckets))}) AND pmod(hash(url), {n_passes}) = {pass_idx}"
            batch_urls = F.broadcast(matched.filter(predicate).select("url"))
            yield bucketed.filter(predicate).join(batch_urls, "url", "semi").drop(
                "file_group"
            )


def inspect_archives(
    archives: DataFrame, positions: FieldPositions = FIELD_POSITIONS
) -> DataFrame:
    """Return one row per archive with its ``url``, ``status`` and ``n_lines``."""
    inspect = partial(unzip.status_batches, min_fields=_min_field_count(positions))
    return _answers(archives).mapInArrow(
        inspect, "url string, status string, n_lines bigint"
    )


def unpack_lines(
    archives: DataFrame, positions: FieldPositions = FIELD_POSITIONS
) -> DataFrame:
    """Return one row per non-empty line of each valid archive: ``url``, ``row_no`` and the raw ``line``."""
    unpack = partial(unzip.line_batches, min_fields=_min_field_count(positions))
    lines = _answers(archives).mapInArrow(
        unpack, "url string, status string, row_no bigint, line string"
    )
    return lines.filter("status = 'ok'").drop("status")


def unpack_events(
    archives: DataFrame, positions: FieldPositions = FIELD_POSITIONS
) -> DataFrame:
    """Return one row per non-empty line: ``url``, ``status``, ``row_no`` and the selected fields as raw strings.

    An invalid archive produces one row with only its URL and status, so a single pass yields events and failures.
    Fields are projected in the worker that extracts the archive, so unused fields never leave that process.
    """
    unpack = partial(
        unzip.field_batches,
        positions=dict(positions),
        min_fields=_min_field_count(positions),
    )
    fields_ddl = ", ".join(f"{name} string" for name in positions)
    return _answers(archives).mapInArrow(
        unpack, f"url string, status string, row_no bigint, {fields_ddl}"
    )


def _source_file_column(archives: DataFrame) -> Column:
    """Return the source file path column, which supports file pruning, or ``url`` if there is no file metadata."""
    try:
        return archives.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return F.col("url")


def _answers(archives: DataFrame) -> DataFrame:
    return archives.select("url", "http_status", "content")


def _min_field_count(positions: FieldPositions) -> int:
    """Return the minimum number of fields required in an archive's first line."""
    if min(positions.values()) < 0:
        raise ValueError(f"Field positions count from 0, got {dict(positions)}.")
    return max(positions.values()) + 1

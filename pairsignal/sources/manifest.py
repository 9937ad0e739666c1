"""The feed's manifest: one text line per published file, normally ``SIZE MD5 URL``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.operators.ordering import with_file_row_number
from pairsignal.settings import Lookback
from pairsignal.sources import files
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.parquet import Source

MANIFEST_SCHEMA = "line_no bigint, line string"

# File name substring that identifies event archives. The feed also lists other file types.
EVENT_ARCHIVE_MARKER = "export.CSV.zip"


def read_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Read a manifest from a Parquet table of numbered lines or from plain text."""
    if isinstance(source, DataFrame):
        return source
    files.require_path(spark, source, "the manifest")
    source = resolve_output_path(spark, source)
    if files.find_first_file_name(spark, source).endswith(".parquet"):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(source)
    return with_file_row_number(spark.read.text(source), "line_no").selectExpr(
        "line_no", "value AS line"
    )


def tokenize_line() -> Column:
    """Split ``line`` into tokens on ASCII whitespace."""
    return F.expr(r"regexp_extract_all(line, r'\S+', 0)")


def file_name() -> Column:
    """Return the last path segment of ``url``."""
    return F.substring_index("url", "/", -1)


def is_recent_file(lookback: Lookback) -> Column:
    """Check that the file name in ``url`` starts with eight digits and is lexicographically >= the cutoff."""
    return file_name().rlike(r"\A[0-9]{8}") & (file_name() >= lookback.cutoff_text)


def select_archives(manifest_df: DataFrame, lookback: Lookback) -> DataFrame:
    """Filter to event archives in the lookback window and add ``url``, ``file_name`` and ``file_day``."""
    return (
        manifest_df.filter(F.col("line").contains(EVENT_ARCHIVE_MARKER))
        .withColumn("url", F.try_element_at(tokenize_line(), F.lit(-1)))
        .filter(is_recent_file(lookback))
        .withColumns(
            {"file_name": file_name(), "file_day": F.substring(file_name(), 1, 8)}
        )
    )

"""Readers for raw events, whose values are unparsed strings, and for the list of watched actors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.errors import MissingInputError
from pairsignal.functions.checksums import checksum
from pairsignal.sources import files
from pairsignal.sources.csv import read_csv
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.parquet import Source, read_table
from pairsignal.sources.versioned import is_versioned, read_versioned

EVENT_COLUMNS = (
    "event_date",
    "actor1",
    "actor2",
    "event_class",
    "impact",
    "mentions",
    "tone",
)

# The feed's original names for the same columns, also accepted in CSV headers.
FEED_COLUMN_NAMES = (
    "SQLDATE",
    "Actor1CountryCode",
    "Actor2CountryCode",
    "QuadClass",
    "GoldsteinScale",
    "NumMentions",
    "AvgTone",
)

NEWS_EVENT_TYPES = {
    "event_id": "bigint",
    "published_at": "timestamp",
    **dict.fromkeys(EVENT_COLUMNS, "string"),
    "source_url": "string",
}
NEWS_EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in NEWS_EVENT_TYPES.items()
)

ActorSource = Source | Sequence[str]
"""The watched actors: a DataFrame with an ``actor`` column, a path to such a table, or a sequence of actor codes."""


def read_events(
    spark: SparkSession, source: Source, line_breaks: bool = True
) -> DataFrame:
    """Read raw events from Parquet, CSV with a header, or an incremental job's versioned table.

    If a large CSV file has no multiline values, pass ``line_breaks=False`` to read it in parallel.
    """
    if isinstance(source, DataFrame):
        return source
    files.require_path(spark, source, "the raw events")
    source = resolve_output_path(spark, source)
    if is_versioned(spark, source):
        return read_versioned(spark, source)
    if ".csv" in files.find_first_file_name(spark, source).lower():
        return read_events_csv(
            spark, source, _read_header_columns(spark, source), line_breaks
        )
    return spark.read.schema(NEWS_EVENT_SCHEMA).parquet(source)


def read_events_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files containing the given columns, in that order, using their declared types."""
    files.require_path(spark, path, "the raw event files")
    schema = ", ".join(
        f"`{name}` {NEWS_EVENT_TYPES.get(name, 'string')}" for name in columns
    )
    return read_csv(spark, path, schema, check_header=False, line_breaks=line_breaks)


def read_watched(spark: SparkSession, actors: ActorSource) -> DataFrame:
    """Load the watched actors as a DataFrame with an ``actor`` column."""
    if isinstance(actors, (str, DataFrame)):
        return read_table(spark, actors, "actor string", "the watched actors")
    return spark.range(1).select(
        F.explode(F.lit(list(actors)).cast("array<string>")).alias("actor")
    )


def compute_watched_checksum(actors_df: DataFrame) -> str | None:
    """Return a checksum of the distinct watched actors, for change detection."""
    return actors_df.select("actor").distinct().agg(checksum("actor")).first()[0]


def _read_header_columns(spark: SparkSession, path: str) -> list[str]:
    column_mapping = dict(zip(FEED_COLUMN_NAMES, EVENT_COLUMNS))
    columns = [
        column_mapping.get(name, name)
        for name in spark.read.csv(path, header=True).columns
    ]
    if missing_columns := [name for name in EVENT_COLUMNS if name not in columns]:
        raise MissingInputError(
            f"The raw events at {path} lack the columns {', '.join(missing_columns)}."
        )
    return columns

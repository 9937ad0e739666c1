"""Read and write CSV files with a header, preserving values on a round trip."""

from pyspark.sql import DataFrame, SparkSession

from pairsignal.sources.editions import resolve_output_path, new_edition

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    # Quotes are doubled, as in RFC 4180. Without the second setting the reader drops quoted NUL characters.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Limit file size for readers that can't split files.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write or replace a folder of CSV files. Nulls and empty strings are both written as empty fields."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    with new_edition(df.sparkSession, folder) as edition_path:
        writer.csv(edition_path, "append", emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: str, check_header: bool, line_breaks: bool
) -> DataFrame:
    """Read CSV files with an explicit schema. A value that can't be parsed as its type fails the job.

    Files are splittable across tasks only if ``line_breaks`` (multiline values) is disabled.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enableDateTimeParsingFallback=False, mode="FAILFAST"
    )
    return reader.csv(
        resolve_output_path(spark, path),
        multiLine=line_breaks,
        enforceSchema=not check_header,
    )

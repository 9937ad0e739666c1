"""Read and write Parquet tables with explicit schemas."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from pairsignal.sources import files
from pairsignal.sources.editions import resolve_output_path, new_edition

Source = str | DataFrame
"""A job input: either a storage path or a DataFrame."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names


def read_table(
    spark: SparkSession, source: Source, schema: str, description: str
) -> DataFrame:
    """Read a Parquet table. If it is missing, raise ``MissingInputError`` with ``description`` in the message."""
    if isinstance(source, DataFrame):
        return source
    files.require_path(spark, source, description)
    return spark.read.schema(schema).parquet(resolve_output_path(spark, source))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write or replace a Parquet table and return a DataFrame backed by the written files."""
    with new_edition(rows.sparkSession, path) as edition_path:
        rows.write.parquet(edition_path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(edition_path)


def write_measured(
    rows: DataFrame, path: str, *aliased: Column, **named: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``write_table``, but also collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *aliased, *[column.alias(name) for name, column in named.items()]
    )
    return write_table(observed, path), observation.get

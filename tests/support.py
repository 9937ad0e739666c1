"""Test helpers for comparing results and simulating mid-job crashes."""

import itertools
import math
from collections.abc import Iterable
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairsignal.plans import sql
from pairsignal.sources import files
from tests.sample_data import SCHEMAS, arrow_table

Rows = DataFrame | pa.Table | Iterable[dict]


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def run_named_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB and return its result."""
    return run_sql(data_dir, sql.build_statement(query_name))


def to_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(to_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the rows and the schema (column names, order and types) match."""
    table = actual.toArrow()
    assert (
        table.schema.names == expected.schema.names
    ), f"{table.schema.names} != {expected.schema.names}"
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema.types} != {expected.schema.types}"
    assert_same_rows(table, expected)


def crash_at_commit(commit_number: int, is_finished: bool = False):
    """Return a context manager that crashes the job just before the nth commit, or just after if `is_finished`."""
    original_publish = files.publish_text
    commit_counter = itertools.count(1)

    def publish_or_crash(*args) -> None:
        should_crash = next(commit_counter) == commit_number
        if is_finished or not should_crash:
            original_publish(*args)
        if should_crash:
            raise InterruptedError("stopped by the test")

    return mock.patch.object(files, "publish_text", publish_or_crash)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]

"""Global row numbering and ranking without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsignal.operators.joins import skew_safe_join
from pairsignal.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Repartition into roughly equal ranges, and add the partition ID ``range_no``, which follows the sort order.

    Spark resamples the range bounds on every action, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    start: int = 1,
    total: str | None = None,
) -> DataFrame:
    """Add a global row number and, if ``total`` names a column, the row count. ``order_by`` must have no ties.

    Spark reads the input twice, first to sample the range bounds, so materialize it if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = _number_rows_with_offsets(
        sorted_df, F.spark_partition_id(), output_col, start
    )
    return (
        numbered.withColumnRenamed("_total", total)
        if total
        else numbered.drop("_total")
    )


def rank_within_group(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based rank per group to a materialized input. Unlike a window, this spreads a large group across tasks."""
    numbered = with_global_row_number(df, [group_col, *order_by], output_col)
    group_offsets = materialize(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    )
    return (
        skew_safe_join(numbered, group_offsets, group_col, "inner")
        .withColumn(output_col, F.expr(f"{output_col} - _first + 1"))
        .drop("_first")
    )


def with_file_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordering the files by path."""
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return _number_rows_with_offsets(df, file_split, output_col, 1).drop("_total")


def get_top_n(df: DataFrame, order_by: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows in sort order with a 1-based rank. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def _number_rows_with_offsets(
    df: DataFrame, split_key: Column, output_col: str, start: int
) -> DataFrame:
    """Number each row as its index within its partition or file split, plus the row count of all preceding ones."""
    materialized = materialize(
        df.withColumns({"_run": split_key, "_serial": F.monotonically_increasing_id()})
    )
    # Safe to broadcast: one row per partition or file split, regardless of the input row count.
    offsets = (
        materialized.groupBy("_run")
        .agg(F.expr("count(*) AS size"), F.expr("min(_serial) AS first_serial"))
        .selectExpr(
            "_run",
            "sum(size) OVER (ORDER BY _run) - size - first_serial AS _shift",
            "sum(size) OVER () AS _total",
        )
    )
    row_number = F.expr(f"_serial + _shift + {start}")
    return materialized.join(F.broadcast(offsets), "_run").select(
        *df.columns, row_number.alias(output_col), "_total"
    )

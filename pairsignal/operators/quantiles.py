"""Exact, linearly interpolated quantiles of finite values.

With n sorted values, quantile p lies at zero-based position p * (n - 1). Spark's ``percentile`` returns the
same results, but collects all distinct values in a single task.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairsignal.operators.ordering import range_partition
from pairsignal.sources.scratch import materialize

# Buckets per power of two in the initial log-scale histogram, and in total in each refinement pass.
N_BUCKETS = 1024


def compute_exact_quantiles(
    df: DataFrame, value_col: str, fractions: Sequence[float]
) -> tuple[int, list[float | None]]:
    """Return a column's non-null count and its quantiles (``None`` if there are no values).

    One pass builds a histogram with a bounded number of buckets. This resolves a position if it is the first or
    last in its bucket, or the bucket has one distinct value. Otherwise only that bucket is refined in another pass.
    """
    values = df.selectExpr(f"double({value_col}) AS value").filter("value IS NOT NULL")
    buckets = _collect_histogram(
        values, F.expr(f"floor(signum(value) * log2(1 + abs(value)) * {N_BUCKETS})")
    )
    count = sum(bucket.n for bucket in buckets)
    if not count:
        return 0, [None] * len(fractions)
    positions = [fraction * (count - 1) for fraction in fractions]
    order_stats = _select_order_statistics(
        values,
        buckets,
        {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)},
    )
    bounds = [
        (order_stats[math.floor(p)], order_stats[math.ceil(p)], p % 1)
        for p in positions
    ]
    return count, [low + (high - low) * weight for low, high, weight in bounds]


def compute_running_quantiles(
    df: DataFrame,
    value_col: str,
    step: Column,
    n_steps: int,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of all rows up to and including each ``step`` in ``range(n_steps)``.

    Also returns the cumulative row count, ``n_rows``. Rows are pre-aggregated by value, so the cost scales with
    distinct values times steps. Each step's values are then range-partitioned and ranked using prefix sums.
    """
    value_window = "OVER (PARTITION BY value ORDER BY step)"
    counts = (
        df.select(step.alias("step"), F.expr(f"double({value_col}) AS value"))
        .filter(f"step < {n_steps} AND value IS NOT NULL")
        .groupBy("step", "value")
        .count()
        .selectExpr(
            "*",
            f"sum(count) {value_window} AS n",
            f"lead(step, 1, {n_steps}) {value_window} AS next_step",
        )
        .selectExpr("explode(sequence(step, next_step - 1)) AS step", "value", "n")
    )
    partitioned = materialize(range_partition(counts, ["step", "value"]))
    range_offsets = (
        partitioned.groupBy("step", "range_no")
        .agg(F.expr("sum(n) AS size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY step ORDER BY range_no) - size AS earlier",
            "sum(size) OVER (PARTITION BY step) AS n_rows",
        )
    )
    positions = {
        name: f"({fraction}D * (n_rows - 1))" for name, fraction in fractions.items()
    }
    contains_quantile = " OR ".join(
        f"ceil({p}) >= earlier AND floor({p}) < earlier + size"
        for p in positions.values()
    )
    ranked = partitioned.join(
        range_offsets.filter(contains_quantile), ["step", "range_no"]
    ).selectExpr(
        "*",
        "earlier + sum(n) OVER (PARTITION BY step, range_no ORDER BY value) AS at_or_below",
    )
    return ranked.groupBy("step", "n_rows").agg(
        *[_interpolate(p).alias(name) for name, p in positions.items()]
    )


def _interpolate(position: str) -> Column:
    low, high = (
        f"min(value) FILTER (WHERE at_or_below > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * ({position} % 1)")


def _collect_histogram(values: DataFrame, bucket: Column) -> list[Row]:
    aggregates = [
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    ]
    return sorted(
        values.groupBy(bucket.alias("bucket")).agg(*aggregates).collect(),
        key=lambda row: row.low,
    )


def _select_order_statistics(
    values: DataFrame, buckets: list[Row], positions: set[int], offset: int = 0
) -> dict[int, float]:
    """Return the value at each position in sort order, given a histogram that excludes the ``offset`` smallest values."""
    bucket_starts = list(accumulate((bucket.n for bucket in buckets), initial=offset))
    order_stats, unresolved = {}, defaultdict(set)
    for position in positions:
        index = bisect_right(bucket_starts, position) - 1
        bucket = buckets[index]
        if bucket.low == bucket.high or position == bucket_starts[index]:
            order_stats[position] = bucket.low
        elif position == bucket_starts[index + 1] - 1:
            order_stats[position] = bucket.high
        else:
            unresolved[index].add(position)
    for index, bucket_positions in unresolved.items():
        low = buckets[index].low
        high = buckets[index].high
        bucket_values = values.filter(F.col("value").between(low, high))
        sub_buckets = _collect_histogram(
            bucket_values, F.floor((F.col("value") - low) / (high - low) * N_BUCKETS)
        )
        order_stats |= _select_order_statistics(
            bucket_values, sub_buckets, bucket_positions, bucket_starts[index]
        )
    return order_stats

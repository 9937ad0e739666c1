"""Partition sizing by workload, for steps where shuffle size is a poor estimate of the work."""

import math
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession

# Larger tasks don't fit comfortably in executor memory.
MAX_ROWS_PER_TASK = 2_000_000


def compute_task_count(
    spark: SparkSession,
    n_rows: int,
    min_rows_per_task: int,
    concurrent_jobs: int = 1,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return the task count: one per core available to the job, adjusted for the minimum and maximum rows per task."""
    cores_per_job = spark.sparkContext.defaultParallelism / concurrent_jobs
    return math.ceil(
        max(
            1,
            min(n_rows / min_rows_per_task, cores_per_job),
            n_rows / max_rows_per_task,
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_keys_by_size(
    sizes: Mapping[Any, int], limit: int
) -> Iterator[tuple[list[Any], int]]:
    """Yield batches of sorted keys with their total size. A batch exceeds ``limit`` only if a single key does."""
    batch, batch_size = [], 0
    for key, size in sorted(sizes.items()):
        if batch and batch_size + size > limit:
            yield batch, batch_size
            batch, batch_size = [], 0
        batch.append(key)
        batch_size += size
    if batch:
        yield batch, batch_size

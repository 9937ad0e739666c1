"""Joins between a large table, whose join key may be skewed, and a lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.pairsignal.broadcastLimitBytes"
# In bytes on disk. A table of narrow rows is about ten times larger in memory.
DEFAULT_BROADCAST_LIMIT = 10 << 20
MIN_SALTS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the broadcast limit. Return False if the size is unknown."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salt_count(spark: SparkSession) -> int:
    """Return enough salt buckets that a key with a third of all rows gives no task more than one core's share."""
    return max(MIN_SALTS, spark.sparkContext.defaultParallelism // 3)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup`` (inner, left, semi or anti) without sending a hot key to a single task.

    A small lookup table is broadcast. A larger one is replicated once per salt, and each row of ``df`` is
    salted by its partition ID. This spreads even identical rows and is stable across task retries.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    n_salts = salt_count(df.sparkSession)
    salted_df = df.withColumn("_salt", F.expr(f"pmod(spark_partition_id(), {n_salts})"))
    salted_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might otherwise broadcast.
    return salted_df.join(salted_lookup.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )

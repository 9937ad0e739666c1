"""Helpers for building row keys and joining narrow results back to their wide source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.operators.joins import broadcast_if_small, fits_broadcast
from pairsignal.operators.partitioning import get_shuffle_partitions

# Hot keys are salted into buckets of 1/8 of an average partition, so a task can handle several of them.
SALTS_PER_PARTITION = 8


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key from the id and text hash, to distinguish rows even with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Keep the rows whose ``key`` is (``semi``) or isn't (``anti``) in a materialized single-column table.

    ``df`` is shuffled only if ``keys`` is too large to broadcast.
    """
    key_col = unique_column_name(df, "listed_key")
    return df.join(broadcast_if_small(keys.toDF(key_col)), key == F.col(key_col), how)


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, n_rows: int
) -> DataFrame:
    """Left-join ``df``, which has ``n_rows`` rows, to a materialized lookup table with one row per ``key``.

    ``count_col`` is the lookup column holding each key's row count in ``df``. If the lookup is too large to
    broadcast, each key is salted in proportion to its count, so only the lookup rows of hot keys are replicated.
    There are fewer hot keys than salt buckets, which bounds the broadcast of their salt counts.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    n_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    with_salt_counts = lookup.withColumn(
        "_salts", F.ceil(F.col(count_col) / max(n_rows / n_buckets, 1))
    )
    hot_keys = F.broadcast(with_salt_counts.filter("_salts > 1").select(key, "_salts"))
    salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.coalesce("_salts", F.lit(1))
    )
    salted_df = df.join(hot_keys, key, "left").select(*df.columns, salt.alias("_salt"))
    salted_lookup = with_salt_counts.selectExpr(
        *lookup.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted_df.join(salted_lookup, [key, "_salt"], "left").drop("_salt")

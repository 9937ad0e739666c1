"""Group near duplicates by the connected components of the fingerprint similarity graph."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import filter_by_keys, skew_aware_join, row_key
from pairsignal.llm.simhash.fingerprints import SHINGLE_WORDS, simhash
from pairsignal.llm.simhash.trie import hamming_links
from pairsignal.operators.components import connected_components
from pairsignal.sources.scratch import (
    materialize,
    materialize_final,
    materialize_measured,
)

MAX_DISTANCE = 2


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the component. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved and each one is counted. A row with a null id belongs to its component but is
    ignored when choosing the component id. Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_groups(
        docs, F.col(id_col), simhash(text_col, shingle_words), max_distance
    )
    return members.select(
        F.col("key").alias(id_col),
        "fingerprint",
        F.col("leader").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered first. Ties between rows with the same id and text
    are broken arbitrarily.
    """
    key = row_key(id_col, text_col)

    def find_duplicate_keys() -> DataFrame:
        members = _assign_groups(
            docs, key, simhash(text_col, shingle_words), max_distance
        ).filter("size > 1")
        key_counts = members.groupBy("key", F.expr("key = leader AS leads")).count()
        return key_counts.filter("NOT leads OR count > 1")

    duplicate_keys = materialize_final(docs.sparkSession, find_duplicate_keys)
    unique_docs = filter_by_keys(docs, key, duplicate_keys.select("key"), "anti")
    if (repeated_leaders := duplicate_keys.filter("leads").select("key")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, key, repeated_leaders, "semi").dropDuplicates(
            [id_col, text_col]
        )
    )


def _assign_groups(
    docs: DataFrame, key: Column, fingerprint: Column, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its group's smallest key (``leader``) and ``size``."""
    fingerprinted = docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    rows, stats = materialize_measured(fingerprinted, n_rows=F.count("*"))
    groups = materialize_final(
        docs.sparkSession,
        partial(_find_duplicate_groups, rows, stats["n_rows"], max_distance),
    )
    return skew_aware_join(
        rows, groups, "fingerprint", "n_rows", stats["n_rows"]
    ).selectExpr(
        "key",
        "fingerprint",
        "coalesce(leader, key) AS leader",
        "coalesce(size, 1) AS size",
    )


def _find_duplicate_groups(
    rows: DataFrame, n_rows: int, max_distance: int
) -> DataFrame:
    """Return one row per fingerprint that belongs to a multi-row group.

    Identical fingerprints are aggregated first, so no edges are generated between exact duplicates.
    """
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.expr("count(*) AS n_rows"), F.expr("min(key) AS first")
        )
    )
    edges = materialize(hamming_links(fingerprints, max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    group_stats = materialize(
        members.groupBy("component").agg(
            F.expr("count(*) AS n_classes"),
            F.expr("min(first) AS leader"),
            F.expr("sum(n_rows) AS size"),
        )
    )
    members_with_stats = skew_aware_join(
        members, group_stats, "component", "n_classes", n_rows
    )
    return members_with_stats.select("fingerprint", "n_rows", "leader", "size")

"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import text_or_empty
from pairsignal.sources.scratch import materialize, materialize_measured

_HASH_BUCKETS = 1 << 40


def is_held_out(id_col: str, modulus: int, remainder: int) -> Column:
    """Flag holdout rows with ``crc32(str(id)) % modulus == remainder``, a split that other tools can reproduce."""
    return (F.crc32(F.col(id_col).cast("string")) % modulus).eqNullSafe(remainder)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``text`` and a 0/1 ``label`` for at most ``max_examples`` ids, sampled uniformly by hash.

    Null ids and null labels are dropped. An id with multiple labels gets 1 if any of them is non-zero, and an id
    with multiple documents gets the lexicographically smallest text.
    """
    binary_labels = labels.select(
        F.col(id_col).alias("id"),
        (F.col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    labels_by_id = (
        binary_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    matched_labels = labels_by_id.join(texts.groupBy("id").count(), "id")
    sampled, metrics = materialize_measured(
        matched_labels, n_ids=F.count("*"), n_repeated=F.expr("count_if(count > 1)")
    )
    if metrics["n_ids"] > max_examples:
        # Prefilter so the task that applies the limit sees few rows, regardless of how many are labelled.
        hash_bucket = F.pmod(F.xxhash64("id"), F.lit(_HASH_BUCKETS))
        prefiltered = sampled.filter(
            hash_bucket < _HASH_BUCKETS * 2 * max_examples / metrics["n_ids"]
        )
        sampled = materialize(
            prefiltered.orderBy(hash_bucket, "id").limit(max_examples)
        )
    examples = texts.join(F.broadcast(sampled.drop("count")), "id")
    return (
        examples.groupBy("id", "label").agg(F.min("text").alias("text"))
        if metrics["n_repeated"]
        else examples
    )

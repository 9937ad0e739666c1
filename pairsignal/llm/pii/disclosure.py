"""Estimate the PII disclosure risk of terms from corpus-wide statistics (Sánchez and Batet 2016).

An entity c has information content IC(c) = -log2 p(c) bits, of which a term t discloses the pointwise mutual
information PMI(c; t) = log2(p(c | t) / p(c)). Probabilities are fractions of all documents. A term is revealing
if the ratio of PMI to IC reaches a threshold.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import skew_aware_join
from pairsignal.llm.pii.detectors import DETECTORS, Detector, extract_entity_hashes
from pairsignal.operators.joins import skew_safe_join
from pairsignal.sources.scratch import (
    materialize,
    materialize_final,
    materialize_measured,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
MAX_DISCLOSURE = 0.98
MIN_EVIDENCE_BITS = 6.0
REDACTION_PLACEHOLDER = "[REMOVED]"


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased words in a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def mask_ending(term: Column) -> Column:
    """Generalise a term in any language to its first three characters plus ``*``, or null if it has three or fewer."""
    return F.when(F.length(term) > 3, F.concat(F.left(term, F.lit(3)), F.lit("*")))


def revealing_terms(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_evidence_bits: float = MIN_EVIDENCE_BITS,
    generalise: Callable[[Column], Column] = mask_ending,
    text_col: str = "text",
) -> DataFrame:
    """Return a materialized table of each revealing ``term`` with its ``n_docs``, ``disclosure`` and ``replacement``.

    ``disclosure`` is PMI / IC for the entity that the term reveals most, and is at least ``max_disclosure``.
    A rare term can co-occur with an entity once by chance, so only additional co-occurrences in distinct texts
    count as evidence. Each contributes the entity's IC, and the total must reach ``min_evidence_bits``. Duplicate
    texts count towards all probabilities but add no evidence.

    The replacement is the term's generalisation if that is frequent enough to stay below the threshold even if
    it co-occurred with every mention of the entity. Otherwise it is ``REDACTION_PLACEHOLDER``.
    """
    texts = docs.select(F.col(text_col).alias("text"))

    def compute() -> DataFrame:
        total_docs = max(texts.count(), 1)
        terms = texts.select(F.explode(distinct_terms(F.col("text"))).alias("term"))
        doc_freqs = materialize(terms.groupBy("term").agg(F.count("*").alias("n_docs")))
        # A generalisation's document frequency is at least that of the most frequent term that maps to it.
        general_freqs = doc_freqs.groupBy(
            generalise(F.col("term")).alias("general")
        ).agg(F.max("n_docs").alias("n_general"))
        entity_ic = F.log2(total_docs / F.col("n_entity"))
        # PMI >= max_disclosure * IC holds when n_docs / n_both is at most this ratio.
        max_ratio = F.pow(2.0, (1 - max_disclosure) * entity_ic)
        top_entity_per_term = (
            _count_co_occurrences(texts, detectors)
            .filter((F.col("n_texts") - 1) * entity_ic >= min_evidence_bits)
            .groupBy("term")
            .agg(
                F.max(
                    F.struct(
                        (F.col("n_both") * max_ratio).alias("most_docs"),
                        "n_both",
                        "n_entity",
                    )
                ).alias("top")
            )
            .select("term", "top.*")
        )
        revealing = top_entity_per_term.join(doc_freqs, "term").filter(
            "n_docs <= most_docs"
        )
        can_generalise = F.col("n_general") > F.col("n_entity") * max_ratio
        generalised = revealing.withColumn("general", generalise(F.col("term")))
        return skew_safe_join(
            generalised, materialize(general_freqs), "general", "left"
        ).select(
            "term",
            "n_docs",
            (
                1 + F.try_divide(F.log2(F.col("n_both") / F.col("n_docs")), entity_ic)
            ).alias("disclosure"),
            F.when(can_generalise, F.col("general"))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement"),
        )

    return materialize_final(docs.sparkSession, compute)


def _count_co_occurrences(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute ``n_entity``, ``n_both`` and distinct ``n_texts`` per entity-term pair, for entities in multiple texts."""
    text = F.col("text")
    deduplicated = (
        texts.filter(F.size(extract_entity_hashes(text, detectors)) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    pii_texts, metrics = materialize_measured(
        deduplicated.withColumns(
            {
                "text_key": F.xxhash64(text),
                "entities": extract_entity_hashes(text, detectors),
            }
        ),
        n_mentions=F.sum(F.size("entities")),
    )
    mentions = pii_texts.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    # Entities that occur in exactly the same texts have identical counts. Keep one representative per group
    # to avoid a row explosion from pairing every address in a list with every term in its text.
    recurring = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("n_mentions"),
            F.sum("copies").alias("n_entity"),
            F.bit_xor("text_key").alias("texts"),
        )
        .filter("n_mentions > 1")
        .groupBy("texts", "n_mentions", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    joined = skew_aware_join(
        mentions,
        materialize(recurring),
        "entity",
        "n_mentions",
        metrics["n_mentions"] or 0,
    )
    return (
        joined.filter("n_entity IS NOT NULL")
        .join(pii_texts.select("text_key", "text"), "text_key")
        .select(
            "entity",
            "n_entity",
            "copies",
            F.explode(distinct_terms(text)).alias("term"),
        )
        .groupBy("entity", "n_entity", "term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
    )

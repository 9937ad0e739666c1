"""Queries that run each operator with production settings on a directory of ``NAME.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.llm import (
    decontamination,
    html,
    packing,
    pii,
    quality,
    search,
    simhash,
    toxicity,
    warc,
)
from pairsignal.llm.common.examples import is_held_out
from pairsignal.llm.quality.classifier import MIN_SCORE
from pairsignal.sources.scratch import create_scratch_path

# The (modulus, remainder) pairs that select which documents' labels are held out from training.
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (3, 1)
TOXICITY_THRESHOLD = 0.7
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
QUERY_EVERY, N_NEIGHBOURS = 100, 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisits, then read back and summarise the records."""
    archives = warc.write_pages(
        table(spark, data_dir, "pages"), create_scratch_path(spark, "archives")
    )
    return warc.record_summaries(warc.read_chunks(archives)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
        "n_chunks",
        "is_intact",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    articles = html.extract_main_text(table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the detector spans, and all spans to redact."""
    docs = table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in pii.DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_spans(docs, pii.revealing_terms(docs)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.AdditiveModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the hold-out set."""
    labels = table(spark, data_dir, "labels")
    return quality.fit_quality_model(
        docs, labels.filter(~is_held_out("doc_id", *QUALITY_HOLD_OUT))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and hold-out flag."""
    docs = table(spark, data_dir, "documents")
    scored = docs.withColumn(
        "score", quality.quality_score("text", quality_model(spark, docs, data_dir))
    )
    return _apply_threshold(scored, QUALITY_HOLD_OUT, MIN_SCORE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it copies or paraphrases, with the match evidence."""
    return decontamination.find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token pieces with the CRC-32 of their ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.token_pieces(docs, tokenizer_file, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    packed = packing.pack_pieces(
        checksummed_pieces(table(spark, data_dir, "documents")).drop("ids")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector, by sign-bit Hamming distance."""
    codes = table(spark, data_dir, "embeddings").select(
        "vec_id", search.sign_code("embedding").alias("code")
    )
    return search.nearest_codes(
        codes.filter(F.col("vec_id") % QUERY_EVERY == 0), codes, N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, predicted label and hold-out flag."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(
        docs, labels.filter(~is_held_out("doc_id", *TOXICITY_HOLD_OUT))
    )
    return _apply_threshold(
        toxicity.with_toxicity(docs.select("doc_id", "text"), model),
        TOXICITY_HOLD_OUT,
        TOXICITY_THRESHOLD,
    )


def _apply_threshold(
    scored: DataFrame, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out("doc_id", *hold_out).alias("held_out"), "score", predicted
    )

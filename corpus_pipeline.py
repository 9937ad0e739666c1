"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. All stages except the last preserve
their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.llm import decontamination, packing, pii, quality, queries, simhash
from pairsignal.llm.common.rows import unique_column_name
from pairsignal.sources.parquet import write_table
from pairsignal.sources.scratch import create_scratch_folder, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is treated as an empty string."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and update ``n_chars``. Rows with no matches are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    spans_df = pii.with_spans(docs, pii.revealing_terms(docs), spans_col=spans_col)
    redacted_df = spans_df.withColumn(
        "text", pii.redact(F.col("text"), F.col(spans_col))
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars",
            F.when(F.size(spans_col) > 0, F.length("text")).otherwise(F.col("n_chars")),
        )
    return redacted_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and packed position. Null text is treated as empty."""
    packed_df = packing.pack_pieces(queries.checksummed_pieces(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet output is deleted once the next one is written."""
    docs = queries.table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with short_lived_scratch():
            docs = write_table(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs

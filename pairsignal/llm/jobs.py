"""Job entry points for scheduling and chaining operators. Each reads stored inputs and writes a new directory ``out``.

Inputs and outputs are Parquet tables unless noted otherwise. Jobs never overwrite existing output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.llm import (
    chat,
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
from pairsignal.llm.packing.tokens import MAX_TOKENS
from pairsignal.llm.pii.disclosure import MAX_DISCLOSURE
from pairsignal.llm.quality.classifier import MIN_SCORE
from pairsignal.llm.simhash.fingerprints import SHINGLE_WORDS
from pairsignal.llm.simhash.groups import MAX_DISTANCE
from pairsignal.llm.warc.pages import MAX_PAGE_BYTES
from pairsignal.sources import files


def write_archives(spark: SparkSession, pages: str, out: str) -> None:
    """Write pages to WARC archives, storing duplicate payloads as revisit records."""
    warc.write_pages(_read(spark, pages), out)


def read_archives(spark: SparkSession, archives: str, out: str) -> None:
    """Read a directory of WARC archives into a table of payload chunks."""
    files.require_path(spark, archives, "the archives")
    warc.read_chunks(warc.archive_paths(spark, archives)).write.parquet(out)


def read_pages(
    spark: SparkSession, archives: str, out: str, max_page_bytes: int = MAX_PAGE_BYTES
) -> None:
    """Read the HTML responses from a directory of WARC archives into a table of pages."""
    files.require_path(spark, archives, "the archives")
    warc.read_pages(warc.archive_paths(spark, archives), max_page_bytes).write.parquet(
        out
    )


def extract_text(spark: SparkSession, pages: str, out: str) -> None:
    """Extract the main text of each page into a table of documents."""
    html.extract_main_text(_read(spark, pages)).selectExpr(
        "page_id AS doc_id", "url", "text"
    ).write.parquet(out)


def fit_quality(spark: SparkSession, docs: str, labels: str, out: str) -> None:
    """Fit the quality model on labelled documents and save it."""
    quality.save_quality_model(
        spark, quality.fit_quality_model(_read(spark, docs), _read(spark, labels)), out
    )


def filter_quality(
    spark: SparkSession, docs: str, model: str, out: str, min_score: float = MIN_SCORE
) -> None:
    """Filter out low-quality documents using a saved quality model."""
    quality.drop_low_quality(
        _read(spark, docs), quality.load_quality_model(spark, model), min_score
    ).write.parquet(out)


def fit_toxicity(spark: SparkSession, docs: str, labels: str, out: str) -> None:
    """Fit the toxicity model on labelled documents and save it."""
    toxicity.save_toxicity_model(
        spark,
        toxicity.fit_toxicity_model(_read(spark, docs), _read(spark, labels)),
        out,
    )


def score_toxicity(spark: SparkSession, docs: str, model: str, out: str) -> None:
    """Add a ``toxicity`` score to each document using a saved model."""
    toxicity_model = toxicity.load_toxicity_model(spark, model)
    toxicity.with_toxicity(
        _read(spark, docs), toxicity_model, score_col="toxicity"
    ).write.parquet(out)


def deduplicate(
    spark: SparkSession,
    docs: str,
    out: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> None:
    """Deduplicate documents, keeping one per group of near duplicates."""
    simhash.drop_near_duplicates(
        _read(spark, docs), shingle_words, max_distance
    ).write.parquet(out)


def decontaminate(spark: SparkSession, docs: str, benchmark: str, out: str) -> None:
    """Drop documents that leak a benchmark item. The benchmark's ``answer`` column is optional."""
    benchmark_df = _read(spark, benchmark)
    answer_col = "answer" if "answer" in benchmark_df.columns else None
    decontamination.drop_contaminated(
        _read(spark, docs), benchmark_df, answer_col=answer_col
    ).write.parquet(out)


def sanitise(
    spark: SparkSession, docs: str, out: str, max_disclosure: float = MAX_DISCLOSURE
) -> None:
    """Redact PII and the terms that could disclose it."""
    docs_df = _read(spark, docs)
    pii.sanitise(
        docs_df, pii.revealing_terms(docs_df, max_disclosure=max_disclosure)
    ).write.parquet(out)


def link_tools(spark: SparkSession, messages: str, tools: str, out: str) -> None:
    """Convert chat messages into ordered, validated events, with each tool result following its call."""
    chat.link_tool_calls(_read(spark, messages), _read(spark, tools)).write.parquet(out)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    out: str,
    max_tokens: int = MAX_TOKENS,
) -> None:
    """Tokenise documents with a tokenizer file and pack them into training sequences."""
    pieces_df = packing.token_pieces(_read(spark, docs), tokenizer, end_id, max_tokens)
    packing.assemble_sequences(
        packing.pack_pieces(pieces_df, max_tokens)
    ).write.parquet(out)


def find_neighbours(
    spark: SparkSession, queries: str, vectors: str, out: str, k: int = 10
) -> None:
    """Find each query's ``k`` nearest neighbours by Hamming distance between the embeddings' sign bits."""
    columns = F.col("vec_id"), search.sign_code("embedding").alias("code")
    queries_df, vectors_df = (
        _read(spark, path).select(*columns) for path in (queries, vectors)
    )
    search.nearest_codes(queries_df, vectors_df, k).write.parquet(out)


JOBS = (
    write_archives,
    read_archives,
    read_pages,
    extract_text,
    fit_quality,
    filter_quality,
    fit_toxicity,
    score_toxicity,
    deduplicate,
    decontaminate,
    sanitise,
    link_tools,
    pack,
    find_neighbours,
)


def _read(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "the input table")
    return spark.read.parquet(path)

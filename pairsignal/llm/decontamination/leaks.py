"""Decontamination job: compute corpus statistics, then fit and search a latent space per block of benchmark items."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.rows import filter_by_keys, row_key, text_or_empty
from pairsignal.llm.common.words import iter_text_blocks
from pairsignal.llm.decontamination.latent import LatentSpace, randomised_svd
from pairsignal.llm.decontamination.passages import (
    Passages,
    compute_corpus_statistics,
    build_passage_table,
)
from pairsignal.llm.decontamination.verification import LeakFinder, Thresholds
from pairsignal.session import register_pickle_by_value
from pairsignal.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_CHARS = 200_000
# The latent space has one dimension per two benchmark passages, clamped to these bounds.
MIN_RANK, MAX_RANK = 32, 512
# Its vocabulary is the benchmark items' terms plus this many of the most frequent corpus terms.
FREQUENT_TERMS = 2048
_HASH_BUCKETS = 1 << 40
_EVIDENCE_FIELDS = {
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
}


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_passages: int | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and leaked item, with both ids, ``cosine``, ``overlap`` and ``has_answer``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer_col``; if an item has no answer, its last words
    are used instead. Matching ignores case and punctuation. Term weights and the latent space are fitted on all
    documents, and every passage of every document is searched. Items are sent to the tasks in blocks of
    ``block_chars`` characters. Each block takes three passes over the documents, two to fit and one to search, and
    no text is shuffled. Set ``sample_passages`` to fit on at most that many passages and avoid the first two.

    Texts that are null or contain no words never match. Ids are passed through unchanged, including nulls, and
    duplicate rows in either input produce duplicate results. If passages tie, the first is reported. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    texts = _keyed(docs, F.col(id_col), text_col)
    leaks = _search_for_leaks(
        texts,
        _select_benchmark_items(benchmark, answer_col),
        thresholds,
        sample_passages,
        block_chars,
    )
    return leaks.withColumnRenamed("key", id_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags. Other rows, including duplicates, are kept with all columns."""
    key = row_key(id_col, text_col)
    leaks = _search_for_leaks(
        _keyed(docs, key, text_col),
        _select_benchmark_items(benchmark, answer_col),
        thresholds,
        None,
        BLOCK_CHARS,
    )
    return filter_by_keys(
        docs, key, materialize(leaks.select("key").distinct()), "anti"
    )


def _keyed(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    return docs.select(key.alias("key"), text_or_empty(text_col).alias("text"))


def _select_benchmark_items(benchmark: DataFrame, answer_col: str | None) -> DataFrame:
    answer = text_or_empty(answer_col) if answer_col else F.lit("")
    return benchmark.select(
        "item_id", text_or_empty("text").alias("text"), answer.alias("answer")
    )


def _search_for_leaks(
    texts: DataFrame,
    items: DataFrame,
    thresholds: Thresholds,
    sample_size: int | None,
    block_chars: int,
) -> DataFrame:
    spark = texts.sparkSession
    empty_result = texts.limit(0).select(
        "key",
        F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
        *(
            F.lit(value).alias(name)
            for name, value in zip(_EVIDENCE_FIELDS, (0.0, 0.0, False))
        ),
    )
    corpus = texts.select("text")
    idf, n_passages = compute_corpus_statistics(corpus)
    if sample_size is not None:
        corpus = _sample_passages(texts, n_passages, sample_size)
        n_passages = corpus.count()
    results = [empty_result]
    for rows in _batch_items(items, block_chars):
        block = spark.createDataFrame(pa.Table.from_pylist(rows), items.schema)
        ids, questions, answers = (
            column.combine_chunks() for column in block.toArrow().columns
        )
        if len(targets := Passages(questions)):
            finder = LeakFinder(
                questions,
                answers,
                _fit_space(block, targets, corpus, n_passages, idf),
                thresholds,
            )
            results.append(
                materialize(
                    texts.mapInArrow(
                        partial(_search, finder=finder, item_ids=ids),
                        empty_result.schema,
                    )
                )
            )
    return reduce(DataFrame.union, results)


def _batch_items(items: DataFrame, block_chars: int) -> Iterator[list[dict]]:
    """Yield the items in batches, flushing each batch once it reaches ``block_chars`` characters."""
    rows, n_chars = [], 0
    for item in items.toLocalIterator():
        rows.append(item.asDict())
        if (n_chars := n_chars + 1 + len(item.text) + len(item.answer)) >= block_chars:
            yield rows
            rows, n_chars = [], 0
    if rows:
        yield rows


def _sample_passages(texts: DataFrame, n_passages: int, size: int) -> DataFrame:
    """Return at most ``size`` passages from a hash-based sample of the documents."""
    sampled_docs = texts.filter(
        F.pmod(F.xxhash64("key", "text"), F.lit(_HASH_BUCKETS))
        < _HASH_BUCKETS * 2 * size / max(n_passages, 1)
    )
    return materialize(
        build_passage_table(sampled_docs).orderBy(F.xxhash64("terms")).limit(size)
    )


def _fit_space(
    block: DataFrame,
    targets: Passages,
    corpus: DataFrame,
    n_passages: int,
    idf: np.ndarray,
) -> LatentSpace:
    """Fit a latent space, giving equal total weight to the item passages and the ``n_passages`` corpus passages."""
    items = block.select("text").coalesce(1)
    weighted_items = (
        items if "text" in corpus.columns else build_passage_table(items)
    ).withColumn("weight", F.lit(1.0))
    matrix = weighted_items.union(
        corpus.withColumn("weight", F.lit(len(targets) / max(n_passages, len(targets))))
    )
    vocabulary = np.union1d(
        targets.terms(), np.argsort(idf, stable=True)[: 1 + FREQUENT_TERMS]
    )[1:]
    return randomised_svd(
        matrix, idf, vocabulary, min(max(len(targets) // 2, MIN_RANK), MAX_RANK)
    )[0]


def _search(
    batches: Iterable[pa.RecordBatch], finder: LeakFinder, item_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"]
        for block in iter_text_blocks(batch["text"]):
            if leaks := list(finder.leaks(block)):
                text_idx, item_idx, *evidence = map(list, zip(*leaks))
                columns = [
                    keys.take(text_idx),
                    item_ids.take(item_idx),
                    *map(pa.array, evidence, _EVIDENCE_FIELDS.values()),
                ]
                yield pa.record_batch(
                    columns, names=["key", "item_id", *_EVIDENCE_FIELDS]
                )
            keys = keys[len(block) :]

"""Split texts into overlapping passages, represented as TF-IDF vectors over hashed terms."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsignal.llm.common.arrays import (
    sizes_to_offsets,
    matrix_to_list_array,
    ranges,
    run_starts,
    sum_over_partitions,
)
from pairsignal.llm.common.words import Words, iter_text_blocks
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

HALF_WORDS = 16
PASSAGE_WORDS = 2 * HALF_WORDS
TERM_BITS = 18
N_TERMS = 1 << TERM_BITS


class Passages:
    """Sliding windows over texts. Each passage spans two adjacent 16-word halves, with a stride of one half.

    ``halves`` stores zero-padded word hashes, with an empty half separating consecutive texts. Passage ``p``
    starts at row ``first_half[p]`` and belongs to text ``text_no[p]``. ``half_terms`` deduplicates terms within
    each half to dampen term frequency; term 0 is padding.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        n_passages = count_passages(words.counts)
        self.text_bounds = 1 + sizes_to_offsets(n_passages + 2)
        self.halves = np.zeros((self.text_bounds[-1], HALF_WORDS), np.uint64)
        self.halves.ravel()[
            ranges(self.text_bounds[:-1] * HALF_WORDS, words.counts)
        ] = words.hashes
        self.first_half = ranges(self.text_bounds[:-1], n_passages)
        self.text_no = np.repeat(np.arange(len(texts)), n_passages)
        self.half_terms = np.sort(hashes_to_terms(self.halves), axis=1)
        self.half_terms[:, 1:] *= self.half_terms[:, 1:] != self.half_terms[:, :-1]

    def __len__(self) -> int:
        return len(self.first_half)

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term IDs per selected passage."""
        starts = self.first_half[indices]
        return np.hstack([self.half_terms[starts], self.half_terms[starts + 1]])

    def words(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return each selected passage's word hashes in order, with ``margin`` (0 or 1) extra halves per side."""
        offsets = np.arange(-margin, 2 + margin)
        return self.halves[self.first_half[indices, None] + offsets].reshape(
            -1, len(offsets) * HALF_WORDS
        )


def count_passages(n_words: np.ndarray) -> np.ndarray:
    """Return the number of passages in each text, given its word count."""
    return np.maximum((n_words - 1) // HALF_WORDS, n_words > 0)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs. Term 0 is reserved for padding."""
    return np.maximum((hashes >> 64 - TERM_BITS).astype(np.int32), hashes != 0)


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A term present in both halves has twice the weight."""
    terms = np.sort(terms, axis=1)
    squares = idf[terms] ** 2
    return np.sqrt(
        squares.sum(axis=1)
        + 2 * (squares[:, 1:] * (terms[:, 1:] == terms[:, :-1])).sum(axis=1)
    )


def compute_corpus_statistics(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's inverse document frequency and the total number of passages in the corpus."""
    totals = sum_over_partitions(texts, _count_terms, (N_TERMS + 2,))
    doc_frequencies, (n_texts, n_passages) = totals[:N_TERMS], totals[N_TERMS:]
    idf = 1 + np.log((1 + n_texts) / (1 + doc_frequencies))
    idf[0] = 0
    return idf.astype(np.float32), int(n_passages)


def build_passage_table(texts: DataFrame) -> DataFrame:
    """Split the ``text`` column into passages and return one row of ``terms`` per passage."""
    return texts.select("text").mapInArrow(_iter_passage_batches, "terms array<int>")


def _iter_batch_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (block for batch in batches for block in iter_text_blocks(batch["text"]))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(N_TERMS + 2, np.int64)
    for block in _iter_batch_blocks(batches):
        words = Words(block)
        keys = np.sort(words.text_no << TERM_BITS | hashes_to_terms(words.hashes))
        np.add.at(totals, keys[run_starts(keys)] & N_TERMS - 1, 1)
        totals[N_TERMS:] += len(block), count_passages(words.counts).sum()
    return totals


def _iter_passage_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"terms": matrix_to_list_array(Passages(block).terms())})
        for block in _iter_batch_blocks(batches)
    )

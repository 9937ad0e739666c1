"""A weighted lexicon of words and word prefixes, learned from labelled texts in any language.

Training on lexicon hits that an example itself contributed would leak its label and make the classifier
over-rely on the lexicon. To avoid this, examples are split into folds and each uses out-of-fold weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.arrays import find_sorted
from pairsignal.llm.common.words import (
    Words,
    hash_spans,
    iter_text_blocks,
    translate,
    get_utf8_buffers,
)
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

N_FOLDS = 5
MAX_TERMS = 100_000
STEM_BYTES = (4, 5, 6)
# A term is included if its weight exceeds the base rate by at least this fraction of (1 - base rate).
MIN_LIFT = 0.25
# Leetspeak characters used to evade filters, and the letters they replace.
LOOK_ALIKES, _LETTERS = b"013457@$", b"oieastas"
_DEOBFUSCATION_TABLE = bytes.maketrans(LOOK_ALIKES, _LETTERS)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and their ``weights``: one out-of-fold column per fold, then one fitted on all examples."""

    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(df: DataFrame) -> "Lexicon":
        """Collect a DataFrame of ``term`` and ``weights`` into a lexicon. It must fit in driver memory."""
        table = df.toArrow()
        terms = table["term"].to_numpy().view(np.uint64)
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FOLDS + 1)
        )
        return Lexicon(np.sort(terms), weights[np.argsort(terms)])

    def word_weights(self, words: Words, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term weight, using the column that ``folds`` selects for its text."""
        weights = np.zeros(len(words.hashes))
        for word_idx, terms in _hash_terms(words, np.arange(len(weights))):
            term_idx = find_sorted(self.terms, terms)
            word_idx = word_idx[term_idx >= 0]
            term_idx = term_idx[term_idx >= 0]
            weights[word_idx] = np.maximum(
                weights[word_idx],
                self.weights[term_idx, folds[words.text_no[word_idx]]],
            )
        return weights


def deobfuscate_words(texts: pa.Array) -> Words:
    """Tokenise the texts after replacing leetspeak characters with letters."""
    data, offsets = get_utf8_buffers(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(translate(data, _DEOBFUSCATION_TABLE)),
    ]
    return Words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def learn_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Learn up to ``max_terms`` terms associated with label 1 from rows of ``text``, ``label`` and ``fold``.

    A term's weight is the Wilson lower bound on the fraction of its occurrences with label 1. Each distinct
    word in a text counts as one occurrence, so a stem shared by several insults needs only a few texts to qualify.
    """
    counts = examples.select("text", "label", "fold").mapInArrow(
        _count_terms, "term long, cell int, n_uses long"
    )
    cell_cols = [f"cell_{cell}" for cell in range(2 * N_FOLDS)]
    sums = [
        F.sum(F.when(F.col("cell") == i, F.col("n_uses")).otherwise(0)).alias(c)
        for i, c in enumerate(cell_cols)
    ]

    def compute_out_of_fold_weight(held_out_fold: int) -> Column:
        folds = [fold for fold in range(N_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(F.col(cell_cols[2 * fold + label]) for fold in folds).cast("double")
            for label in (0, 1)
        )
        margin = 2 * F.sqrt(toxic * clean / F.greatest(toxic + clean, F.lit(1)) + 1)
        return (toxic + 2 - margin) / (toxic + clean + 4)

    min_weight = base_rate + MIN_LIFT * (1 - base_rate)
    weights = F.array(*map(compute_out_of_fold_weight, range(N_FOLDS + 1))).alias(
        "weights"
    )
    candidates = (
        counts.groupBy("term")
        .agg(*sums)
        .select("term", weights)
        .filter(F.array_max("weights") >= min_weight)
    )
    lexicon = Lexicon.of(
        candidates.orderBy(F.col("weights")[N_FOLDS].desc(), "term").limit(max_terms)
    )
    return Lexicon(
        lexicon.terms, np.where(lexicon.weights >= min_weight, lexicon.weights, 0)
    )


def _hash_terms(
    words: Words, word_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for the selected words: whole words first, then each prefix length."""
    yield word_idx, words.hashes[word_idx]
    for size in STEM_BYTES:
        longer_idx = word_idx[words.sizes[word_idx] > size]
        yield longer_idx, ~hash_spans(
            words.data, words.starts[longer_idx], np.full(len(longer_idx), size)
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy()).astype(
            np.int32
        )
        for block in iter_text_blocks(batch["text"], 2 << 20):
            words = deobfuscate_words(block)
            _, distinct_idx = np.unique(
                words.hashes + words.text_no.astype(np.uint64), return_index=True
            )
            for word_idx, terms in _hash_terms(words, distinct_idx):
                occurrences = pa.table(
                    {
                        "term": terms.view(np.int64),
                        "cell": cells[words.text_no[word_idx]],
                    }
                )
                counts = occurrences.group_by(
                    ["term", "cell"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.rename_columns(
                    ["term", "cell", "n_uses"]
                ).to_batches()
            cells = cells[len(block) :]

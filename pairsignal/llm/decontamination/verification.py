"""Verify candidate benchmark leaks by longest common subsequence (LCS) overlap and answer proximity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pairsignal.llm.common.words import Words
from pairsignal.llm.decontamination.latent import CosineSearch, LatentSpace
from pairsignal.llm.decontamination.passages import Passages, hashes_to_terms
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An item with no explicit answer is treated as a completion task, with its last words as the answer.
ENDING_WORDS = 4
_CANDIDATES_PER_STEP = 2048


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for candidate retrieval and leak verification.

    Overlap is the fraction of a benchmark passage that a document repeats in order, by word count or IDF weight,
    whichever is lower. A candidate is a leak if its overlap reaches ``copy_overlap``, or if it reaches
    ``paraphrase_overlap`` and the answer appears nearby. Both cases require at least ``min_words`` shared words.
    An exact match of ``quoted_words`` consecutive words, or of a whole item, is a leak regardless of overlap.
    Items shorter than ``telling_words`` words occur in ordinary prose by chance, so they only count as leaks
    when their explicit answer appears nearby.
    """

    min_cosine: float = 0.3
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    min_words: int = 10
    quoted_words: int = 16
    telling_words: int = 5


def weighted_lcs(
    target_words: np.ndarray, weights: np.ndarray, doc_words: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of ``target_words`` and ``doc_words``, per row."""
    scores = np.zeros((len(target_words), doc_words.shape[1] + 1), np.float32)
    for word, weight in zip(target_words.T, weights.T):
        extended = scores[:, :-1] + (doc_words == word[:, None]) * weight[:, None]
        np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1]


def longest_common_run(target_words: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Return the length of the longest contiguous word match in each row. Padding (0) never matches."""
    run_lengths, longest = np.zeros(
        (2, len(target_words), doc_words.shape[1] + 1), np.int8
    )
    for word in target_words.T:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * (
            (doc_words == word[:, None]) & (word[:, None] != 0)
        )
        np.maximum(longest, run_lengths, out=longest)
    return longest.max(axis=1)


class LeakFinder:
    """Index one block of benchmark items and detect their leaks in arbitrary texts."""

    def __init__(
        self,
        items: pa.Array,
        answers: pa.Array,
        space: LatentSpace,
        thresholds: Thresholds,
    ) -> None:
        self._targets = Passages(items)
        self._idf = space.idf
        self._thresholds = thresholds
        self._search = CosineSearch(space, self._targets)
        item_words, answer_words = (
            np.split(w.hashes, w.bounds[1:-1]) for w in (Words(items), Words(answers))
        )
        self._is_telling = [
            len(words) >= thresholds.telling_words for words in item_words
        ]
        self._answers = [
            (
                words[-ENDING_WORDS:] if is_distinctive and not len(answer) else answer
            ).tobytes()
            for words, answer, is_distinctive in zip(
                item_words, answer_words, self._is_telling
            )
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield ``(text index, item index, cosine, overlap, has_answer)`` for each leak's highest-overlap passage."""
        passages, best_matches = Passages(texts), {}
        for passage, target, cosine, overlap, is_copy in self._overlapping(passages):
            pair = int(passages.text_no[passage]), int(self._targets.text_no[target])
            if overlap > best_matches.get(pair, (0, 0))[1]:
                has_answer = self._has_answer(passages, passage, pair[1])
                if has_answer or is_copy and self._is_telling[pair[1]]:
                    best_matches[pair] = float(cosine), float(overlap), has_answer
        return (pair + metrics for pair, metrics in best_matches.items())

    def _overlapping(self, passages: Passages) -> Iterator[tuple]:
        thresholds = self._thresholds
        for passage, target, cosine in self._candidate_groups(passages):
            target_words = self._targets.words(target)
            doc_words = passages.words(passage, margin=1)
            is_word = (target_words != 0).astype(np.float32)
            weights = self._idf[hashes_to_terms(target_words)]
            n_words = is_word.sum(axis=1)
            n_shared = weighted_lcs(target_words, is_word, doc_words)
            weighted_overlap = (
                weighted_lcs(target_words, weights, doc_words)
                / weights.cumsum(axis=1)[:, -1]
            )
            overlap = np.minimum(n_shared / n_words, weighted_overlap)
            has_min_words = n_shared >= thresholds.min_words
            is_quoted = longest_common_run(target_words, doc_words) >= np.minimum(
                n_words, thresholds.quoted_words
            )
            is_copy = is_quoted | has_min_words & (overlap >= thresholds.copy_overlap)
            is_match = is_copy | has_min_words & (
                overlap >= thresholds.paraphrase_overlap
            )
            yield from zip(
                passage[is_match],
                target[is_match],
                cosine[is_match],
                overlap[is_match],
                is_copy[is_match],
            )

    def _candidate_groups(self, passages: Passages) -> Iterator[list[np.ndarray]]:
        """Yield all candidates in batches of at most ``_CANDIDATES_PER_STEP``."""
        buffer = [np.empty(0, int), np.empty(0, int), np.empty(0, np.float32)]
        for candidates in self._search.candidates(
            passages, self._thresholds.min_cosine
        ):
            buffer = [np.concatenate(chunks) for chunks in zip(buffer, candidates)]
            while len(buffer[0]) > _CANDIDATES_PER_STEP:
                yield [column[:_CANDIDATES_PER_STEP] for column in buffer]
                buffer = [column[_CANDIDATES_PER_STEP:] for column in buffer]
        yield buffer

    def _has_answer(self, passages: Passages, passage_idx: int, item_idx: int) -> bool:
        """Check whether the answer appears as consecutive words within one item length of the passage."""
        text_idx = passages.text_no[passage_idx]
        first_half = passages.first_half[passage_idx]
        answer = self._answers[item_idx]
        radius = (
            np.diff(self._targets.text_bounds[item_idx : item_idx + 2])[0]
            + len(answer) // passages.halves[0].nbytes
        )
        start, end = np.clip(
            [first_half - radius, first_half + 2 + radius],
            *passages.text_bounds[text_idx : text_idx + 2]
        )
        return bool(answer) and answer in passages.halves[start:end].tobytes()

"""Dense features that distinguish prose from menus, spam and noise, computed from the full text and no metadata."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from pairsignal.llm.common.arrays import find_sorted
from pairsignal.llm.common.words import (
    Words,
    count_characters,
    hash_spans,
    hash_words,
    hash_frequency_stats,
    get_utf8_buffers,
)
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHARACTER_CLASSES = {
    "capital_share": ascii_uppercase.encode(),
    "digit_share": digits.encode(),
    "full_stop_share": b".?",
    "comma_share": b",;:",
    "exclamation_share": b"!",
    "separator_share": b"|/\\_=~",
    "symbol_share": b"#$%&*+<>@[]^`{}",
    "space_share": b" \t",
    "line_end_share": b"\n",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
# The most frequent function words of English, German, French and Spanish.
_STOP_WORDS = hash_words(
    "the of and to a in is that it with der die und das den von zu mit de la le et les des que el en y los se".split()
)
_SENTENCE_END_BYTES = np.frombuffer(b".!?\"'", np.uint8)

FEATURES = (
    "log_bytes",
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_bigram_share",
    "distinct_5gram_share",
    "distinct_line_share",
    "sentence_line_share",
    *_CHARACTER_CLASSES,
)


def quality_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``. A ratio of 0 / 0 is 0."""
    words = Words(texts)
    char_counts = count_characters(texts, _CHARACTER_CLASSES.values())
    n_bytes = char_counts.sum(axis=1)
    word_sums = [
        words.per_text(words.sizes),
        words.per_text(words.sizes <= 3),
        words.per_text(words.sizes >= 15),
        words.per_text(find_sorted(_STOP_WORDS, words.hashes) >= 0),
        *hash_frequency_stats(words.hashes, words.text_no, len(texts)),
    ]
    columns = [
        np.log1p(n_bytes),
        np.log1p(words.counts),
        *(_safe_ratio(total, words.counts) for total in word_sums),
        *(_distinct_ratio(*words.ngrams(n), len(texts)) for n in (2, 5)),
        *_line_ratios(texts),
        *(_safe_ratio(total, n_bytes) for total in char_counts.T[:-1]),
    ]
    return np.column_stack(columns).astype(np.float32)


def _line_ratios(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's non-empty lines that are distinct and that end in terminal punctuation."""
    data, offsets = get_utf8_buffers(texts)
    breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    n_sentences = np.bincount(
        text_idx, np.isin(data[ends - 1], _SENTENCE_END_BYTES), len(texts)
    )
    distinct_ratio = _distinct_ratio(
        hash_spans(data, starts, ends - starts), text_idx, len(texts)
    )
    return distinct_ratio, _safe_ratio(
        n_sentences, np.bincount(text_idx, minlength=len(texts))
    )


def _distinct_ratio(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return one minus the duplicate ratio, so that a text too short to contain duplicates scores 1."""
    count = np.bincount(text_idx, minlength=n_texts)
    return 1 - _safe_ratio(
        count - hash_frequency_stats(hashes, text_idx, n_texts)[0], count
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

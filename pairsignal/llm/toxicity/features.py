"""Dense features for detecting abusive language, computed from the full text without any metadata."""

from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa

from pairsignal.llm.common.arrays import find_sorted
from pairsignal.llm.common.words import Words, hash_words, translate, get_utf8_buffers
from pairsignal.llm.toxicity.lexicon import LOOK_ALIKES, Lexicon, deobfuscate_words
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_WORDS = hash_words(
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)
# Minimum lexicon weight for each severity tier.
_SEVERITY_THRESHOLDS = {"mild": 0.01, "strong": 0.55, "severe": 0.8}

_LETTER, _CAPITAL, _MASK, _EXCLAMATION, _QUESTION = (1 << bit for bit in range(5))
_CHARACTER_CLASSES = {
    _LETTER: ascii_letters.encode(),
    _CAPITAL: ascii_uppercase.encode(),
    _MASK: LOOK_ALIKES + b"*#_!",
    _EXCLAMATION: b"!",
    _QUESTION: b"?",
}
_BYTE_CLASS_FLAGS = bytes(
    sum(flag for flag, chars in _CHARACTER_CLASSES.items() if byte in chars)
    for byte in range(256)
)
# Sequences of character classes. Each pattern's match rate per byte is a feature.
_PATTERNS = {
    "capital_rate": (_CAPITAL,),
    "shouting_rate": (_CAPITAL,) * 3,
    "exclamation_rate": (_EXCLAMATION,),
    "question_rate": (_QUESTION,),
    "punctuation_run_rate": (_EXCLAMATION | _QUESTION,) * 2,
    "masked_letter_rate": (_LETTER, _MASK, _LETTER),
    "masked_pair_rate": (_LETTER, _MASK, _MASK, _LETTER),
}

FEATURES = (
    "log_words",
    "top_weight",
    "log_weight_sum",
    *(
        f"{tier}_{metric}"
        for tier in _SEVERITY_THRESHOLDS
        for metric in ("density", "log_hits")
    ),
    "second_person_density",
    "second_person_proximity",
    "spaced_letter_rate",
    "stretched_letter_rate",
    *_PATTERNS,
)


def toxicity_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Build the ``FEATURES`` matrix, with one row per text. ``folds`` selects each text's lexicon weights."""
    words = deobfuscate_words(texts)
    n_words = np.maximum(words.counts, 1)
    weights = lexicon.word_weights(words, folds)
    hits = np.flatnonzero(weights)
    tier_hits = [
        np.bincount(words.text_no[hits], weights[hits] >= cutoff, len(texts))
        for cutoff in _SEVERITY_THRESHOLDS.values()
    ]
    pronoun_idx = np.flatnonzero(find_sorted(_SECOND_PERSON_WORDS, words.hashes) >= 0)
    is_single = words.sizes == 1
    is_spaced = (
        is_single[:-2]
        & is_single[1:-1]
        & is_single[2:]
        & (words.text_no[:-2] == words.text_no[2:])
    )
    columns = [
        np.log1p(words.counts),
        _max_per_text(words, hits, weights[hits]),
        np.log1p(words.per_text(weights**2)),
        *(
            column
            for count in tier_hits
            for column in (count / n_words, np.log1p(count))
        ),
        _count_runs_within_bounds(pronoun_idx, words.bounds) / n_words,
        _max_per_text(
            words,
            hits,
            weights[hits] / _nearest_word_distances(words, hits, pronoun_idx),
        ),
        _count_runs_within_bounds(np.flatnonzero(is_spaced), words.bounds) / n_words,
        *_character_rates(texts),
    ]
    return np.column_stack(columns)


def _max_per_text(words: Words, word_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    max_values = np.zeros(words.n_texts)
    np.maximum.at(max_values, words.text_no[word_idx], values)
    return max_values


def _nearest_word_distances(
    words: Words, word_idx: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each given word to the nearest target in its text, or infinity if none."""
    distances = np.full(len(word_idx), np.inf)
    for side in (-1, 0) if len(target_idx) else ():
        neighbour_idx = target_idx.take(
            np.searchsorted(target_idx, word_idx) + side, mode="clip"
        )
        is_same_text = words.text_no[neighbour_idx] == words.text_no[word_idx]
        np.minimum(
            distances,
            np.maximum(np.abs(neighbour_idx - word_idx), 1),
            out=distances,
            where=is_same_text,
        )
    return distances


def _count_runs_within_bounds(
    starts: np.ndarray, bounds: np.ndarray, width: int = 1
) -> np.ndarray:
    """Count the runs of length ``width`` that fit between each pair of adjacent bounds. ``starts`` must be sorted."""
    return np.maximum(
        np.searchsorted(starts, bounds[1:] - width + 1)
        - np.searchsorted(starts, bounds[:-1]),
        0,
    )


def _character_rates(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    flags = np.pad(translate(data, _BYTE_CLASS_FLAGS), (0, 3))
    is_stretched = (
        (data[:-2] == data[1:-1])
        & (data[:-2] == data[2:])
        & (flags[: len(data[2:])] & _LETTER > 0)
    )
    counts = [_count_runs_within_bounds(np.flatnonzero(is_stretched), offsets, 3)]
    for pattern in _PATTERNS.values():
        matches = [
            flags[shift : shift + len(data)] & flag > 0
            for shift, flag in enumerate(pattern)
        ]
        counts.append(
            _count_runs_within_bounds(
                np.flatnonzero(np.logical_and.reduce(matches)), offsets, len(pattern)
            )
        )
    return [count / np.maximum(np.diff(offsets), 1) for count in counts]

"""Vectorized word tokenization and hashing of text batches with NumPy, avoiding a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsignal.llm.common.arrays import sizes_to_offsets, ranges, run_starts
from pairsignal.llm.common.rows import text_or_empty
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough that a block's intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    for start, end in pairwise([*run_starts(offsets // size), len(texts)]):
        yield texts[start:end]


def make_blockwise_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes a text column block by block."""

    def text_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(block) for block in iter_text_blocks(texts)])

    return lambda text: F.arrow_udf(text_kernel, result_type)(text_or_empty(text))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def count_characters(texts: pa.Array, classes: Iterable[bytes]) -> np.ndarray:
    """Count each text's bytes by character class. The last column counts bytes that match no class."""
    classes = list(classes)
    table = bytearray([len(classes)] * 256)
    for class_idx, members in enumerate(classes):
        for byte in members:
            table[byte] = class_idx
    data, offsets = get_utf8_buffers(texts)
    width = len(classes) + 1
    flat_idx = np.repeat(np.arange(len(texts)) * width, np.diff(offsets)) + translate(
        data, table
    )
    return np.bincount(flat_idx, minlength=len(texts) * width).reshape(-1, width)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    values = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    if len(long_spans := np.flatnonzero(sizes > 8)):
        n_tail_chunks = (sizes[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_chunks)
        offsets = 8 * ranges(1, n_tail_chunks)
        tail_chunks = (
            uint64_view[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offsets, 8)]
        )
        values[long_spans] += np.add.reduceat(
            mix64(tail_chunks + offsets.astype(np.uint64) * _STEP),
            sizes_to_offsets(n_tail_chunks)[:-1],
        )
    return mix64(values)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of the given words, as computed by ``Words``."""
    return np.unique(Words(pa.array([" ".join(words)])).hashes)


class Words:
    """A batch of texts tokenized into lowercase words: runs of letters and digits in any script.

    Word ``i`` starts at ``data[starts[i]]``, is ``sizes[i]`` bytes long and belongs to text ``text_no[i]``.
    Text ``t`` contains the words in the range ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.n_texts = len(texts)
        self.data, text_offsets = get_utf8_buffers(pc.utf8_lower(texts))
        is_word_byte = _word_byte_mask(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.sizes = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(self.n_texts), self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.sizes)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.text_no, values, self.n_texts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every word n-gram."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, n):
            hashes = hashes * _STEP + self.hashes[shift : shift + count]
        in_same_text = self.text_no[:count] == self.text_no[n - 1 :]
        return hashes[in_same_text], self.text_no[:count][in_same_text]


def hash_frequency_stats(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    text_bits = n_texts.bit_length()
    keys = np.sort(text_idx.astype(np.uint64) << 64 - text_bits | hashes >> text_bits)
    starts = run_starts(keys)
    run_text_idx = (keys[starts] >> 64 - text_bits).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, np.diff(starts, append=len(keys)))
    return np.bincount(run_text_idx, minlength=n_texts), max_counts


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = translate(data, _WORD_BYTE_TABLE).view(bool)
    # Non-ASCII word separators: the symbols and spaces in Latin-1 (lead byte C2) and U+2000 to U+2FFF (E2).
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
            False
        )
    return is_word_byte

"""Tokenise documents and split the token ids into pieces that fit the maximum sequence length."""

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pairsignal.llm.common.arrays import sizes_to_offsets, ranges
from pairsignal.llm.common.rows import text_or_empty
from pairsignal.llm.common.words import iter_text_blocks, translate, get_utf8_buffers
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TOKENS = 1024
# Block size for dictionary encoding. Each distinct word is tokenised once per block.
DICTIONARY_BYTES = 48 << 20
_WORDS_PER_CALL = 512
# Flags bytes that cannot start whitespace (ASCII or Unicode) or a special token.
_WORD_START_TABLE = bytes(
    byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)
)

Encoded = tuple[np.ndarray, np.ndarray]
"""The concatenated token ids of consecutive texts, and the offsets that delimit each text."""


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and return one row per piece.

    The output has the id column, a zero-based ``piece``, ``start``, ``length``, and ``ids`` as little-endian uint32.
    Each text is encoded in full and followed by ``end_id``; a null or empty text yields only ``end_id``. Documents
    longer than ``max_tokens`` are split into pieces of that length, of which the first may be shorter. Every row
    is processed independently, even if its id is null or duplicated. Other columns are ignored.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist where the job is submitted.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(id_col, text_or_empty(text_col)).toDF("id", "text")
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    tokenize = partial(
        _tokenize_batches, definition=definition, end_id=end_id, max_tokens=max_tokens
    )
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("id", id_col)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(definition)
        doc_ids = batch["id"]
        for texts in iter_text_blocks(batch["text"], DICTIONARY_BYTES):
            for ids, offsets in encoder.encode(texts):
                yield _split_into_pieces(
                    doc_ids,
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                doc_ids = doc_ids[len(offsets) - 1 :]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = ranges(0, n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(4 * (end - start))),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_idx), buffers).cast(
        pa.binary()
    )
    columns = {
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": packed_ids,
    }
    return pa.record_batch({"id": doc_ids.take(doc_idx), **columns})


class _Encoder:
    """Tokenizer wrapper. Byte-level tokenizers never merge across words, so they encode each distinct word once."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _is_byte_level(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[Encoded]:
        """Yield token ids and offsets for each block of texts."""
        return (
            map(self._encode_whole, iter_text_blocks(texts))
            if self._token_bytes is None
            else self._encode_words(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        ids = [
            row.ids
            for row in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            np.array([len(row) for row in ids])
        )

    def _encode_words(self, texts: pa.Array) -> Iterator[Encoded]:
        blocks, offsets_by_block = zip(*map(_split_words, iter_text_blocks(texts)))
        dict_encoded = pc.dictionary_encode(pa.chunked_array(blocks))
        if not len(dict_encoded):
            yield np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
            return
        ids, word_offsets = self._encode_each(dict_encoded.chunk(0).dictionary)
        indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        for text_offsets in offsets_by_block:
            block_indices = indices[: text_offsets[-1]].to_numpy()
            indices = indices[text_offsets[-1] :]
            sizes = word_offsets[block_indices + 1] - word_offsets[block_indices]
            yield ids[ranges(word_offsets[block_indices], sizes)], sizes_to_offsets(
                sizes
            )[text_offsets]

    def _encode_each(self, words: pa.Array) -> Encoded:
        id_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_batches)
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), get_utf8_buffers(words)[1]
        )


def _is_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and no split can affect an added token."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        not config["normalizer"]
        and all(
            (config["pre_tokenizer"] or {}).get(key) == value
            for key, value in expected.items()
        )
        and not any(
            map(
                config["model"].get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and all(
            re.fullmatch(r"<[\w|/<>]*", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at a subset of the byte-level regex boundaries. Return the words and each text's word offsets."""
    data, offsets = get_utf8_buffers(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = translate(after, _WORD_START_TABLE).view(bool) & ~is_boundary[1:-1]
    is_boundary[:-2] |= precedes_word & ((before == ord(" ")) | (before == ord("\n")))
    is_boundary[1:-1] |= precedes_word & (before == ord("\n"))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)

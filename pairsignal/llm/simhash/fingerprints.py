"""64-bit SimHash fingerprints of word shingles (Charikar 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from pairsignal.llm.common.words import make_blockwise_udf
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle, including duplicates,
    is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes. Text
    shorter than a shingle is treated as one shingle. Null text or text with no words has fingerprint 0.
    """
    return make_blockwise_udf(
        partial(_compute_fingerprints, width=shingle_words), "long"
    )(text)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(*(words[shift:] for shift in range(min(width, len(words))))),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8"
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits, axis=1).view("<i8").ravel())

"""Incremental multi-index hashing (Norouzi, Punjani and Fleet 2012) over one shard of binary codes."""

from itertools import count

import numpy as np

from pairsignal.llm.common.arrays import sizes_to_offsets, ranges
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)


class MultiIndex:
    """Hamming-distance index over binary codes, given as the rows of a byte matrix.

    Codes are split into m segments, each with a lookup table from segment value to row indices. A segment has
    about log2(rows) bits, so each bucket holds about one row.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        n_bits = 8 * codes.shape[1]
        self._segments = np.array_split(
            np.arange(n_bits), -(-n_bits // max(len(codes).bit_length(), 4))
        )
        self._tables = [
            (
                np.argsort(values).astype(np.int32),
                sizes_to_offsets(np.bincount(values, minlength=1 << len(segment))),
            )
            for segment, values in zip(self._segments, self.segment_values(codes))
        ]
        self._flips = {
            width: _bit_masks_by_radius(width)
            for width in set(map(len, self._segments))
        }
        self._is_verified = np.zeros(len(codes), bool)

    def segment_values(self, codes: np.ndarray) -> np.ndarray:
        """Return the integer segment values as a matrix of shape (n_segments, n_codes)."""
        values = np.zeros((len(self._segments), len(codes)), np.int32)
        for value, segment in zip(values, self._segments):
            for bit in segment.tolist():
                value[:] = value << 1 | codes[:, bit // 8] >> 7 - bit % 8 & 1
        return values

    def nearest(
        self, query_code: np.ndarray, query_values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ``k`` nearest row indices, their distances and the number of candidates verified.

        Ties are broken by the lower row index. Each step increases one segment's search radius by one bit. A
        code not found after step s (zero-based) differs in every segment by more than that segment's radius,
        and so by more than s bits overall. The search stops once the kth verified distance is at most s.
        """
        n_rows = len(self._codes)
        top_k, verified = np.empty(0, np.int64), []
        for step in count():
            radius, segment = divmod(step, len(self._segments))
            rows, offsets = self._tables[segment]
            probes = (
                query_values[segment]
                ^ self._flips[len(self._segments[segment])][radius]
            )
            candidates = rows[
                ranges(offsets[probes], offsets[probes + 1] - offsets[probes])
            ]
            verified.append(candidates := candidates[~self._is_verified[candidates]])
            self._is_verified[candidates] = True
            distances = np.bitwise_count(self._codes[candidates] ^ query_code).sum(
                axis=1, dtype=np.int64
            )
            top_k = np.sort(np.concatenate([top_k, distances * n_rows + candidates]))[
                :k
            ]
            if len(top_k) == n_rows or len(top_k) == k and top_k[-1] // n_rows <= step:
                break
        self._is_verified[verified_rows := np.concatenate(verified)] = False
        return top_k % n_rows, top_k // n_rows, len(verified_rows)


def _bit_masks_by_radius(width: int) -> list[np.ndarray]:
    """Return all masks of ``width`` bits, grouped by popcount."""
    popcounts = np.bitwise_count(np.arange(1 << width, dtype=np.int32))
    return np.split(
        np.argsort(popcounts, stable=True).astype(np.int32),
        sizes_to_offsets(np.bincount(popcounts))[1:-1],
    )

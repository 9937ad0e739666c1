"""Fit and search a latent semantic space using a distributed randomised SVD (Halko, Martinsson and Tropp 2011)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsignal.llm.common.arrays import run_starts, sum_over_partitions
from pairsignal.llm.common.words import iter_text_blocks
from pairsignal.llm.decontamination.passages import (
    HALF_WORDS,
    N_TERMS,
    Passages,
    tfidf_norms,
)
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

OVERSAMPLING = 8
_ROWS_PER_STEP = 512


@dataclass(frozen=True)
class LatentSpace:
    """A latent space where ``basis[row_of[term]]`` is the term's row of the right singular vectors. Row 0 is zero."""

    idf: np.ndarray
    row_of: np.ndarray
    basis: np.ndarray

    def row_weights(self) -> np.ndarray:
        """Return the IDF of the term for each basis row."""
        weights = np.zeros(len(self.basis), np.float32)
        weights[self.row_of] = self.idf
        return weights

    def weighted_basis(self) -> np.ndarray:
        """Return the IDF-weighted basis: each row is one term occurrence's contribution to a latent vector."""
        return self.basis * self.row_weights()[:, None]


def randomised_svd(
    passages: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    n_passes: int = 2,
    seed: int = 42,
) -> tuple[LatentSpace, np.ndarray]:
    """Compute the leading right singular vectors and singular values of a TF-IDF matrix A.

    Each row of ``passages`` holds either the ``terms`` of one row of A or a ``text`` whose passages are all rows of
    A, plus their ``weight`` (squared norm). The columns of A are the ``vocabulary``. In each pass the executors
    multiply A^T A by a tall-skinny matrix, which is initially random. The driver factorises only these tall-skinny
    matrices, whose size is independent of the number of passages.
    """
    term_to_row = np.zeros(N_TERMS, np.int32)
    term_to_row[vocabulary] = 1 + np.arange(len(vocabulary))
    product = np.random.default_rng(seed).standard_normal(
        (1 + len(vocabulary), rank + OVERSAMPLING)
    )
    for _ in range(n_passes):
        q = np.pad(np.linalg.qr(product[1:])[0], ((1, 0), (0, 0))).astype(np.float32)
        product = sum_over_partitions(
            passages, partial(_gram_product, LatentSpace(idf, term_to_row, q)), q.shape
        )
    eigenvalues, eigenvectors = np.linalg.eigh(q.T @ product)
    top_idx = np.argsort(-eigenvalues)[:rank]
    basis = (q @ eigenvectors[:, top_idx]).astype(np.float32)
    return LatentSpace(idf, term_to_row, basis), np.sqrt(eigenvalues[top_idx].clip(0))


def _gram_product(space: LatentSpace, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Multiply A^T A by the basis. A half shared by two passages is multiplied only once in each direction."""
    vectors = space.weighted_basis()
    total = np.zeros(space.basis.shape)
    for half_terms, first_half, weights in _iter_weighted_halves(batches):
        rows = space.row_of[half_terms]
        scales = (
            weights
            / tfidf_norms(
                np.hstack([half_terms[first_half], half_terms[first_half + 1]]),
                space.idf,
            )
            ** 2
        )
        pair_scales = np.zeros((len(rows) - 1, 1), np.float32)
        pair_scales[first_half, 0] = scales
        half_vectors = _sum_rows(vectors, rows)
        projected = (half_vectors[:-1] + half_vectors[1:]) * pair_scales
        half_vectors[:-1], half_vectors[-1] = projected, 0
        half_vectors[1:] += projected
        flat_idx = np.flatnonzero(rows > 0)
        packed_keys = np.sort(
            rows.ravel()[flat_idx].astype(np.int64) << 32 | flat_idx // HALF_WORDS
        )
        _scatter_add(total, packed_keys >> 32, half_vectors, packed_keys & 0xFFFFFFFF)
    return (total * space.row_weights()[:, None]).astype(np.float32)


def _iter_weighted_halves(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of half-passage terms, with each passage's first-half index and weight."""
    for batch in filter(len, batches):
        weights = batch["weight"].to_numpy()
        if "terms" in batch.schema.names:
            yield batch["terms"].flatten().to_numpy().reshape(
                -1, HALF_WORDS
            ), 2 * np.arange(len(batch)), weights
            continue
        for block in iter_text_blocks(batch["text"]):
            if len(passages := Passages(block)):
                yield passages.half_terms, passages.first_half, weights[
                    passages.text_no
                ]
            weights = weights[len(block) :]


def _sum_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    sums = np.zeros((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(indices), _ROWS_PER_STEP):
        chunk_sums = sums[start : start + _ROWS_PER_STEP]
        for column in indices[start : start + _ROWS_PER_STEP].T:
            chunk_sums += vectors.take(column, axis=0)
    return sums


def _scatter_add(
    total: np.ndarray, rows: np.ndarray, vectors: np.ndarray, indices: np.ndarray
) -> None:
    """Add ``vectors[indices]`` to the sorted ``rows`` of ``total`` in place, batching runs of equal length."""
    starts = run_starts(rows)
    sizes = np.diff(starts, append=len(rows))
    for size in np.unique(sizes):
        batch_starts = starts[sizes == size]
        total[rows[batch_starts]] += vectors.take(
            indices[batch_starts + np.arange(size)[:, None]], axis=0
        ).sum(axis=0)


class CosineSearch:
    """Cosine similarity search against a set of target passages in a latent space.

    Each latent dot product is divided by the fraction of the target's squared norm that the projection retains.
    This estimates the TF-IDF dot product and gives an exact copy a cosine of 1 at any rank.
    """

    def __init__(self, space: LatentSpace, targets: Passages) -> None:
        self._idf = space.idf
        self._row_of = space.row_of
        self._vectors = space.weighted_basis()
        self._target_norms = tfidf_norms(targets.terms(), space.idf)
        latent = self._project(targets, slice(None))
        self._targets = (
            latent.T * self._target_norms / np.maximum((latent**2).sum(axis=1), 1e-12)
        )

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of passage indices, target indices and cosines for all pairs that reach ``min_cosine``.

        If a passage contains a low-norm target plus other text, their cosine is bounded by the ratio of their
        norms, so the threshold for that pair is scaled down by the same ratio.
        """
        for start in range(0, len(passages), _ROWS_PER_STEP):
            chunk = slice(start, start + _ROWS_PER_STEP)
            passage_norms = tfidf_norms(passages.terms(chunk), self._idf)
            scores = self._project(passages, chunk) @ self._targets
            is_candidate = (scores >= min_cosine * passage_norms[:, None]) | (
                scores >= min_cosine * self._target_norms
            )
            passage_idx, target_idx = np.divmod(
                np.flatnonzero(is_candidate), scores.shape[1]
            )
            yield start + passage_idx, target_idx, np.minimum(
                scores[passage_idx, target_idx] / passage_norms[passage_idx], 1
            )

    def _project(self, passages: Passages, chunk: slice) -> np.ndarray:
        """Project consecutive passages into the latent space. A half shared by two passages is projected once."""
        first_half = passages.first_half[chunk]
        half_vectors = _sum_rows(
            self._vectors,
            self._row_of[passages.half_terms[first_half[0] : first_half[-1] + 2]],
        )
        return (
            half_vectors[first_half - first_half[0]]
            + half_vectors[first_half - first_half[0] + 1]
        )

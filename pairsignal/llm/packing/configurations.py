"""Solve the bin packing configuration linear programme (LP) by column generation (Gilmore and Gomory 1961).

A configuration specifies how many items of each size go into one bin. The LP chooses how many bins use each
configuration, minimising the total number of bins while meeting the demand for every size.
"""

import numpy as np

# Stop once the optimality gap is provably below half a bin or this relative tolerance.
RELATIVE_GAP = 1e-4
MAX_PRICING_ROUNDS = 300
_TOLERANCE = 1e-7


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``len(sizes)`` configurations, one per row, and the fractional bin count for each."""
    items_per_bin = capacity // sizes
    basis = np.diag(items_per_bin)
    basis_inv = np.diag(1 / items_per_bin)
    # Perturb each demand by a different small amount, as equal demands can stall the simplex method on ties.
    perturbed_demands = demands + np.random.default_rng(0).uniform(
        0.5, 1, len(sizes)
    ) * max(1e-4, 1e-9 * demands.max())
    for _ in range(MAX_PRICING_ROUNDS):
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        n_bins = duals @ perturbed_demands
        if n_bins - n_bins / _matvec(candidates, duals).max() < max(
            0.5, RELATIVE_GAP * n_bins
        ):
            break
        _run_simplex_pivots(
            basis, basis_inv, perturbed_demands, np.vstack([basis, candidates])
        )
    return basis, np.maximum(_matvec(basis_inv, demands), 0)


def _run_simplex_pivots(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    demands: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Run revised simplex pivots in place.

    The candidate with the highest dual value enters the basis, and the minimum ratio test selects the leaving row.
    """
    candidate_idx, item_idx = np.nonzero(candidates)
    counts = candidates[candidate_idx, item_idx]
    duals = basis_inv.sum(axis=0)
    bin_counts = _matvec(basis_inv, demands)
    for _ in candidates:
        values = np.bincount(candidate_idx, counts * duals[item_idx])
        if values[entering := values.argmax()] < 1 + _TOLERANCE:
            return
        direction = _matvec(
            basis_inv[:, item_idx[candidate_idx == entering]],
            counts[candidate_idx == entering],
        )
        eligible = np.flatnonzero(direction > _TOLERANCE)
        nonzero = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        leaving = eligible[(bin_counts[eligible] / direction[eligible]).argmin()]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step_size = bin_counts[leaving] / direction[leaving]
        basis_inv[nonzero] -= np.outer(direction[nonzero], pivot_row)
        bin_counts -= step_size * direction
        duals -= (values[entering] - 1) * pivot_row
        basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
            candidates[entering],
            pivot_row,
            step_size,
        )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a single-threaded matrix-vector product. At this size, threading overhead dominates on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item_idx in np.flatnonzero(duals > _TOLERANCE):
        size = sizes[item_idx]
        for _ in range(capacity // size):
            improved = np.flatnonzero(
                (new_value := best_value[:-size] + duals[item_idx])
                > best_value[size:] + _TOLERANCE**2
            )
            best_value[size + improved], last_item[size + improved] = (
                new_value[improved],
                item_idx,
            )
    candidates = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        items = last_item[remaining_capacity[active_rows]]
        candidates[active_rows, items] += 1
        remaining_capacity[active_rows] -= sizes[items]
    return candidates

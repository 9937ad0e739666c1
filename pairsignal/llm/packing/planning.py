"""Build a bin packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker 1981).

Bins with identical contents are run-length encoded, so plan size and planning time depend on the bin
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from pairsignal.llm.packing.configurations import optimise_configurations

N_GROUPS = 512
# Pieces up to this fraction of the bin capacity are treated as small.
SMALL_PIECE_FRACTION = 1 / 4


class Run(NamedTuple):
    """A run of ``n_bins`` identical bins, each with remaining capacity ``room``.

    ``contents`` lists the pieces in each bin as ``(length, pieces per bin)`` pairs.
    """

    room: int
    n_bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def with_pieces(self, n_bins: int, length: int, pieces_per_bin: int) -> "Run":
        """Return a run of ``n_bins`` of these bins, each with ``pieces_per_bin`` more pieces of the given length."""
        return Run(
            self.room - length * pieces_per_bin,
            n_bins,
            (*self.contents, (length, pieces_per_bin)),
        )


def plan_bins(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = N_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> list[Run]:
    """Return a packing plan for ``counts[length]`` pieces of each length.

    Large pieces are sorted into ``n_groups`` groups of equal count and rounded up to their group's maximum length.
    The configuration LP is solved for these sizes, its solution is rounded down to whole bins, and the slots are
    filled with the actual lengths. Leftover large pieces, then small pieces, are packed by best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_share * capacity < length < capacity
    }
    remaining_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    runs = []
    if groups := linear_groups(large_counts, n_groups):
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in members) for members in groups.values()]
        )
        for configuration, n_bins in zip(
            *optimise_configurations(sizes, demands, capacity)
        ):
            new_runs = (
                [Run(capacity, whole_bins)]
                if (whole_bins := int(n_bins + 1e-6))
                else []
            )
            for size in np.repeat(sizes, configuration).tolist():
                new_runs = [
                    subrun
                    for run in new_runs
                    for subrun in _assign_group_pieces(run, groups[size])
                ]
            runs += [run for run in new_runs if run.contents]
        for length, count in (
            entry for members in groups.values() for entry in members
        ):
            remaining_counts[length] += count
    return best_fit_decreasing(runs, remaining_counts, capacity)


def linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's ``(length, count)`` members, keyed by rounded size. Groups with the same key are merged.

    If there are at most ``n_groups`` distinct lengths, each gets its own group and no rounding is applied.
    """
    group_size = -(-sum(counts.values()) // n_groups) if len(counts) > n_groups else 1
    groups, n_free_slots = {}, 0
    for length, count in sorted(counts.items(), reverse=True):
        if n_assigned := min(count, n_free_slots):
            groups[next(reversed(groups))].append((length, n_assigned))
        if count > n_assigned:
            groups[length] = deque([(length, count - n_assigned)])
        n_free_slots = (n_free_slots - count) % group_size
    return groups


def best_fit_decreasing(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each piece, longest first, to the fullest bin it fits in, opening a new bin if there is none."""
    runs = sorted(runs)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            run_idx = bisect_left(runs, (length,))
            run = runs.pop(run_idx) if run_idx < len(runs) else Run(capacity, count)
            pieces_per_bin = min(run.room // length, count)
            n_bins = min(run.n_bins, count // pieces_per_bin)
            insort(runs, run.with_pieces(n_bins, length, pieces_per_bin))
            if run.contents and run.n_bins > n_bins:
                insort(runs, run._replace(n_bins=run.n_bins - n_bins))
            count -= n_bins * pieces_per_bin
    return runs


def _assign_group_pieces(run: Run, members: deque[tuple[int, int]]) -> Iterator[Run]:
    """Assign one piece from ``members`` to each bin in the run, until the group is exhausted."""
    n_remaining = run.n_bins
    while n_remaining and members:
        length, count = members.popleft()
        if count > n_remaining:
            members.appendleft((length, count - n_remaining))
        yield run.with_pieces(n_assigned := min(count, n_remaining), length, 1)
        n_remaining -= n_assigned
    if n_remaining:
        yield run._replace(n_bins=n_remaining)

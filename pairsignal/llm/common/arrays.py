"""NumPy helpers for ragged data, and a distributed sum of arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_SLICE = 4096
_SLICE_SCHEMA = "start long, cells binary"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it isn't found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sum_over_partitions(
    df: DataFrame,
    add_up: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``add_up`` to each partition and sum the resulting arrays.

    The arrays are reduced slice by slice on the executors, so only the final sum is collected to the driver.
    """
    partial_sums = df.mapInArrow(partial(_compute_partial_sums, add_up), _SLICE_SCHEMA)
    repartitioned = partial_sums.repartition("start")
    total = np.zeros(shape).ravel()
    for start, cells in repartitioned.mapInArrow(_sum_slices, _SLICE_SCHEMA).collect():
        total[start : start + CELLS_PER_SLICE] = np.frombuffer(cells)
    return total.reshape(shape)


def _compute_partial_sums(
    add_up: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = add_up(batches).astype(float).ravel()
    slices = {
        start: cells[start : start + CELLS_PER_SLICE]
        for start in range(0, len(cells), CELLS_PER_SLICE)
    }
    yield _slices_to_batch(
        {start: values for start, values in slices.items() if values.any()}
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
            sums[start] = sums.get(start, 0) + np.frombuffer(cells.as_py())
    yield _slices_to_batch(sums)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([values.tobytes() for values in slices.values()], pa.binary())
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "cells": cells}
    )

"""Find all fingerprint pairs within a Hamming distance using a binary trie self-join.

The trie is traversed in pairs of nodes. Descending to children with different bits adds one mismatch, and a
pair is pruned as soon as its mismatches exceed the distance budget. The trie is partitioned into subtrees of
bounded size. The levels above them are traversed with a Spark join, and each remaining candidate pair of
subtrees is searched within a task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.arrays import run_starts
from pairsignal.session import register_pickle_by_value
from pairsignal.sources.scratch import materialize

register_pickle_by_value(__name__)

# Larger subtrees are replicated to fewer pairs; the upper bound keeps two tries within a task's memory.
MIN_SUBTREE_SIZE = 1 << 12
MAX_SUBTREE_SIZE = 1 << 20
# An oversized node is split into several subtrees, whose roots are at most this many levels deeper.
MAX_EXTRA_DEPTH = 12
NODE_PAIRS_PER_STEP = 1 << 15


def hamming_links(
    fingerprints: DataFrame, max_distance: int, subtree_size: int | None = None
) -> DataFrame:
    """Return each fingerprint pair (``low`` < ``high``) that differs in at most ``max_distance`` bits exactly once.

    ``fingerprints`` must be materialized, with distinct longs in its ``fingerprint`` column. No task holds more
    than two subtrees of ``subtree_size`` fingerprints, regardless of prefix skew.
    """
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    count = fingerprints.count()
    size = subtree_size or min(max(count // cores, MIN_SUBTREE_SIZE), MAX_SUBTREE_SIZE)
    top_depth = (count * 9 // 8 // size).bit_length()
    partitioned = fingerprints.select("fingerprint").repartitionByRange(
        count // (8 * size) + 1, "fingerprint"
    )
    subtree_rows = partitioned.sortWithinPartitions("fingerprint").mapInArrow(
        partial(_split_into_subtrees, top_depth=top_depth, size=size),
        "first long, depth int, leaves binary",
    )
    subtrees = materialize(subtree_rows)
    return (
        _find_subtree_pairs(subtrees, max_distance)
        .join(
            subtrees.selectExpr("first AS one", "leaves AS one_leaves").hint("merge"),
            "one",
        )
        .repartition(max(cores, 1 << top_depth), "other")
        .join(
            subtrees.selectExpr("first AS other", "leaves AS other_leaves").hint(
                "merge"
            ),
            "other",
        )
        .mapInArrow(partial(_join_subtrees, budget=max_distance), "low long, high long")
    )


def _find_subtree_pairs(subtrees: DataFrame, budget: int) -> DataFrame:
    """Pair each subtree with the subtrees under any prefix within ``budget`` mismatches of its root's prefix."""
    prefixes_expr = f"""aggregate(
        slice(sequence(63, 0), 1, depth),
        array(named_struct('node', 0L, 'errors', 0)),
        (nodes, place) -> filter(
            flatten(transform(nodes, n -> transform(array(0, 1), bit ->
                named_struct('node', shiftleft(n.node, 1) | bit, 'errors', n.errors + (bit ^ getbit(first, place)))))),
            n -> n.errors <= {budget}),
        nodes -> nodes.node)"""
    probes = subtrees.selectExpr(
        "first AS one", "depth", f"explode({prefixes_expr}) AS node"
    )
    ancestors = subtrees.selectExpr(
        "first AS other", "depth AS own_depth", "explode(sequence(0, depth)) AS depth"
    )
    ancestors = ancestors.withColumn(
        "node", F.expr("if(depth = 0, 0L, shiftrightunsigned(other, 64 - depth))")
    )
    # Subtrees at the same depth match in both directions. Deduplicate by hash order to distribute the pairs evenly.
    dedup_condition = "depth < own_depth OR (xxhash64(one, other), one) <= (xxhash64(other, one), other)"
    return (
        probes.join(ancestors, ["depth", "node"])
        .filter(dedup_condition)
        .select("one", "other")
    )


def _split_into_subtrees(
    batches: Iterable[pa.RecordBatch], top_depth: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted fingerprints by their ``top_depth``-bit prefix into subtrees of at most ``size`` leaves."""
    pending = np.empty(0, np.uint64)
    for batch in batches:
        pending = np.concatenate(
            [pending, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        nodes = np.split(pending, run_starts(pending >> 1 >> 63 - top_depth)[1:])
        *completed, pending = [
            node[start : start + size]
            for node in nodes
            for start in range(0, len(node), size)
        ]
        yield from (_subtree_to_batch(leaves, top_depth) for leaves in completed)
    if len(pending):
        yield _subtree_to_batch(pending, top_depth)


def _subtree_to_batch(leaves: np.ndarray, top_depth: int) -> pa.RecordBatch:
    leaves = np.sort(leaves)
    depth = min(
        64 - int(leaves[0] ^ leaves[-1]).bit_length(), top_depth + MAX_EXTRA_DEPTH
    )
    return pa.record_batch(
        {
            "first": leaves[:1].view(np.int64),
            "depth": np.array([depth], np.int32),
            "leaves": [leaves.tobytes()],
        }
    )


def _join_subtrees(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            trie_a, trie_b = (
                _Trie(batch[name][row].as_py())
                for name in ("one_leaves", "other_leaves")
            )
            for pairs in _find_leaf_pairs(
                trie_a, trie_b, batch["one"][row] == batch["other"][row], budget
            ):
                endpoints = np.array(pairs).view(np.int64)
                yield pa.record_batch(
                    {"low": endpoints.min(axis=0), "high": endpoints.max(axis=0)}
                )


class _Trie:
    """Path-compressed trie over sorted fingerprints. Leaves are numbered first, followed by internal nodes.

    Internal node ``i`` separates leaves ``i`` and ``i + 1``. For each node, ``path`` holds a fingerprint from
    its subtree, and ``open_bits`` masks the bits after the subtree's common prefix.
    """

    def __init__(self, packed_leaves: bytes) -> None:
        leaves = np.frombuffer(packed_leaves, np.uint64)
        n_leaves = len(leaves)
        suffix_masks = leaves[:-1] ^ leaves[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.path = np.concatenate([leaves, leaves[:-1]])
        self.open_bits = np.concatenate([np.zeros(n_leaves, np.uint64), suffix_masks])
        self.root = int(self.open_bits.argmax())
        # A node's parent is the deeper of the two internal nodes adjacent to its leaf range.
        nodes = np.delete(np.arange(len(self.path)), self.root)
        first = np.searchsorted(leaves, (self.path & ~self.open_bits)[nodes])
        last = np.searchsorted(leaves, (self.path | self.open_bits)[nodes], "right") - 1
        height = np.concatenate([[65], np.bitwise_count(suffix_masks), [65]])
        is_right = height[first] < height[last + 1]
        self.children = np.zeros((2, len(self.path)), np.int64)
        self.children[
            is_right.astype(int), n_leaves + np.where(is_right, first - 1, last)
        ] = nodes


def _find_leaf_pairs(
    trie_a: _Trie, trie_b: _Trie, is_self_join: bool, budget: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield leaf pairs that differ in at most ``budget`` bits, traversing node pairs depth-first in bounded batches."""
    stack = [(np.array([trie_a.root]), np.array([trie_b.root]))]
    while stack:
        a, b = stack.pop()
        path_a = trie_a.path[a]
        path_b = trie_b.path[b]
        mask_a = trie_a.open_bits[a]
        mask_b = trie_b.open_bits[b]
        suffix_mask = mask_a | mask_b
        is_candidate = np.bitwise_count((path_a ^ path_b) & ~suffix_mask) <= budget
        if is_self_join:
            is_candidate &= path_a & ~mask_a < path_b | mask_b
        if (is_match := is_candidate & (suffix_mask == 0)).any():
            yield path_a[is_match], path_b[is_match]
        # Expand the shallower node of each pair.
        expand_a = np.flatnonzero(is_candidate & (mask_a >= mask_b) & ~is_match)
        expand_b = np.flatnonzero(is_candidate & (mask_a < mask_b))
        next_a = np.concatenate(
            [*trie_a.children.take(a[expand_a], axis=1), a[expand_b], a[expand_b]]
        )
        next_b = np.concatenate(
            [b[expand_a], b[expand_a], *trie_b.children.take(b[expand_b], axis=1)]
        )
        for start in range(0, len(next_a), NODE_PAIRS_PER_STEP):
            chunk = slice(start, start + NODE_PAIRS_PER_STEP)
            stack.append((next_a[chunk], next_b[chunk]))

"""Connected components of many graphs at once, each of any size.

Edges always point from the ``high`` node to the ``low`` one. They are rewired by the alternating large-star
and small-star steps of Kiveris et al. (2014) until every component is a star rooted at its smallest node.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.session import register_pickle_by_value
from pairsignal.sources.parquet import write_table
from pairsignal.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)

register_pickle_by_value(__name__)

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    graph_col: str | None = None,
    links_per_chunk: int = LINKS_PER_CHUNK,
) -> DataFrame:
    """Return one row per ``node`` of each graph, with the smallest node connected to it as its ``component``.

    ``edges`` must be materialized, with ``low`` < ``high``. If it holds several graphs, ``graph_col`` names
    the column that identifies them. Each task first contracts its own edges in bounded chunks, which fully
    resolves small graphs and reduces the work on large ones.
    """
    if graph_col is None:
        coalesced = edges.selectExpr("0 AS graph", "low", "high").coalesce(
            edges.count() // links_per_chunk + 1
        )
        return _compute_components(coalesced, "graph", links_per_chunk).drop("graph")
    rebalanced = (
        edges.select(graph_col, "low", "high")
        .hint("rebalance", graph_col)
        .sortWithinPartitions(graph_col)
    )
    return _compute_components(rebalanced, graph_col, links_per_chunk)


def _compute_components(
    edges: DataFrame, graph_col: str, links_per_chunk: int
) -> DataFrame:
    folder = create_scratch_folder(edges.sparkSession)
    stars = write_table(
        edges.mapInArrow(partial(_contract_chunks, size=links_per_chunk), edges.schema),
        folder.path,
    )
    while not _is_star_forest(stars, graph_col):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        with short_lived_scratch():
            stars = write_table(
                _small_star(materialize(_large_star(stars, graph_col)), graph_col),
                folder.path,
            )
        previous_folder.remove()
    roots = stars.selectExpr(graph_col, "low AS node", "low AS component").distinct()
    return stars.selectExpr(graph_col, "high AS node", "low AS component").unionByName(
        roots
    )


def _is_star_forest(edges: DataFrame, graph_col: str) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        graph_col, "posexplode(array(low, high)) AS (is_high, node)"
    )
    degrees = endpoints.groupBy(graph_col, "node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").isEmpty()


def _find_min_neighbours(edges: DataFrame, graph_col: str) -> DataFrame:
    # Materialize because AQE splits skewed join partitions only when both sides are plain shuffles.
    return materialize(
        edges.groupBy(graph_col, "high").agg(F.expr("min(low) AS smallest"))
    )


def _large_star(edges: DataFrame, graph_col: str) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges, graph_col).withColumnRenamed(
        "high", "low"
    )
    joined = edges.join(min_neighbours, [graph_col, "low"], "left")
    return joined.selectExpr(
        graph_col, "coalesce(smallest, low) AS low", "high"
    ).distinct()


def _small_star(edges: DataFrame, graph_col: str) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, graph_col), [graph_col, "high"])
    return joined.selectExpr(
        graph_col, "smallest AS low", "if(low = smallest, high, low) AS high"
    ).distinct()


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= size:
            edges = pa.concat_batches(buffer)
            yield _contract_to_stars(edges[:size])
            buffer = [edges[size:]]
            n_buffered = n_buffered - size
    if n_buffered:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of edges with a star forest that has the same connected components."""
    graph, low, high = edges.columns
    graph_ids = pa.concat_arrays([graph, graph])
    node_ids = pa.concat_arrays([low, high])
    graph_rank, node_rank = (
        pc.rank(values, tiebreaker="dense").to_numpy()
        for values in (graph_ids, node_ids)
    )
    _, first_index, endpoints = np.unique(
        graph_rank << 32 | node_rank, return_index=True, return_inverse=True
    )
    nodes = np.arange(len(first_index))
    parent = nodes.copy()
    endpoints = endpoints.reshape(2, -1)
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(parent[parent] != parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
    leaves = first_index[parent != nodes]
    roots = first_index[parent[parent != nodes]]
    return pa.record_batch(
        [graph_ids.take(leaves), node_ids.take(roots), node_ids.take(leaves)],
        schema=edges.schema,
    )

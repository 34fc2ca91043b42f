"""Connected components for graphs with high-degree nodes or long paths.

Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count grows with the logarithm of the longest path.
Between iterations, each task also contracts the edges in its partition, which resolves short paths
immediately. The neighbours of a high-degree node are never collected: minima are aggregated and
then joined back.

An edge points from the larger ``node`` to the smaller ``root``.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup
from shelfmill.operators.relational import aggregate, project, union_by_name
from shelfmill.runtime import materialize

# A task contracts this many edges at a time, which bounds its memory.
EDGES_PER_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return each ``node`` that has an edge, with its component's ``root`` (lowest node) and ``size``.

    ``edges`` has the bigint columns ``node`` and ``root``, in either order.
    """
    stars, node_bytes = _run_until_converged(edges, edges_per_contraction)
    sizes = aggregate(stars, ["root"], size="count(*) + 1")
    members = lookup(stars, sizes, ["root"], spread_by=["node"], table_bytes=node_bytes)
    return union_by_name(members, project(sizes, "root", "size", node="root"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but without sizes or rows for the roots themselves."""
    return _run_until_converged(edges, EDGES_PER_CONTRACTION)[0]


def _run_until_converged(
    edges: DataFrame, edges_per_contraction: int
) -> tuple[DataFrame, int]:
    """Return the node-to-root edges and the estimated bytes of a table with one row per node."""
    contract = _make_edge_contractor(edges_per_contraction)
    edges = _normalize_edges(edges)
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = materialize(edges.mapInArrow(contract, "node bigint, root bigint"))
        n_edges, n_nodes, n_unconverged = _convergence_stats(edges)
        node_bytes = n_nodes * NUMERIC_ROW_BYTES
        if n_unconverged == 0:
            return edges, node_bytes
        relinked = _small_star(materialize(_large_star(edges, node_bytes)), node_bytes)
        # Larger partitions let each task contract more edges locally.
        edges = _normalize_edges(relinked).coalesce(
            max(n_cores, ceil(n_edges / edges_per_contraction))
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.where("node != root")
    return project(
        without_loops, node="greatest(node, root)", root="least(node, root)"
    ).distinct()


def _convergence_stats(edges: DataFrame) -> Row:
    """Count edges, nodes, and the nodes that are neither a pure root nor a leaf with one root."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (is_upper_end, id)")
    per_node = aggregate(
        endpoints, ["id"], degree="count(*)", n_roots="sum(is_upper_end)"
    )
    totals = aggregate(
        per_node,
        n_edges="sum(n_roots)",
        n_nodes="count(*)",
        n_unsettled="count_if(n_roots > 0 AND degree > 1)",
    )
    return totals.collect()[0]


def _large_star(edges: DataFrame, node_bytes: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = aggregate(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    joined = lookup(
        edges, min_roots, ["root"], "left", spread_by=["node"], table_bytes=node_bytes
    )
    return project(joined, "node", root="coalesce(lowest, root)")


def _small_star(edges: DataFrame, node_bytes: int) -> DataFrame:
    """Link each node and its smaller neighbours to the lowest of them."""
    min_roots = aggregate(edges, ["node"], lowest="min(root)")
    joined = lookup(
        edges, min_roots, ["node"], spread_by=["root"], table_bytes=node_bytes
    )
    return union_by_name(
        project(joined, node="root", root="lowest"),
        project(min_roots, "node", root="lowest"),
    )


def _make_edge_contractor(
    max_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that contracts edges in chunks of ``max_edges``.

    Each chunk is replaced by star graphs with the same connectivity.
    """

    def build_stars(edges: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while left.size:
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        roots = nodes[parent]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.table(batch)
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= max_edges:
                yield build_stars(buffer.slice(0, max_edges))
                buffer = buffer.slice(max_edges)
        if buffer is not None and buffer.num_rows:
            yield build_stars(buffer)

    return contract

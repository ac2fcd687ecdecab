"""Graph algorithms on edge lists with ``source`` and ``target`` columns.

A node's neighbours are never collected into one row. Messages are aggregated map-side, and the
joins that send them shuffle both sides, so Spark can split a high-degree node's skewed partition.
Progress is checkpointed to shared storage every few steps, so losing an executor costs at most
those steps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.functions.sql import to_aliased_columns
from tickertone.workspace import broadcast_if_small, materialize, write_intermediate

DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5

# Number of edges a task buffers in memory before contracting them.
LOCAL_EDGES = 1_000_000


def page_rank(edges: DataFrame, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Run PageRank for a fixed number of iterations, starting from uniform ranks.

    Returns ``node``, ``rank`` and ``in_degree``. Edges are deduplicated, and a null target only
    declares its source as a node. A dangling node's rank is distributed over all nodes, so the
    ranks sum to 1.

    Each rank is the sum of the node's incoming contributions plus a uniform base. The base is a
    scalar: the rank mass left after all contributions, divided by the number of nodes.
    """
    edges = materialize(edges.distinct())
    endpoints_expr = "stack(2, source, int(target IS NOT NULL), 0, target, 0, 1) AS (node, leaving, arriving)"
    degree_aggs = to_aliased_columns(
        out_degree="sum(leaving)", in_degree="sum(arriving)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_expr).dropna().groupBy("node").agg(*degree_aggs)
    )
    n_nodes = max(nodes.count(), 1)
    out_edges = (
        edges.dropna().selectExpr("source AS node", "target").join(nodes, "node")
    )
    weights = out_edges.selectExpr(
        "node", "target", f"{damping}D / out_degree AS share"
    )
    weights = write_intermediate(weights)
    base = 1 / n_nodes
    contribs = nodes.selectExpr("node", "0D AS amount").limit(0)
    for _ in range(iterations):
        messages = weights.join(contribs, "node", "left").groupBy(
            *to_aliased_columns(node="target")
        )
        contribs = materialize(
            messages.agg(*to_aliased_columns(amount=f"sum(({_rank(base)}) * share)"))
        )
        base = (1 - contribs.selectExpr("nvl(sum(amount), 0)").first()[0]) / n_nodes
    ranked = nodes.join(contribs, "node", "left")
    return ranked.selectExpr("node", f"{_rank(base)} AS rank", "in_degree")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges are first contracted within each partition. The large-star and small-star operations of
    Kiveris et al. (2014) then converge in a logarithmic number of steps, even for a path graph.
    """
    non_loop_edges = input_edges.filter("source <> target").select("source", "target")
    node_type = non_loop_edges.dtypes[0][1]
    edges = materialize(
        non_loop_edges.mapInArrow(
            _contract_partition, f"node {node_type}, root {node_type}"
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def build_star_edges(sources: pa.Array, targets: pa.Array) -> pa.RecordBatch:
    """Contract edges in memory into ``node``-to-``root`` edges with the same connectivity."""
    endpoints = pa.concat_arrays([sources, targets])
    nodes = endpoints.unique().sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low, high = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every reachable ``node`` and its minimum ``hops`` per ``origin`` in ``start_nodes``."""
    transitions_expr = (
        "stack(2, source, target, 1, target, target, 0) AS (node, target, cost)"
    )
    transitions = broadcast_if_small(
        materialize(edges.selectExpr(transitions_expr).distinct())
    )
    visited = frontier = materialize(
        start_nodes.selectExpr("origin", "node", "0 AS hops")
    )
    depth = 0
    while not frontier.isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            messages = frontier.join(transitions, "node").groupBy(
                "origin", *to_aliased_columns(node="target")
            )
            frontier = messages.agg(*to_aliased_columns(hops="min(hops + cost)"))
        candidates = visited.unionByName(frontier).groupBy("origin", "node")
        visited = materialize(candidates.agg(*to_aliased_columns(hops="min(hops)")))
        depth += STEPS_PER_CHECKPOINT
        frontier = visited.filter(f"hops = {depth}")
    return visited


def _rank(base: float) -> str:
    return f"{base!r}D + nvl(amount, 0)"


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.num_rows for buffered_batch in buffer) >= LOCAL_EDGES:
            yield _star_edges_from_batches(buffer)
            buffer = []
    if buffer:
        yield _star_edges_from_batches(buffer)


def _star_edges_from_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return build_star_edges(*pa.concat_batches(batches).columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    with_min_root = edges.join(
        _min_root_per_node(edges).toDF("root", "lowest"), "root", "left"
    )
    return materialize(
        with_min_root.selectExpr("node", "nvl(lowest, root) AS root").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = edges.join(_min_root_per_node(edges), "node")
    new_edges = with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return materialize(new_edges.distinct())


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return write_intermediate(
        edges.groupBy("node").agg(*to_aliased_columns(lowest="min(root)"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        *to_aliased_columns(has_root="any(has_root)", degree="count(*)")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()

"""Distributed connected components for graphs with integer node IDs.

Two steps alternate until the graph is a star forest (based on Kiveris et al., "Connected components
in MapReduce and beyond", 2014). Each task contracts its local edges, then pointer jumping replaces
each edge's smaller endpoint with that endpoint's smallest neighbour. Edges are partitioned only by
their larger endpoint, so the centre of a large star causes no skew, and the edge count never grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregated
from tallyhouse.session import IterationCheckpointer

EDGE_SCHEMA = "node long, root long"

_EDGES_AT_ONCE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` must have the same two columns, with ``node > root`` in every row.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges)
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        edges = checkpointer.advance(
            partitioned_edges.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        min_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        edges = join_aggregated(edges, min_roots, ["root"], "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of two-column edge arrays into star graphs, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        if num_edges >= _EDGES_AT_ONCE:
            yield _to_star_edges(np.concatenate(buffer))
            # Carry over the last edge to link the stars of a node whose edges span both batches.
            buffer, num_edges = [buffer[-1][-1:]], 0
        if len(edges):
            buffer.append(edges)
            num_edges += len(edges)
    if num_edges:
        yield _to_star_edges(np.concatenate(buffer))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(np.column_stack(batch.columns) for batch in batches)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    roots = nodes[parent]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    is_unconverged = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("open"))
        .filter("open")
        .isEmpty()
    )

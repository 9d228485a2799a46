"""Connected components of a graph given as an edge list.

Each iteration of the large-star and small-star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) shortens every path by a constant factor. Both use aggregations and
joins, so a high-degree node's neighbours are never collected in one task. Between iterations, each
partition's edges are contracted locally, which saves most iterations when components are small.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import aliased_columns
from larder.operators.joins import skew_join
from larder.operators.shipping import register_module_by_value
from larder.workspace import materialize

register_module_by_value(__name__)

# At the default Arrow batch size, a task buffers at most one million edges.
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) pairs, where root is the minimum node ID in the component.

    ``edges`` must have two bigint columns. Roots and isolated nodes get no row of their own.
    """
    current_edges = _canonicalize_edges(edges)
    while True:
        current_edges = materialize(
            current_edges.mapInArrow(_contract_partition, "node bigint, root bigint"),
            "links",
        )
        if _is_star_forest(current_edges):
            return current_edges.distinct()
        current_edges = _small_star(materialize(_large_star(current_edges), "links"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a <> b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        *aliased_columns(lowest="least(node, min(root))")
    )
    return skew_join(edges, min_neighbors, ["node"], "inner", spread_by="root")


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    return _canonicalize_edges(
        _with_min_neighbor(symmetric_edges)
        .filter("root > node")
        .select("root", "lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _canonicalize_edges(
        _with_min_neighbor(edges).selectExpr("IF(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    root_assignments = edges.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        root_assignments.groupBy("node")
        .agg(*aliased_columns(torn="min(root) <> max(root)"))
        .filter("torn")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    while buffered := list(islice(edge_arrays, _MAX_BUFFERED_BATCHES)):
        yield _contract_edges(buffered)


def _contract_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Run union-find on the given edges and link each non-root node to the minimum node in its local component."""
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_root_mask = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )

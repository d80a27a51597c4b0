"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size rather than with its diameter.
Each step is an aggregation and a join, so no node's adjacency list is ever collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.joins import lookup_join
from postsift.session import checkpoint, written


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node; a root is its component's smallest node.

    ``edge_list`` has two columns, the endpoints of each edge.
    """
    endpoints = edge_list.toDF("high", "low")
    edges = checkpoint(
        endpoints.mapInArrow(
            _contract_local_components, endpoints.schema.toNullable()
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = written(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "root")


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find each node's root in memory, within a task. Each column of ``edges`` is one edge."""
    roots = np.arange(n_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with stars that connect the same nodes, before any shuffle."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        edges = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        roots = find_component_roots(len(nodes), edges)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(roots[non_roots])}
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one edge, outgoing) or a root (only incoming edges)."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("degree")
    )
    return degrees.filter("out > 0 AND degree > 1").isEmpty()

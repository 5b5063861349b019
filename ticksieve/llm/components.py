"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ticksieve.llm.salting import Hubs
from ticksieve.llm.scratch import Materializer
from ticksieve.llm.tasks import Columns, map_batches

_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable via edges ``a``-``b``.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), which need O(log^2 n) rounds and never collect a node's
    adjacency list. Before each round, every task merges the components within its own partition.
    """
    stars = edges.select(col("a").alias("node"), col("b").alias("component"))
    while True:
        stars = materializer(
            map_batches(stars, _merge_local_components, "node long, component long")
        )
        if _is_star_forest(stars):
            return stars
        stars = _small_star(
            materializer(_large_star(stars, materializer)), materializer
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select("node", lit(1).alias("up")).union(
        edges.select("component", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), count("*").alias("edges")
    )
    return degrees.where("parents > 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materializer(
        edges.groupBy("node").agg(F.min("component").alias("lowest"))
    )
    parent_lookup = min_neighbours.withColumnRenamed("node", "component")
    joined = Hubs.of(edges, "node", "component").join(
        edges, parent_lookup, ["component"], "left"
    )
    return joined.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them.

    The join key is not skewed: a node has at most one smaller neighbour per chunk processed by
    ``_merge_local_components``.
    """
    min_neighbours = materializer(
        edges.groupBy("node").agg(F.min("component").alias("lowest"))
    )
    neighbour_edges = (
        edges.join(min_neighbours, "node")
        .where("component != lowest")
        .select("component", "lowest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "component").distinct()


def _merge_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= _EDGES_PER_CHUNK:
            yield _compute_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _compute_star_edges(np.hstack(buffer))


def _compute_star_edges(edges: np.ndarray) -> Columns:
    """Return an edge from each non-root node to the smallest node reachable via ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return {"node": nodes[is_child], "component": nodes[parents[is_child]]}

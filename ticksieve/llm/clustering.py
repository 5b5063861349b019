"""Exact k-means over embeddings, where each iteration rescans only vectors that may change cluster.

Vectors are integers, so the result is independent of partitioning. They are packed into small
blocks, each with its own heaps (see ``gap_heaps``), and are never shuffled. Each iteration reads
the blocks from shared storage and writes them back, so losing an executor costs only one task.
Centroid sums are updated incrementally, using only the vectors that changed cluster.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    forall,
    inline,
    lit,
    sha2,
    size,
    transform,
    when,
)

from ticksieve.functions.numbers import is_finite
from ticksieve.llm import gap_heaps
from ticksieve.llm.gap_heaps import Centroids, Heaps
from ticksieve.llm.scratch import materialize, workspace
from ticksieve.llm.tasks import Columns, map_batches

# Centroids are collected to the driver and sent to every task, so their total size is capped.
MAX_CENTROID_COMPONENTS = 2**22
# Approximate number of elements in a block, and in its matrix of distances to all centroids.
BLOCK_COMPONENTS = 2**18

_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"
# ``changes`` holds deltas to the flattened matrix of per-cluster component sums and counts.
_BLOCK_SCHEMA = (
    "ids array<long>, vectors binary, component_bytes int, heaps array<array<long>>,"
    " rescanned long, changes array<struct<cell: long, amount: decimal(28, 0)>>"
)


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, and each vector's ``vec_id``, ``cluster`` and squared ``distance``.

    ``rescanned`` is the number of vectors compared with the centroids in each iteration.
    """

    centroids: list[list[int]]
    assignments: DataFrame
    rescanned: list[int]

    def inertias(self) -> list[int | None]:
        """Return each cluster's sum of squared distances, or None if any of its distances is null."""
        total = F.sum(col("distance").cast("decimal(28, 0)"))
        total_or_null = when(count("distance") == count("*"), total)
        inertia_by_cluster = dict(
            self.assignments.groupBy("cluster").agg(total_or_null).collect()
        )
        ordered_inertias = (
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        )
        return [
            None if inertia is None else int(inertia) for inertia in ordered_inertias
        ]


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings are dropped if they are null, don't have exactly ``dimensions`` components, or contain
    a null or non-finite component. Products that overflow saturate at the 64-bit integer limits.
    """
    embedding = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.where(
        (size(embedding) == dimensions) & forall(embedding, is_finite)
    )
    vector = transform(embedding, lambda component: floor(component * scale))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, seed: int = 0
) -> Clustering:
    """Run ``rounds`` iterations of Lloyd's algorithm on ``quantize`` output, then a final assignment.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    that order; null ids sort last, and duplicate ids sort by vector. Fewer than ``k`` vectors give
    fewer clusters, and empty input gives none. Each vector is assigned to its nearest centroid, with
    ties going to the lowest index. Each centroid moves to the floored mean of its vectors, or is
    unchanged if it has none. Duplicate rows each count, and other columns are ignored. Arithmetic is
    exact at any magnitude, but a distance that overflows 64 bits is reported as null.
    """
    spark = vectors.sparkSession
    blocks = vectors.select("vec_id", "vector")
    initial_points = _init_centroids(blocks, k, seed)
    if not len(initial_points):
        return Clustering([], spark.createDataFrame([], _ASSIGNMENT_SCHEMA), [])
    centroids = Centroids.start(initial_points)
    rescanned = []
    sums = np.zeros((len(initial_points), initial_points.shape[1] + 1), object)
    with ExitStack() as workspace_stack:
        for _ in range(rounds):
            with workspace_stack.pop_all():
                materializer = workspace_stack.enter_context(workspace(spark, "heaps"))
                blocks = materializer(
                    map_batches(
                        blocks,
                        partial(_run_iteration, centroids=centroids),
                        _BLOCK_SCHEMA,
                    )
                )
            rescanned.append(blocks.agg(F.sum("rescanned")).first()[0])
            deltas = blocks.select(inline("changes")).groupBy("cell").sum("amount")
            for flat_index, delta in deltas.collect():
                sums.flat[flat_index] += int(delta)
            centroids = centroids.moved_to(_compute_centroids(sums, centroids.points))
        assignments = map_batches(
            blocks, partial(_assign_clusters, centroids=centroids), _ASSIGNMENT_SCHEMA
        )
        return Clustering(
            centroids.points.tolist(), materialize(assignments, "clusters"), rescanned
        )


def _init_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    for (dimensions,) in vectors.select(size("vector")).take(1):
        if not 0 < k * dimensions <= MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"the centroids must have 1 to {MAX_CENTROID_COMPONENTS} components"
            )
    sampled = vectors.orderBy(sample_hash.asc_nulls_last(), "vector").limit(k)
    return np.array([row.vector for row in sampled.collect()], np.int64)


def _compute_centroids(sums: np.ndarray, previous_points: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    return np.where(
        counts > 0, sums[:, :-1] // np.maximum(counts, 1), previous_points
    ).astype(np.int64)


@dataclass(frozen=True)
class _VectorBlock:
    ids: pa.Array
    vectors: np.ndarray
    heaps: Heaps

    def reassign(
        self, centroids: Centroids
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reassign expired vectors, and return them with their old (initially -1) and new clusters."""
        if any(self.heaps):
            indices, old_clusters = gap_heaps.pop_expired(self.heaps, centroids)
        else:
            indices = np.arange(len(self.ids))
            old_clusters = np.full(len(self.ids), -1)
        expired = self.vectors[indices]
        return (
            expired,
            old_clusters,
            gap_heaps.assign_to_nearest(self.heaps, indices, expired, centroids),
        )


def _blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[_VectorBlock]:
    """Deserialize the previous iteration's blocks, or build them from raw vectors in the first."""
    k, dimensions = centroids.points.shape
    block_size = min(
        max(BLOCK_COMPONENTS // max(k, dimensions), 1), gap_heaps.MAX_BLOCK_VECTORS
    )
    for batch in batches:
        if "heaps" in batch.schema.names:
            for ids, data, component_bytes, heaps in zip(*batch.columns[:4]):
                vectors = np.frombuffer(
                    data.as_buffer(), f"<i{component_bytes.as_py()}"
                )
                heap_entries = [
                    heap.values.to_numpy().tolist() for heap in heaps.values
                ]
                yield _VectorBlock(
                    ids.values, vectors.reshape(-1, dimensions), heap_entries
                )
            continue
        if (pc.list_value_length(batch["vector"]).to_numpy() != dimensions).any():
            raise ValueError(f"all vectors must have {dimensions} components")
        for chunk in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            vectors = chunk["vector"].flatten().to_numpy().reshape(-1, dimensions)
            min_dtype = np.min_scalar_type(
                -min(gap_heaps.max_abs_component(vectors) + 1, 2**63)
            )
            yield _VectorBlock(
                chunk["vec_id"], vectors.astype(min_dtype), [[] for _ in range(k)]
            )


def _run_iteration(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[Columns]:
    for block in _blocks(batches, centroids):
        expired, old_clusters, new_clusters = block.reassign(centroids)
        changed = old_clusters != new_clusters
        yield {
            "ids": pa.ListArray.from_arrays([0, len(block.ids)], block.ids),
            "vectors": [block.vectors.tobytes()],
            "component_bytes": [block.vectors.itemsize],
            "heaps": [block.heaps],
            "rescanned": [len(expired)],
            "changes": [
                _compute_cluster_deltas(
                    expired[changed],
                    old_clusters[changed],
                    new_clusters[changed],
                    len(block.heaps),
                )
            ],
        }


def _compute_cluster_deltas(
    vectors: np.ndarray, old_clusters: np.ndarray, new_clusters: np.ndarray, k: int
) -> list[tuple]:
    dtype = (
        np.int64
        if gap_heaps.max_abs_component(vectors) * len(vectors) < 2**63
        else object
    )
    vectors_with_count = np.column_stack(
        [vectors.astype(dtype), np.ones(len(vectors), dtype)]
    )
    # The extra row absorbs subtractions for previously unassigned vectors (cluster -1).
    deltas = np.zeros((k + 1, vectors_with_count.shape[1]), dtype)
    np.add.at(deltas, new_clusters, vectors_with_count)
    np.subtract.at(deltas, old_clusters, vectors_with_count)
    flat_indices = np.flatnonzero(deltas[:k])
    return list(zip(flat_indices.tolist(), deltas.flat[flat_indices].tolist()))


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[Columns]:
    for block in _blocks(batches, centroids):
        block.reassign(centroids)
        indices, clusters = gap_heaps.get_assignments(block.heaps)
        squared_distances = gap_heaps.paired_squared_distances(
            block.vectors[indices], centroids.points[clusters]
        )
        if squared_distances.dtype == object:
            squared_distances = [
                distance if distance < 2**63 else None for distance in squared_distances
            ]
        yield {
            "vec_id": block.ids.take(indices),
            "cluster": clusters,
            "distance": squared_distances,
        }

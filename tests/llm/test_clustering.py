import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import sort_rows
from ticksieve.llm import clustering, gap_heaps, queries
from ticksieve.llm.clustering import cluster_vectors, quantize


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    sq_distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return sq_distances.index(min(sq_distances)), min(sq_distances)


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int
) -> tuple[list, list]:
    """Run brute-force k-means; return the centroids and each row's id, cluster and distance."""

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(rounds):
        labels = [nearest(vector, centroids)[0] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows]


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], k: int, rounds: int
) -> clustering.Clustering:
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).coalesce(3)
    conflicting_columns = dict.fromkeys(["heaps", "cluster", "distance"], lit("extra"))
    result = cluster_vectors(
        vectors_df.withColumns(conflicting_columns), k, rounds, seed=5
    )
    centroids, assignments = reference_kmeans(rows, k, rounds, seed=5)
    assert result.centroids == centroids
    expected = [(*row[:2], row[2] if row[2] < 2**63 else None) for row in assignments]
    assert sort_rows(result.assignments.collect()) == sort_rows(expected)
    return result


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 5), st.sampled_from([1, 10**7, 2**59]))
def test_unexpired_vectors_remain_assigned_to_nearest_centroid(seed, k, scale):
    rng = np.random.default_rng(seed)
    vectors, points = (rng.integers(-4, 5, (count, 2)) * scale for count in (40, k))
    centroids, heaps = gap_heaps.Centroids.start(points), [[] for _ in range(k)]
    gap_heaps.assign_to_nearest(heaps, np.arange(40), vectors, centroids)
    for _ in range(6):
        shifts = rng.integers(-1, 2, (k, 2)) * rng.choice([0, 1, scale], (k, 1))
        centroids = centroids.moved_to(centroids.points + shifts)
        expired_indices, _ = gap_heaps.pop_expired(heaps, centroids)
        gap_heaps.assign_to_nearest(
            heaps, expired_indices, vectors[expired_indices], centroids
        )
        expected = [
            nearest(vector, centroids.points.tolist())[0] for vector in vectors.tolist()
        ]
        assert sorted(zip(*gap_heaps.get_assignments(heaps))) == list(
            enumerate(expected)
        )


def test_later_rounds_rescan_few_vectors_and_match_lloyd(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-900, 900, (6, 3)).repeat(250, 0) + rng.integers(
        -99, 99, (1500, 3)
    )
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(vectors.tolist())), k=4, rounds=5
    )
    assert result.rescanned[0] == 1500 and result.rescanned[-1] < 500


def test_handles_ties_duplicates_null_ids_and_empty_clusters(spark):
    rows = [(n % 9, [n % 3, -(n % 2)]) for n in range(30)] + [
        (None, [1, 1]),
        *[(4, [0, 0])] * 200,
    ]
    assert 0 in assert_matches_reference_kmeans(spark, rows, k=8, rounds=2).inertias()


def test_results_are_exact_near_int64_limits(spark):
    rows = [(n, [(-1) ** n * (2**63 - 1 - n), n * n]) for n in range(9)] + [
        (9, [-(2**63), 2**40])
    ]
    assert (
        None in assert_matches_reference_kmeans(spark, rows, k=2, rounds=2).inertias()
    )


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    assert (
        len(
            assert_matches_reference_kmeans(
                spark, [(1, [5]), (2, [7])], k=16, rounds=1
            ).centroids
        )
        == 2
    )
    assert assert_matches_reference_kmeans(spark, [], k=16, rounds=3).inertias() == []


def test_quantize_drops_invalid_embeddings(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate([[0.26, -0.01], [-0.0, 1e300], *invalid]))
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = quantize(
        embeddings.withColumn("vector", lit(1)), dimensions=2, scale=4
    ).collect()
    assert sort_rows(actual) == [(0, [1, -1]), (1, [0, 2**63 - 1])]


def test_rejects_too_many_centroids(spark):
    with pytest.raises(ValueError, match="components"):
        cluster_vectors(
            spark.sql("SELECT 1L AS vec_id, array(1L, 2L) AS vector"), 2**22, 1
        )


def test_embedding_clusters_match_reference_on_recorded_corpus(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    embeddings = queries.table(spark, sf_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    centroids, assignments = reference_kmeans(rows, k=16, rounds=3, seed=1)
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(16)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sort_rows(queries.embedding_clusters(spark, sf_dir).collect()) == sort_rows(
        expected
    )

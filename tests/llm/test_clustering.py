"""Test k-means with distance-bound pruning against a reference that computes every distance."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import EMBEDDINGS_SCHEMA, collect, frame
from tests.support.compare import assert_rows
from tomekin.llm.clustering import (
    compute_bound_drift,
    assign_vectors,
    cluster_vectors,
    squared_distances,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
    [0.0] * 10_000,
]


def assert_clustering_matches_reference(
    spark, rows: list[tuple], dimensions: int, k: int, rounds: int
):
    result = cluster_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA), dimensions, k, rounds
    )
    expected_assignments, expected_centroids = plain.k_means(
        rows, dimensions, k, rounds
    )
    assert_rows(result.assignments, expected_assignments)
    assert result.centroids.tolist() == expected_centroids
    assert sum(result.inertias) == sum(
        distance for *_, distance in expected_assignments
    )

    assigned_df = assign_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA).withColumn("Cluster", lit("old")),
        result.centroids,
    )
    assigned_rows = collect(assigned_df, "vec_id", "cluster", "distance")
    assert len(assigned_rows) == len(rows)
    assert_rows(
        [row for row in assigned_rows if row[1:] != (None, None)], expected_assignments
    )
    return result


def test_bounds_prune_most_vectors_without_changing_results(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(5, 4))[rng.integers(5, size=900)] + 0.4 * rng.normal(
        size=(900, 4)
    )
    result = assert_clustering_matches_reference(
        spark,
        list(enumerate(points.astype(np.float32).tolist())),
        dimensions=4,
        k=5,
        rounds=10,
    )
    assert (
        result.rescanned[0] == 900
        and len(result.rescanned) > 4
        and result.rescanned[-1] < 300
    )


def test_handles_ties_duplicates_null_ids_and_invalid_vectors(spark):
    grid = [
        (7 * x + y, [(x - 3) / 1024, (y - 3.5) / 1024])
        for x in range(7)
        for y in range(7)
    ]
    duplicates = [(vec_id, [0.0, 0.0]) for vec_id in range(100, 150)] + [grid[0]] * 3
    edge_cases = [
        (None, [0.25, -0.25]),
        (5, [0.0, 0.5]),
        *enumerate(INVALID_EMBEDDINGS, 200),
    ]
    assert_clustering_matches_reference(
        spark, grid + duplicates + edge_cases, dimensions=2, k=6, rounds=4
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, n_vectors):
    rows = [(vec_id, [vec_id * 4096.0, -1.0]) for vec_id in range(n_vectors)] + [
        (9, None)
    ]
    assert (
        len(
            assert_clustering_matches_reference(
                spark, rows, dimensions=2, k=8, rounds=3
            ).centroids
        )
        == n_vectors
    )


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(frame(spark, [(1, [1e30, 0.0])], EMBEDDINGS_SCHEMA), 2)


def test_rejects_centroids_exceeding_task_memory_limit(spark):
    with pytest.raises(ValueError, match="in each task"):
        cluster_vectors(frame(spark, [], EMBEDDINGS_SCHEMA), 1024, k=10_000)


def test_empty_input_produces_no_assignments(spark):
    assert assign_vectors(
        frame(spark, [], EMBEDDINGS_SCHEMA), np.zeros((2, 4), np.int64)
    ).isEmpty()


def test_bound_drift_is_zero_when_centroids_return_to_initial_position():
    initial = np.array([[0, 0], [50, 0]])
    shifted = np.array([[3, 4], [50, 1]])
    assert compute_bound_drift([initial, shifted]).round(1).tolist() == [[6, 6]]
    assert compute_bound_drift([initial, shifted, initial]).round(1).tolist() == [
        [0, 0],
        [6, 6],
    ]


def test_distances_are_exact_beyond_float64_precision():
    points, centroids = np.random.default_rng(0).integers(
        -(2**27), 2**27, size=(2, 5, 64)
    )
    assert (
        squared_distances(points, centroids)
        == ((points[:, None] - centroids) ** 2).sum(axis=2)
    ).all()

"""Exact k-means on integer vectors, using distance bounds to skip most vectors as the centroids converge.

An *evaluation* records a vector's cluster, its distance to that centroid as an ``upper`` bound, its distance to the
second-nearest as a ``lower`` bound, and the round. The centroids of every round are retained. Later rounds relax the
bounds by the norm of the centroids' net displacement since that evaluation, which is tighter than summing per-round
displacements (Newling and Fleuret, "Fast k-means with accurate bounds", 2016). While the upper bound stays below the
lower bound, the assignment provably cannot change; otherwise the exact distances to all centroids are recomputed.

The bounds are never updated in place, which suits Spark. The bounds check is a filter in the JVM, and each round writes
only the vectors that fail it, plus the resulting deltas to the cluster sums. Centroids are held on the driver.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    count_if,
    forall,
    lit,
    posexplode,
    sha2,
    when,
)

from tomekin.functions.building import array_literal
from tomekin.llm import arrays, tasks
from tomekin.llm.frames import with_struct_fields
from tomekin.sources import scratch, storage

# Compact the tables, dropping superseded evaluations, once they average this many rows per vector.
MAX_EVALUATIONS = 2
# A task computes about this many distances at a time.
MAX_DISTANCES_PER_BATCH = 2**21
# Every task receives all centroids, at eight bytes per component.
MAX_CENTROID_BYTES = 64 * 2**20

# Bounds are float64 square roots. This far exceeds their rounding error and makes every tie fail the bounds check.
_ROUNDING_TOLERANCE = 1e-3
# Rows with a non-null ``change`` are not evaluations. They hold a task's deltas to a cluster's sums and size.
_EVALUATION_SCHEMA = "vec_id long, point binary, cluster int, upper double, lower double, round int, change array<long>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Clustering:
    """A k-means result. ``assignments`` has ``vec_id, cluster`` and the squared ``distance`` to the final centroid.

    ``inertias`` holds the sum of those distances per cluster, and ``rescanned`` the number of vectors compared with
    all centroids in each round.
    """

    assignments: DataFrame
    centroids: np.ndarray
    inertias: list[int]
    rescanned: list[int]


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Run k-means on ``vec_id, embedding`` rows, quantizing each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the first ``k`` vectors ordered by the SHA-256 of ``<seed>:<vec_id>``, with ties broken by
    embedding and null ids last. Fewer than ``k`` vectors yield fewer clusters. Each round assigns every vector to its
    nearest centroid (the lowest index on ties) and moves the centroid of each non-empty cluster to its mean, rounded
    down. A final assignment pass follows the last round.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a null or non-finite one.
    All others are used, including duplicates. Other columns are not read. Empty input yields no clusters. The job fails
    if components are so large that a squared distance could overflow 64 bits; lower ``scale`` in that case.
    """
    if min(dimensions, k, rounds) < 1:
        raise ValueError("dimensions, k and rounds must be at least 1.")
    _validate_centroid_size(k, dimensions)
    spark = vectors.sparkSession
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").where(
        _is_valid_embedding(dimensions)
    )
    history = [_init_centroids(valid_df, dimensions, k, scale, seed)]
    if not len(history[0]):
        return Clustering(
            spark.createDataFrame([], _ASSIGNMENT_SCHEMA), history[0], [], []
        )

    totals = np.zeros((len(history[0]), dimensions + 1), np.int64)
    rescanned = []
    with ExitStack() as temp_dirs:
        evaluations = _EvaluationTables(spark, len(totals), temp_dirs)
        for number in range(rounds):
            pending_df = (
                evaluations.current()
                .where("is_due")
                .select("vec_id", "point", "cluster")
                if number
                else valid_df
            )
            evaluate = partial(
                _evaluate_batches, centroids=history[-1], number=number, scale=scale
            )
            n_evaluated, deltas = evaluations.append(
                tasks.map_batches(pending_df, evaluate, _EVALUATION_SCHEMA)
            )
            np.add.at(
                totals,
                (deltas["cluster"], deltas["place"]),
                deltas["change"].to_numpy(),
            )
            sums, sizes = totals[:, :-1], totals[:, -1:]
            history.append(
                np.where(sizes > 0, sums // np.maximum(sizes, 1), history[-1])
            )
            evaluations.loosen(compute_bound_drift(history))
            rescanned.append(n_evaluated)
            if np.array_equal(*history[-2:]):
                break
        assignments = scratch.materialize(
            tasks.map_batches(
                evaluations.current(),
                partial(_finalize_assignments, centroids=history[-1]),
                _ASSIGNMENT_SCHEMA,
            )
        )
    inertias = dict(assignments.groupBy("cluster").sum("distance").collect())
    return Clustering(
        assignments,
        history[-1],
        [inertias.get(cluster, 0) for cluster in range(len(totals))],
        rescanned,
    )


def assign_vectors(
    vectors: DataFrame, centroids: np.ndarray, scale: int = 1024
) -> DataFrame:
    """Add ``cluster`` and ``distance`` columns for each ``embedding``, using centroids fitted at the same ``scale``.

    New vectors get the same result as in the clustering's final assignment pass, including tie-breaking. Both columns
    are null for invalid vectors, and for all rows if there are no centroids. Rows, including duplicates, are processed
    independently with no shuffle, so streaming input is supported. Empty input returns an empty DataFrame.
    """
    _validate_centroid_size(*centroids.shape)
    embedding = when(
        _is_valid_embedding(centroids.shape[1]) & lit(len(centroids) > 0),
        col("embedding"),
    )
    assign = partial(_assign_batch, centroids=centroids, scale=scale)
    assignment = tasks.map_rows(
        vectors.sparkSession, assign, "cluster int, distance long", embedding=embedding
    )
    return with_struct_fields(vectors, assignment)


def compute_bound_drift(history: list[np.ndarray]) -> np.ndarray:
    """Return how much the gap between a vector's bounds may have shrunk, indexed by evaluation round and cluster.

    The upper bound grows by the assigned centroid's displacement; the lower shrinks by the largest among the others.
    """
    shifts = np.linalg.norm(np.array(history[:-1]) - history[-1], axis=2)
    second_largest, largest = np.sort(np.pad(shifts, ((0, 0), (0, 1))), axis=1)[
        :, -2:
    ].T[:, :, None]
    return (
        shifts
        + np.where(shifts == largest, second_largest, largest)
        + _ROUNDING_TOLERANCE
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact squared point-to-centroid distances, using faster float64 products when small enough to be exact."""
    max_dot = (
        int(np.abs(points).max(initial=0))
        * int(np.abs(centroids).max())
        * centroids.shape[1]
    )
    dtype = np.float64 if max_dot < 2**53 else np.int64
    dot_products = (points.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    return (
        (points**2).sum(axis=1)[:, None] - 2 * dot_products + (centroids**2).sum(axis=1)
    )


class _EvaluationTables:
    """Per-round evaluation tables. A vector's current row is the only one that has never failed the bounds check."""

    def __init__(self, spark: SparkSession, n_clusters: int, temp_dirs: ExitStack):
        self._spark = spark
        self._folders = temp_dirs
        self._locations = []
        self._n_vectors = self._n_rows = 0
        self._allowed = self._failed_up_to = np.empty((0, n_clusters))

    def current(self) -> DataFrame:
        """Return the latest evaluation of each vector, with ``is_due`` set if it needs re-evaluating."""
        gap = col("lower") - col("upper")
        df = self._spark.read.schema(_EVALUATION_SCHEMA).parquet(*self._locations)
        return df.where(
            gap > _lookup_by_round_and_cluster(self._failed_up_to)
        ).withColumn("is_due", gap <= _lookup_by_round_and_cluster(self._allowed))

    def append(self, evaluations: DataFrame) -> tuple[int, pa.Table]:
        """Write new evaluations for all due vectors. Return their count and the ``cluster, place, change`` deltas."""
        round_number = len(self._allowed)
        with ExitStack() as stale_dirs:
            if round_number and self._n_rows >= MAX_EVALUATIONS * self._n_vectors:
                evaluations = evaluations.union(
                    self.current().where("not is_due").drop("is_due")
                )
                stale_dirs.enter_context(self._folders.pop_all())
                self._locations, self._n_rows = [], 0
            temp_dir = storage.temporary_folder(
                self._spark, scratch.get_application_folder(self._spark), "evaluations"
            )
            location = storage.join(self._folders.enter_context(temp_dir), "rows")
            written = scratch.write_measured(
                evaluations, location, new=count_if(col("round") == round_number)
            )
        self._locations.append(location)
        self._n_vectors, self._n_rows = (
            self._n_vectors or written.figures["new"],
            self._n_rows + written.rows,
        )
        deltas = written.frame.select(
            "cluster", posexplode("change").alias("place", "change")
        )
        total_deltas = deltas.groupBy("cluster", "place").agg(
            F.sum("change").alias("change")
        )
        return written.figures["new"], total_deltas.toArrow()

    def loosen(self, drift: np.ndarray) -> None:
        """Set the bound drift for the next round. A failed row stays superseded even if a centroid moves back."""
        max_drift = np.maximum(self._failed_up_to, self._allowed)
        self._failed_up_to, self._allowed = (
            np.pad(max_drift, ((0, 1), (0, 0)), constant_values=-1),
            drift,
        )


def _lookup_by_round_and_cluster(lookup_table: np.ndarray) -> Column:
    return array_literal(lookup_table.tolist(), "array<array<double>>")[col("round")][
        col("cluster")
    ]


def _validate_centroid_size(k: int, dimensions: int) -> None:
    if 8 * k * dimensions > MAX_CENTROID_BYTES:
        raise ValueError(
            f"{k} centroids of {dimensions} components take over {MAX_CENTROID_BYTES} bytes in each task."
        )


def _is_valid_embedding(dimensions: int) -> Column:
    return (array_size("embedding") == dimensions) & forall(
        "embedding", lambda x: F.abs(x) < float("inf")
    )


def _init_centroids(
    valid_df: DataFrame, dimensions: int, k: int, scale: int, seed: int
) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256).alias(
        "lot"
    )
    sampled_rows = (
        valid_df.select(sort_key, "embedding")
        .orderBy(asc_nulls_last("lot"), "embedding")
        .take(k)
    )
    return _quantize(
        np.array([row.embedding for row in sampled_rows]).reshape(-1, dimensions), scale
    )


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    points = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(points).max(initial=0) >= (2**61 / vectors.shape[1]) ** 0.5:
        raise ValueError(
            f"Components of up to {np.abs(vectors).max()} are too large for a scale of {scale}."
        )
    return points.astype(np.int64)


def _evaluate_batches(
    batches: tasks.Batches, centroids: np.ndarray, number: int, scale: int
) -> tasks.Batches:
    """Yield evaluations, then cluster deltas. Round 0 reads embeddings; later rounds read points and their clusters."""
    n_clusters, dimensions = centroids.shape
    deltas = np.zeros((n_clusters, dimensions + 1), np.int64)
    for batch in _slice_batches(batches, centroids):
        if number:
            points = _decode_points(batch, dimensions)
            previous = batch["cluster"].to_numpy()
        else:
            points = _quantize_embeddings(batch, dimensions, scale)
            previous = np.full(batch.num_rows, -1)
        distances = squared_distances(points, centroids)
        cluster_ids = distances.argmin(axis=1).astype(np.int32)
        padded = np.pad(
            distances.astype(float), ((0, 0), (0, 1)), constant_values=np.inf
        )
        upper, lower = np.sqrt(np.partition(padded, 1, axis=1)[:, :2].T.copy())

        reassigned = cluster_ids != previous
        _update_cluster_totals(deltas, cluster_ids[reassigned], points[reassigned], 1)
        _update_cluster_totals(
            deltas,
            previous[reassigned & (previous >= 0)],
            points[reassigned & (previous >= 0)],
            -1,
        )
        packed = arrays.binary_array(
            points.astype("<i4").ravel(), np.arange(len(points) + 1) * dimensions
        )
        rounds = np.full(len(points), number, np.int32)
        yield _rows(
            cluster_ids,
            vec_id=batch["vec_id"],
            point=packed,
            upper=upper,
            lower=lower,
            round=rounds,
        )
    changed_clusters = np.flatnonzero(deltas.any(axis=1)).astype(np.int32)
    yield _rows(
        changed_clusters,
        change=pa.array(deltas[changed_clusters].tolist(), pa.list_(pa.int64())),
    )


def _finalize_assignments(
    batches: tasks.Batches, centroids: np.ndarray
) -> tasks.Batches:
    for batch in _slice_batches(batches, centroids):
        points = _decode_points(batch, centroids.shape[1])
        cluster_ids = batch["cluster"].to_numpy().copy()
        is_due = batch["is_due"].to_numpy(zero_copy_only=False)
        cluster_ids[is_due] = squared_distances(points[is_due], centroids).argmin(
            axis=1
        )
        distance = ((points - centroids[cluster_ids]) ** 2).sum(axis=1)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": cluster_ids, "distance": distance}
        )


def _assign_batch(batch: pa.RecordBatch, centroids: np.ndarray, scale: int) -> pa.Array:
    clusters = [np.zeros(0, np.int32)]
    distances = [np.zeros(0, np.int64)]
    for valid_batch in _slice_batches([batch.drop_null()], centroids):
        distance_matrix = squared_distances(
            _quantize_embeddings(valid_batch, centroids.shape[1], scale), centroids
        )
        clusters.append(distance_matrix.argmin(axis=1).astype(np.int32))
        distances.append(distance_matrix.min(axis=1))
    assignments = pa.record_batch(
        {"cluster": np.concatenate(clusters), "distance": np.concatenate(distances)}
    )
    is_valid = batch["embedding"].is_valid().to_numpy(zero_copy_only=False)
    return assignments.take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    ).to_struct_array()


def _update_cluster_totals(
    totals: np.ndarray, cluster_ids: np.ndarray, points: np.ndarray, sign: int
) -> None:
    order = np.argsort(cluster_ids)
    boundaries = arrays.find_run_boundaries(cluster_ids[order])
    sums = np.add.reduceat(points[order], boundaries[:-1])
    totals[cluster_ids[order[boundaries[:-1]]]] += sign * np.column_stack(
        [sums, np.diff(boundaries)]
    )


def _rows(cluster_ids: np.ndarray, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    dtypes = {
        "vec_id": pa.int64(),
        "point": pa.binary(),
        "cluster": pa.int32(),
        "upper": pa.float64(),
    }
    dtypes |= {
        "lower": pa.float64(),
        "round": pa.int32(),
        "change": pa.list_(pa.int64()),
    }
    null_columns = {
        name: pa.nulls(len(cluster_ids), dtype) for name, dtype in dtypes.items()
    }
    return pa.record_batch(null_columns | columns | {"cluster": cluster_ids})


def _slice_batches(batches: tasks.Batches, centroids: np.ndarray) -> tasks.Batches:
    for batch in batches:
        yield from tasks.slice_by_weight(
            batch,
            np.full(batch.num_rows, max(centroids.shape)),
            MAX_DISTANCES_PER_BATCH,
        )


def _quantize_embeddings(
    batch: pa.RecordBatch, dimensions: int, scale: int
) -> np.ndarray:
    return _quantize(
        batch["embedding"].flatten().to_numpy().reshape(-1, dimensions), scale
    )


def _decode_points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        arrays.flatten_bytes(batch["point"])[0]
        .view("<i4")
        .reshape(-1, dimensions)
        .astype(np.int64)
    )

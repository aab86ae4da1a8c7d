"""Similarity scores stored by earlier runs: ``book_a, book_b, sim, run_at`` in either pair order, with duplicates.

Most of a book's scores are too low to reach its top ``k``, so they are pruned before the shuffle. Each book's
candidate neighbours are hashed into a few *buckets* (the ``lot`` column) and only the maximum score per bucket is
kept, so the aggregate has a fixed size regardless of the number of candidates. The ``k`` highest maxima belong to
``k`` distinct candidates, so the ``k``-th is a *lower bound* (the ``floor`` column) on the top ``k`` scores.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
)

from tomekin.operators.joins import fits_broadcast, lookup_join
from tomekin.operators.partitioning import repartition_for_aggregation
from tomekin.operators.ranking import pack_ranked, top_k, unpack_ranked
from tomekin.sources.scratch import Measured, materialize, measure

# More buckets give a tighter lower bound but a wider aggregate. If ``k`` exceeds the bucket count, nothing is pruned.
LOTS_PER_NEIGHBOR = 1.6
MAX_LOTS = 80


def unscored_pairs(stored: DataFrame) -> DataFrame:
    """Return the rows whose score is null, NaN or infinite."""
    return stored.where(~_has_score())


def canonicalize_pairs(stored: DataFrame) -> DataFrame:
    """Drop self-pairs and invalid scores, and order each pair so that ``book_a < book_b``."""
    min_id = least("book_a", "book_b")
    max_id = greatest("book_a", "book_b")
    return _valid_pairs(stored).withColumns({"book_a": min_id, "book_b": max_id})


def best_scores(stored: DataFrame) -> DataFrame:
    """Deduplicate pairs to ``book_a, book_b, sim``, keeping the maximum score."""
    return (
        canonicalize_pairs(stored)
        .groupBy("book_a", "book_b")
        .agg(F.max("sim").alias("sim"))
    )


def scores_per_run(stored: DataFrame, rows: int) -> DataFrame:
    """Return the maximum score per pair and run timestamp as ``book_a, book_b, run_at, sim``.

    The same shuffle also yields each pair's running count ``n_runs`` and the ``is_newest`` flag. It is sized by
    ``rows``, the approximate input row count.
    """
    pair_keys = ["book_a", "book_b"]
    per_run = (
        repartition_for_aggregation(canonicalize_pairs(stored), pair_keys, rows)
        .groupBy(*pair_keys, "run_at")
        .agg(F.max("sim").alias("sim"))
    )
    window = Window.partitionBy(*pair_keys).orderBy("run_at")
    is_latest = isnull(lead("book_a").over(window))
    return per_run.withColumns(
        {"n_runs": row_number().over(window).cast("bigint"), "is_newest": is_latest}
    )


def newest_scores(per_run: DataFrame) -> DataFrame:
    """Return each pair's latest ``scores_per_run`` row as ``book_a, book_b, sim, run_at, n_runs``."""
    return per_run.where("is_newest").select(
        "book_a", "book_b", "sim", "run_at", "n_runs"
    )


def symmetrize_pairs(stored: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``book_id, neighbor_id, sim``, dropping self-pairs and invalid scores."""
    a = col("book_a")
    b = col("book_b")
    mirrored = col("mirrored")
    exploded = _valid_pairs(stored).withColumn("mirrored", explode(lit([False, True])))
    return exploded.select(
        when(mirrored, b).otherwise(a).alias("book_id"),
        when(mirrored, a).otherwise(b).alias("neighbor_id"),
        "sim",
    )


def nearest(stored: DataFrame, k: int, candidates: Measured | None = None) -> DataFrame:
    """Return each book's ``k`` nearest neighbours as ``book_id, rank, neighbor_id, sim``; ties go to the lower id.

    If ``candidates`` is given, neighbours are restricted to its ``book_id`` values, which must be distinct.
    """
    candidate_pairs = (
        symmetrize_pairs(stored)
        if candidates is None
        else _candidate_neighbors(stored, candidates)
    )
    n_buckets = min(math.ceil(LOTS_PER_NEIGHBOR * k), MAX_LOTS)
    lower_bounds = _floors(
        candidate_pairs, _neighbor_hash_bucket(n_buckets), n_buckets, k
    )
    pruned = _prune_candidates(
        candidate_pairs, lower_bounds, col("sim") >= col("floor")
    )
    return _top_k_distinct_neighbors(pruned, ["book_id"], k).select(
        "book_id", "rank", "neighbor_id", "sim"
    )


def nearest_by_fold(
    stored: DataFrame, books: Measured, n_folds: int, k: int, own_fold: bool = False
) -> DataFrame:
    """Return up to ``k`` neighbours per book and fold as ``book_id, neighbor_id, neighbor_fold, sim``.

    Only pairs within ``books``, which must have a ``fold`` column, are considered. For any held-out fold, the result
    contains each book's top ``k`` neighbours from the remaining folds. With ``own_fold``, it also contains the top
    ``k`` from the book's own fold.
    """
    candidate_pairs = _candidate_neighbors(
        stored, books, col("fold").alias("neighbor_fold")
    )
    # Each fold has its own buckets, so holding it out removes at most that many maxima above the lower bound.
    buckets_per_fold = math.ceil(LOTS_PER_NEIGHBOR * k / max(n_folds - 1, 1))
    n_buckets = min(n_folds * buckets_per_fold, MAX_LOTS)
    bucket = (
        col("neighbor_fold") * buckets_per_fold
        + _neighbor_hash_bucket(buckets_per_fold)
    ) % n_buckets
    lower_bounds = _floors(
        candidate_pairs, bucket, n_buckets, k + buckets_per_fold
    ).join(books.frame.select("book_id", "fold"), "book_id")

    keep_condition = col("sim") >= col("floor")
    if own_fold:
        keep_condition |= col("neighbor_fold") == col("fold")
    return _top_k_distinct_neighbors(
        _prune_candidates(candidate_pairs, lower_bounds, keep_condition),
        ["book_id", "neighbor_fold"],
        k,
    ).drop("rank")


def changed_neighbors(existing: DataFrame, updates: DataFrame, k: int) -> DataFrame:
    """Merge ``updates`` into ``existing`` and return only the new or changed ``book_id, neighbors`` records.

    ``updates`` is the output of ``nearest`` for the new scores; ``existing`` holds the affected books' records.
    """
    combined = updates.unionByName(unpack_ranked(existing, "neighbors")).repartition(
        "book_id"
    )
    merged = pack_ranked(
        _top_k_distinct_neighbors(combined, ["book_id"], k), "neighbors"
    )
    with_previous = merged.join(existing.toDF("book_id", "before"), "book_id", "left")
    return with_previous.where(~col("neighbors").eqNullSafe(col("before"))).drop(
        "before"
    )


def with_folds(pairs: DataFrame, books: Measured) -> DataFrame:
    """Keep the pairs with both sides in ``books``, and add each side's ``fold`` as ``fold_a`` and ``fold_b``."""
    for side in "ab":
        folds = books.select(
            col("book_id").alias(f"book_{side}"), col("fold").alias(f"fold_{side}")
        )
        pairs = lookup_join(pairs, folds, f"book_{side}", costly=True)
    return pairs


def _has_score() -> Column:
    return isnotnull("sim") & (col("sim") > -math.inf) & (col("sim") < math.inf)


def _valid_pairs(stored: DataFrame) -> DataFrame:
    return stored.where(_has_score() & (col("book_a") != col("book_b")))


def _candidate_neighbors(
    stored: DataFrame, candidates: Measured, *columns: Column
) -> DataFrame:
    """Return the ``symmetrize_pairs`` rows whose neighbour is in ``candidates``.

    The result is read twice, so it is materialized if the join requires a shuffle.
    """
    neighbors = candidates.select(col("book_id").alias("neighbor_id"), *columns)
    candidate_pairs = lookup_join(symmetrize_pairs(stored), neighbors, "neighbor_id")
    return (
        candidate_pairs if fits_broadcast(neighbors) else materialize(candidate_pairs)
    )


def _neighbor_hash_bucket(n_buckets: int) -> Column:
    return pmod(F.hash("neighbor_id"), lit(n_buckets))


def _floors(offers: DataFrame, bucket: Column, n_buckets: int, place: int) -> DataFrame:
    """Return each book's candidate row count and score lower bound as ``book_id, n_offers, floor``.

    The bound is the ``place``-th highest bucket maximum, or negative infinity if too few buckets have a score.
    """
    if place < 1:
        raise ValueError("The number of neighbours must be at least 1.")
    bucket_maxima = array(
        *[
            expr(f"max(if(lot = {bucket_id}, sim, null))")
            for bucket_id in range(n_buckets)
        ]
    )
    bound = coalesce(
        get(sort_array(bucket_maxima, asc=False), place - 1), lit(-math.inf)
    )
    return (
        offers.withColumn("lot", bucket)
        .groupBy("book_id")
        .agg(count("*").alias("n_offers"), bound.alias("floor"))
    )


def _prune_candidates(
    offers: DataFrame, lower_bounds: DataFrame, keep_condition: Column
) -> DataFrame:
    """Filter candidates by ``keep_condition`` and repartition by pair, sizing partitions for the unpruned count."""
    measured_bounds = measure(lower_bounds, offers=F.sum("n_offers"))
    pruned = (
        lookup_join(offers, measured_bounds, "book_id")
        .where(keep_condition)
        .select(offers.columns)
    )
    return repartition_for_aggregation(
        pruned, ["book_id", "neighbor_id"], measured_bounds.figures["offers"] or 0
    )


def _top_k_distinct_neighbors(
    offers: DataFrame, group: Sequence[str], k: int
) -> DataFrame:
    """Deduplicate neighbours, keeping the maximum score, and return the top ``k`` per group."""
    deduplicated = offers.groupBy(*group, "neighbor_id").agg(F.max("sim").alias("sim"))
    return top_k(deduplicated, group, [desc("sim"), "neighbor_id"], k)

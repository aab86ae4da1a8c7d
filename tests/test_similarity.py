"""Compare exact and approximate similarity search with a brute-force dense matrix product."""

import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows, collect_sorted_rows
from tomekin.operators import blocks, copies, similarity, tiles


def to_packed_vectors(counts: np.ndarray) -> pa.Table:
    """Convert matrix rows to packed sparse vectors, using the row index as the book ID."""
    indices = pa.array(
        [np.flatnonzero(row) for row in counts], pa.list_(pa.int64())
    ).cast(pa.list_(pa.int32()))
    data = pa.array([row[row > 0] for row in counts], pa.list_(pa.int64()))
    return pa.table(
        {"book_id": np.arange(len(counts)), "vec_index": indices, "vec_data": data}
    )


def make_corpus_counts(n_books: int, n_copies: int) -> np.ndarray:
    """Generate term counts for each book from a few common terms and one topic's terms.

    The first ``n_copies`` books are duplicates, and the last book is empty.
    """
    rng = np.random.default_rng(0)
    n_topics = n_books // 15
    counts = np.zeros((n_books, 5 + 25 * n_topics), np.int64)
    counts[:, :5] = rng.poisson(0.7, (n_books, 5))
    for row, topic in zip(counts, rng.integers(n_topics, size=n_books)):
        row[5 + 25 * topic : 30 + 25 * topic] = rng.poisson(5 / np.arange(1, 26))
    counts[:n_copies] = counts[0]
    counts[-1] = 0
    return counts


def compute_cosine_matrix(counts: np.ndarray) -> np.ndarray:
    unit_vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return unit_vectors @ unit_vectors.T * (1 - np.eye(len(counts)))


def brute_force_pairs(sims: np.ndarray, threshold: float) -> list[tuple]:
    return [
        (int(a), int(b), float(sims[a, b]))
        for a, b in np.argwhere(np.triu(sims.round(9) >= threshold))
    ]


def brute_force_neighbors(sims: np.ndarray, k: int) -> list[tuple]:
    return [
        (book_id, rank, int(neighbor_id), float(row[neighbor_id]))
        for book_id, row in enumerate(sims)
        for rank, neighbor_id in enumerate(
            np.argsort(-row.round(9), kind="stable")[:k], start=1
        )
        if row[neighbor_id] > 0
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 60),
    st.integers(1, 60),
    st.sampled_from([3, 70_000, 2**26]),
)
def test_dot_products_of_counts_are_exact(seed, n_left, n_right, count_limit):
    rng = np.random.default_rng(seed)
    term_probs = 1 / np.arange(1, 1201) ** rng.uniform(0.1, 1)
    left, right = (
        rng.integers(count_limit, size=(n, 1200)) * (rng.random((n, 1200)) < term_probs)
        for n in (n_left, n_right)
    )
    dot_products = blocks.dot_products(
        blocks.Block(to_packed_vectors(left)), blocks.Block(to_packed_vectors(right))
    )
    assert (dot_products.astype(np.int64) == left @ right.T).all()


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "look_above", [0, 60], ids=["copies set aside", "copies compared"]
)
@pytest.mark.parametrize("every", [1, 3, 1000], ids=["all", "a third", "one"])
def test_nearest_candidates_match_brute_force_with_duplicates(
    spark, monkeypatch, every, look_above
):
    monkeypatch.setattr(copies, "LOOK_ABOVE", look_above)
    counts = make_corpus_counts(60, n_copies=20)
    candidates_df = spark.range(0, 60, every).toDF("book_id")
    neighbors_df = similarity.nearest(
        spark.createDataFrame(to_packed_vectors(counts)), 4, candidates_df
    )
    assert_rows(
        neighbors_df,
        brute_force_neighbors(
            compute_cosine_matrix(counts) * (np.arange(60) % every == 0), 4
        ),
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_searches_only_representatives_of_duplicate_group(spark):
    def fake_search(books):
        return books.frame.select(
            "book_id", col("book_id").alias("searched"), lit(books.books).alias("among")
        )

    result_df = copies.search_neighbors_deduplicated(
        tiles.prepare(
            spark.createDataFrame(
                to_packed_vectors(make_corpus_counts(300, n_copies=200))
            )
        ),
        4,
        fake_search,
    )
    assert_rows(
        result_df,
        [(book_id, 4 if 4 < book_id < 200 else book_id, 105) for book_id in range(300)],
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_duplicates_do_not_skew_tile_sizes(spark):
    books = tiles.prepare(
        spark.createDataFrame(to_packed_vectors(make_corpus_counts(300, n_copies=200)))
    )
    block_sizes = Counter(
        block
        for (block,) in collect_sorted_rows(
            tiles.all_with_all(books).placed.select("block")
        )
    )
    assert max(block_sizes.values()) < 2 * tiles.BLOCK_BOOKS


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pruning_by_discriminative_terms_preserves_all_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "PRUNE_ABOVE", 0)
    monkeypatch.setattr(tiles, "COPY_COST", 0)
    monkeypatch.delattr(tiles, "all_with_all")
    counts = make_corpus_counts(240, n_copies=12)
    pairs_df = similarity.pairs_at_least(
        spark.createDataFrame(to_packed_vectors(counts)), threshold
    )
    assert_rows(pairs_df, brute_force_pairs(compute_cosine_matrix(counts), threshold))


def test_skips_bucketing_when_it_does_not_reduce_cost(spark):
    books = tiles.prepare(
        spark.createDataFrame(to_packed_vectors(make_corpus_counts(60, n_copies=20)))
    )
    assert not tiles.tile_within_buckets(
        books, books.frame.select("book_id", lit(1).alias("bucket"))
    ).repeats


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "reachable", [True, False], ids=["read by PyArrow", "read by Spark"]
)
def test_tiling_many_blocks_avoids_shuffling_vectors(
    spark, monkeypatch, capsys, reachable
):
    monkeypatch.setattr(tiles, "is_reachable", lambda _: reachable)
    counts = make_corpus_counts(180, n_copies=0)
    vectors_df = spark.createDataFrame(to_packed_vectors(counts))
    pairs_df = similarity.pairs_at_least(vectors_df, 0.3)
    pairs_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "vec_data" not in plan and (reachable or "Exchange" not in plan)
    assert_rows(pairs_df, brute_force_pairs(compute_cosine_matrix(counts), 0.3))
    neighbors_df = similarity.nearest(
        vectors_df, 3, spark.range(0, 180, 2).toDF("book_id")
    )
    assert_rows(
        neighbors_df,
        brute_force_neighbors(
            compute_cosine_matrix(counts) * (np.arange(180) % 2 == 0), 3
        ),
    )


@pytest.mark.parametrize("most_entries", [10**6, 0], ids=["broadcast", "tiles"])
def test_nearest_in_corpus_matches_brute_force(spark, monkeypatch, most_entries):
    monkeypatch.setattr(tiles, "BROADCAST_ENTRIES", most_entries)
    counts = make_corpus_counts(60, n_copies=3)
    queries, corpus = (
        tiles.prepare(spark.createDataFrame(to_packed_vectors(rows)))
        for rows in (counts[:9], counts)
    )
    assert_rows(
        similarity.nearest_in_corpus(queries, corpus, 4),
        brute_force_neighbors(compute_cosine_matrix(counts)[:9], 4),
    )


@settings(deadline=None, max_examples=40, database=None)
@given(st.integers(0, 2**32), st.integers(1, 40))
def test_cosines_in_groups_match_full_matrix(seed, n_books):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(0.3, (n_books, 12))
    group_ids = np.sort(rng.integers(-2, 3, n_books))
    actual = np.zeros((n_books, n_books))
    rows, columns, sims = blocks.cosines_in_groups(
        blocks.Block(to_packed_vectors(counts)), group_ids
    )
    actual[rows, columns] = sims
    np.testing.assert_allclose(
        actual,
        np.triu(compute_cosine_matrix(counts) * (group_ids[:, None] == group_ids)),
    )


def assert_high_pair_recall(actual: list[tuple], ground_truth: list[tuple]) -> None:
    actual_keys = {pair[:2] for pair in actual}
    assert_rows(actual, [pair for pair in ground_truth if pair[:2] in actual_keys])
    high_sim_keys = {pair[:2] for pair in ground_truth if pair[2] >= 0.6}
    assert len(high_sim_keys & actual_keys) >= 0.95 * len(high_sim_keys)
    assert len(actual_keys) >= 0.9 * len(ground_truth)


def assert_approximate_top_k(
    actual: list[tuple], ground_truth: list[tuple], k: int = 10
) -> None:
    """Assert that approximate neighbors have correct, near-optimal scores and high recall.

    ``ground_truth`` must contain all true neighbors of each book, not only the top ``k``.
    """
    true_sims = {
        (book_id, neighbor_id): sim for book_id, _, neighbor_id, sim in ground_truth
    }
    actual_sims_by_rank = {row[:2]: row[3] for row in actual}
    assert all(
        sim == pytest.approx(true_sims.pop((book_id, neighbor_id)))
        for book_id, _, neighbor_id, sim in actual
    )
    rank_scores = [
        (book_id, sim, actual_sims_by_rank.get((book_id, rank), 0))
        for book_id, rank, _, sim in ground_truth
        if rank <= k
    ]
    book_totals = [
        np.sum([row[1:] for row in book_rows], axis=0)
        for _, book_rows in groupby(sorted(rank_scores), lambda row: row[0])
    ]
    assert (
        np.mean([actual_total / true_total for true_total, actual_total in book_totals])
        >= 0.9
    )
    within_tolerance = [
        actual_sim >= true_sim - 0.01
        for _, true_sim, actual_sim in rank_scores
        if true_sim >= 0.5
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    expected_pairs = {
        (book_id, neighbor_id)
        for book_id, rank, neighbor_id, _ in ground_truth
        if rank <= k
    }
    assert len(
        expected_pairs
        & {(book_id, neighbor_id) for book_id, _, neighbor_id, _ in actual}
    ) >= 0.9 * len(expected_pairs)


def test_dot_products_limits_peak_memory_with_many_common_terms():
    counts = (np.random.default_rng(0).random((4096, 1500)) < 0.1).astype(np.int64)
    block = blocks.Block(to_packed_vectors(counts))
    tracemalloc.start()
    dot_products = blocks.dot_products(block, block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.75 * dot_products.nbytes
    assert (dot_products[:9] == counts[:9] @ counts.T).all()

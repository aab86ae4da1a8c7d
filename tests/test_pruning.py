"""Tests for search pruning: exact searches stay lossless and approximate search keeps high recall."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.topics import make_topic_vectors
from tests.test_similarity import (
    compute_cosine_matrix,
    make_corpus_counts,
    to_packed_vectors,
    brute_force_neighbors,
    brute_force_pairs,
)
from tomekin.operators import arrangement, blocks, bounds, similarity, tiles
from tomekin.operators.blocks import Block
from tomekin.operators.bounds import SearchMetrics
from tomekin.operators.ranking import pack_ranked


@pytest.fixture
def effort(spark) -> SearchMetrics:
    return SearchMetrics(spark.sparkContext)


@pytest.fixture
def pruned(monkeypatch, tiny_blocks):
    monkeypatch.setattr(similarity, "PRUNE_ABOVE", 0)


def assign_disjoint_vocabularies(counts: np.ndarray, n_languages: int) -> np.ndarray:
    """Assign books round-robin to languages with disjoint vocabularies."""
    return np.hstack(
        [
            counts * (np.arange(len(counts)) % n_languages == language)[:, None]
            for language in range(n_languages)
        ]
    )


def random_counts(seed: int, n_books: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.poisson(
        rng.uniform(0.1, 4) / np.arange(1, 81) ** rng.uniform(0, 1.2), (n_books, 80)
    )


@settings(deadline=None, max_examples=100, database=None)
@given(st.integers(0, 2**32), st.integers(1, 30), st.integers(1, 30))
def test_cosines_do_not_exceed_block_upper_bounds(seed, n_left, n_right):
    counts = random_counts(seed, n_left + n_right)
    upper_bounds = bounds.cosine_upper_bounds(
        Block(to_packed_vectors(counts[:n_left])),
        Block(to_packed_vectors(counts[n_left:])),
    )
    assert (
        compute_cosine_matrix(counts)[:n_left, n_left:].max(axis=1)
        <= upper_bounds + 1e-12
    ).all()


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.integers(0, 2**32), st.integers(1, 300), st.integers(0, 300), st.integers(0, 6)
)
def test_deferring_terms_preserves_all_pairs(seed, n_left, n_right, step):
    threshold = (
        step * np.pi / 24
    )  # Avoids ties: no cosine of integer counts equals this value unless it is 0.
    counts = random_counts(seed, n_left + n_right)
    left = Block(to_packed_vectors(counts[:n_left]))
    sims = compute_cosine_matrix(counts)
    right, expected = (
        (Block(to_packed_vectors(counts[n_left:])), sims[:n_left, n_left:])
        if n_right
        else (left, np.triu(sims))
    )
    actual = np.zeros_like(expected)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bounds, "DENSE_ADVANTAGE", 0)
        for rows, columns, values in bounds.cosines_above(left, right, threshold):
            actual[rows, columns] += values
    np.testing.assert_allclose(actual, expected * (expected > threshold))


def test_finds_all_pairs_when_many_are_near_threshold(spark):
    vectors = make_topic_vectors(1500)
    sims = blocks.cosines(Block(vectors), Block(vectors)) * (1 - np.eye(1500))
    assert_rows(
        similarity.pairs_at_least(spark.createDataFrame(vectors), 0.3),
        brute_force_pairs(sims, 0.3),
    )


@pytest.mark.usefixtures("pruned")
@pytest.mark.parametrize("every", [1, 3], ids=["all", "a third"])
def test_skips_tiles_below_top_k_threshold(spark, effort, every):
    counts = assign_disjoint_vocabularies(make_corpus_counts(120, n_copies=40), 2)
    candidates_df = spark.range(0, 120, every).toDF("book_id")
    neighbors_df = similarity.nearest(
        spark.createDataFrame(to_packed_vectors(counts)), 3, candidates_df, effort
    )
    assert_rows(
        neighbors_df,
        brute_force_neighbors(
            compute_cosine_matrix(counts) * (np.arange(120) % every == 0), 3
        ),
    )
    assert effort.skipped_tiles.value > effort.tiles.value / 5


@pytest.mark.usefixtures("pruned")
def test_per_fold_pruning_preserves_ties_and_zero_scores(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PART_BOOKS", 20)
    counts = assign_disjoint_vocabularies(make_corpus_counts(90, n_copies=30), 4)
    vectors_df = spark.createDataFrame(to_packed_vectors(counts)).withColumn(
        "fold", (col("book_id") % 3).cast("int")
    )
    expected = [
        (book_id, neighbor_id, fold, float(row[neighbor_id]))
        for book_id, row in enumerate(compute_cosine_matrix(counts).round(9))
        for fold in range(3)
        for neighbor_id in sorted(
            set(range(fold, 90, 3)) - {book_id},
            key=lambda candidate_id: (-row[candidate_id], candidate_id),
        )[:2]
    ]
    assert_rows(similarity.nearest_by_fold(vectors_df, 3, 2), expected)


@pytest.mark.usefixtures("tiny_blocks")
def test_duplicates_do_not_skew_similarity_ordered_blocks(spark):
    books = arrangement.with_similarity_position(
        tiles.prepare(
            spark.createDataFrame(
                to_packed_vectors(make_corpus_counts(300, n_copies=200))
            )
        )
    )
    block_sizes_df = tiles.all_with_all(books).placed.groupBy("block").count()
    assert (
        max(size for _, size in collect_sorted_rows(block_sizes_df))
        < 2 * tiles.BLOCK_BOOKS
    )


@pytest.mark.usefixtures("pruned")
def test_pruned_search_handles_zero_vectors(spark):
    assert similarity.nearest(
        spark.createDataFrame(to_packed_vectors(np.zeros((30, 4), np.int64)))
    ).isEmpty()


def test_incremental_search_skips_pairs_of_existing_books(spark, effort):
    counts = make_corpus_counts(60, n_copies=20)[::-1]
    vectors_df = spark.createDataFrame(to_packed_vectors(counts)).withColumn(
        "pool", lit(0)
    )
    existing_df = vectors_df.where("book_id % 6 != 1")
    known_neighbors_df = pack_ranked(similarity.nearest(existing_df, 4), "neighbors")
    neighbors_df = similarity.nearest_incremental(
        vectors_df.where("book_id > 0").join(known_neighbors_df, "book_id", "left"),
        4,
        effort,
    )
    assert_rows(neighbors_df, brute_force_neighbors(compute_cosine_matrix(counts), 4))
    assert effort.pairs.value == 10 * 49 + 10 * 9 // 2

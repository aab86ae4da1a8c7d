"""Tests that processing a tile in row strips and parts bounds memory use and matches the full-matrix results."""

import tracemalloc
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows
from tests.support.topics import make_topic_vectors
from tests.test_similarity import (
    compute_cosine_matrix,
    make_corpus_counts,
    to_packed_vectors,
)
from tomekin.operators import arrangement, blocks, bounds, similarity, tiles
from tomekin.operators.blocks import Block

N_BOOKS = 4096
MATRIX_BYTES = 8 * N_BOOKS**2


def make_two_blocks(n_pools: int = 1) -> list[Block]:
    pools = pa.array(np.arange(N_BOOKS) * n_pools // N_BOOKS)
    return [
        Block(part.append_column("pool", pools))
        for part in blocks.split_table(make_topic_vectors(2 * N_BOOKS, 60), N_BOOKS)
    ]


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    deque(func(), maxlen=0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return peak


def test_neighbor_search_does_not_materialize_full_matrix():
    left, right = make_two_blocks()
    assert (
        measure_peak_memory(
            lambda: similarity._nearest_per_pool(left, right, 10, 0.0, None)
        )
        < MATRIX_BYTES / 2
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 40),
    st.integers(1, 3),
    st.sampled_from([0.0, -1.0]),
    st.booleans(),
)
def test_neighbors_and_tie_breaking_are_independent_of_strip_size(
    seed, strip_rows, k, threshold, cache_common_words
):
    rng = np.random.default_rng(seed)
    counts = rng.permutation(make_corpus_counts(120, 40))
    pools = rng.integers(-1, 2, 120)
    is_left = rng.random(120) < 0.5
    table = to_packed_vectors(counts).append_column("pool", pa.array(pools))
    sims = compute_cosine_matrix(counts)
    left, right = (
        Block(table.filter(is_left == flag).sort_by("pool")) for flag in (True, False)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "_STRIP_ROWS", strip_rows)
        patch.setattr(blocks, "_KEPT_CELLS", 10**6 * cache_common_words)
        actual = pa.Table.from_batches(
            similarity._nearest_per_pool(left, right, k, threshold, None)
        )
    expected = []
    for book, row in enumerate(sims):
        for pool in (0, 1):
            candidates = np.flatnonzero(
                (is_left != is_left[book]) & (pools == pool) & (row > threshold)
            )
            top_k = candidates[np.argsort(-row[candidates].round(9), kind="stable")[:k]]
            expected += [
                (book, int(neighbor), float(row[neighbor]), pool) for neighbor in top_k
            ]
    assert_rows(zip(*actual.to_pydict().values()), expected)


def test_kth_best_scores_does_not_materialize_full_matrix():
    block, _ = make_two_blocks()
    assert (
        measure_peak_memory(lambda: arrangement._kth_best_scores(block, 10, 1))
        < MATRIX_BYTES / 2
    )
    sims = blocks.cosines(block, block)
    np.fill_diagonal(sims, 0)
    np.testing.assert_allclose(
        arrangement._kth_best_scores(block, 10, 1).flatten(),
        np.partition(sims, -10)[:, -10],
    )


def test_per_fold_neighbor_search_does_not_materialize_full_matrix():
    left, right = make_two_blocks(n_pools=10)
    assert (
        measure_peak_memory(
            lambda: similarity._nearest_per_pool(left, right, 10, -1.0, None)
        )
        < MATRIX_BYTES * 0.75
    )


@pytest.mark.parametrize(
    "advantage", [0, 10**9], ids=["words put off", "all multiplied"]
)
def test_threshold_search_does_not_materialize_full_matrix(monkeypatch, advantage):
    monkeypatch.setattr(bounds, "DENSE_ADVANTAGE", advantage)
    left, right = make_two_blocks()
    assert (
        measure_peak_memory(lambda: bounds.cosines_above(left, right, 0.3))
        < MATRIX_BYTES / 2
    )
    actual = np.concatenate(
        [
            rows * N_BOOKS + columns
            for rows, columns, _ in bounds.cosines_above(left, right, 0.3)
        ]
    )
    assert np.array_equal(actual, np.flatnonzero(blocks.cosines(left, right) > 0.3))


def test_materialized_block_is_decoded_incrementally(tmp_path, monkeypatch):
    monkeypatch.setattr(tiles, "PART_BOOKS", 500)
    table = make_topic_vectors(20_000).append_column(
        "pool", pa.array(np.zeros(20_000, np.int32))
    )
    (tmp_path / "block=0").mkdir()
    pq.write_table(table, tmp_path / "block=0" / "books.parquet")
    baseline_bytes = pa.total_allocated_bytes()
    book_ids = []
    for part in tiles._MaterializedParts(f"file:{tmp_path}", 0):
        assert pa.total_allocated_bytes() - baseline_bytes < table.nbytes * 0.6
        book_ids += part["book_id"].to_pylist()
    assert book_ids == list(range(20_000))

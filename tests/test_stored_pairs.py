"""Tests for nearest neighbors from stored scores with early pruning, and for the similarity store."""

import random
from collections import defaultdict

import pytest

from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.outputs import read_output_rows, stopping_at
from tomekin.operators import stored_pairs
from tomekin.plans import stored, stored_sql
from tomekin.plans.run import Inputs, Run
from tomekin.sources.scratch import measure

N_BOOKS = 150


@pytest.fixture(scope="module")
def scores():
    """Skewed scores with many ties and duplicates. Book 0 is in a third of the rows; ids ending in 0 score highest."""
    rng = random.Random(0)
    pairs = [
        (rng.randrange(N_BOOKS) * (i % 3 > 0), rng.randrange(N_BOOKS))
        for i in range(18_000)
    ]
    return [(a, b, round(rng.random(), 2) + (b % 10 == 0)) for a, b in pairs]


@pytest.fixture(scope="module")
def partners(scores):
    """Map each book to its ``(neighbor_id, sim)`` pairs, sorted by descending similarity."""
    max_sims = defaultdict(dict)
    for a, b, sim in scores:
        if a != b:
            max_sims[a][b] = max_sims[b][a] = max(sim, max_sims[a].get(b, sim))
    return {
        book: sorted(sims.items(), key=lambda item: (-item[1], item[0]))
        for book, sims in max_sims.items()
    }


@pytest.fixture
def frame(spark, scores):
    return spark.createDataFrame(scores, "book_a bigint, book_b bigint, sim double")


@pytest.mark.parametrize("k", [1, 10, 90])
def test_threshold_pruning_preserves_top_k_neighbors(frame, partners, k):
    expected = [
        (book, rank, *pair)
        for book, pairs in partners.items()
        for rank, pair in enumerate(pairs[:k], start=1)
    ]
    assert_rows(stored_pairs.nearest(frame, k), expected)


@pytest.mark.parametrize("n_folds", [1, 2, 10, 100])
def test_nearest_by_fold_preserves_top_k_for_any_held_out_fold(
    spark, frame, partners, n_folds
):
    books = measure(
        spark.range(N_BOOKS).selectExpr("id AS book_id", f"int(id % {n_folds}) AS fold")
    )
    neighbors_df = stored_pairs.nearest_by_fold(frame, books, n_folds, 5, own_fold=True)
    actual = set(
        collect_sorted_rows(neighbors_df.select("book_id", "neighbor_id", "sim"))
    )
    assert actual <= {
        (book, *pair) for book, pairs in partners.items() for pair in pairs
    }
    for book, pairs in partners.items():
        pools = [
            [pair for pair in pairs if pair[0] % n_folds != held_out_fold]
            for held_out_fold in range(n_folds)
        ]
        pools.append([pair for pair in pairs if pair[0] % n_folds == book % n_folds])
        assert actual >= {(book, *pair) for pool in pools for pair in pool[:5]}


def test_store_merge_is_order_independent_and_idempotent(
    spark, make_tables, awkward_tables, output
):
    rows = awkward.tables()["stored_similarities"]
    late_batch = make_tables(stored_similarities=rows[400:])
    early_batch = make_tables(stored_similarities=rows[:450])
    stored.similarity_store_merge(spark, late_batch, output)
    assert len(read_output_rows(output, "quarantine/similarities")) == 5

    with stopping_at(stored_pairs, "newest_scores"):
        stored.similarity_store_merge(spark, early_batch, output)
    for batch in (early_batch, late_batch):
        merged_df = stored.similarity_store_merge(spark, batch, output)
        assert_matches_sql(merged_df, awkward_tables, stored_sql.SIMILARITY_STORE_MERGE)

    reloaded_df = Run(spark, Inputs(similarities=f"{output}/pairs")).similarities()
    assert_rows(reloaded_df, collect_sorted_rows(merged_df.drop("n_runs")))

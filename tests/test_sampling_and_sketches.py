"""Test that random samples and sketch estimates stay within their error bounds."""

import math
from collections import Counter

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import timestamp_at_day
from tomekin.operators import sampling


@pytest.fixture(params=["awkward_tables", "larger_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    books_df = spark.range(50_000).toDF("book_id")
    sampled_rows = collect_sorted_rows(sampling.sample_approx(books_df, 5000, seed=3))
    assert sampled_rows == collect_sorted_rows(
        sampling.sample_approx(books_df.repartition(7), 5000, seed=3)
    )
    for bucket_counts in (
        Counter(book_id % 10 for (book_id,) in sampled_rows),
        Counter(book_id // 5000 for (book_id,) in sampled_rows),
    ):
        assert all(400 < bucket_counts[bucket] < 600 for bucket in range(10))


def test_sample_exact_join_fallback_matches_filter(spark, monkeypatch):
    books_df = spark.range(-500, 500).toDF("book_id")
    filtered_rows = collect_sorted_rows(sampling.sample_exact(books_df, 50, seed=3))
    monkeypatch.setattr(sampling, "MAX_FILTER_IDS", 10)
    assert (
        collect_sorted_rows(sampling.sample_exact(books_df, 50, seed=3))
        == filtered_rows
    )

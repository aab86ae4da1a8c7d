"""Tables that are small as Parquet but large in memory must not be broadcast through the driver."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows
from tomekin.operators import listing, similarity, voting
from tomekin.operators.joins import fits_broadcast
from tomekin.sources.scratch import measure_parquet

SUBJECT = "Tales " * 2000
N_BOOKS = 8000


@pytest.fixture(scope="module")
def ballots(spark):
    """Build ballots with about 100 MB of subjects that compress to well under 1 MB on disk."""
    return voting.ballots(
        spark.range(N_BOOKS).select(
            col("id").alias("book_id"), lit(SUBJECT).alias("subject")
        )
    )


@pytest.fixture(params=[0, 3], ids=["one hot neighbour", "no hot neighbour"])
def neighbors(spark, request):
    rows = [(book, 1, 100 + book * request.param, 0.5) for book in range(4)]
    return spark.createDataFrame(
        rows, "book_id bigint, rank int, neighbor_id bigint, sim double"
    )


def count_sort_merge_joins(df, capsys) -> int:
    df.explain()
    return capsys.readouterr().out.count("SortMergeJoin")


def test_large_columns_prevent_broadcast_only_when_selected(spark, ballots, output):
    assert ballots.bytes < 2**20 and not fits_broadcast(ballots)
    assert fits_broadcast(ballots.select("book_id"))
    ballots.frame.write.parquet(output)
    assert not fits_broadcast(measure_parquet(spark, output))


def test_vote_does_not_broadcast_all_ballots(ballots, neighbors, capsys):
    votes_df = voting.vote(neighbors, ballots, 1)
    assert count_sort_merge_joins(votes_df, capsys) == 1
    assert_rows(votes_df, [(book, SUBJECT, 0.5, 1) for book in range(4)])


def test_mark_candidates_does_not_broadcast_candidate_ids(spark, ballots, capsys):
    marked_df = similarity.mark_candidates(
        spark.createDataFrame([(1,), (N_BOOKS,)], "book_id bigint"), ballots.frame
    )
    assert count_sort_merge_joins(marked_df, capsys) == 1
    assert_rows(marked_df, [(1, 0), (N_BOOKS, -1)])


def test_count_confusions_does_not_broadcast_all_ballots(ballots, neighbors, capsys):
    confusions_df = voting.count_confusions(neighbors, ballots)
    assert count_sort_merge_joins(confusions_df, capsys) == 2
    assert_rows(confusions_df, [])


def test_score_votes_does_not_broadcast_all_ballots(spark, ballots, capsys):
    schema = "book_id bigint, votes array<struct<subject:string,score:double>>"
    votes_df = spark.createDataFrame(
        [(book, [("Tales", 0.5)]) for book in (1, N_BOOKS)], schema
    )
    scored_df = voting.score_votes(votes_df, ballots).select("book_id", "hits")
    assert count_sort_merge_joins(scored_df, capsys) == 1
    assert_rows(scored_df, [(1, 1), (N_BOOKS, 0)])


def test_top_subject_accuracy_does_not_broadcast_all_ballots(
    ballots, neighbors, capsys
):
    accuracy_df = voting.top_subject_accuracy(neighbors, ballots, [1])
    assert count_sort_merge_joins(accuracy_df, capsys) == 2
    assert_rows(accuracy_df, [(1, 4, 4, 1.0)])


@pytest.mark.usefixtures("tiny_broadcasts")
def test_large_listing_is_not_broadcast_despite_small_file_size(spark, output, capsys):
    spark.range(0, N_BOOKS, 2).selectExpr("id || '.txt' as line").write.parquet(output)
    listed_df = listing.filter_listed(
        spark.createDataFrame([(1,), (2,)], "book_id bigint"),
        spark.read.parquet(output),
    )
    assert count_sort_merge_joins(listed_df, capsys) == 1
    assert_rows(listed_df, [(2,)])

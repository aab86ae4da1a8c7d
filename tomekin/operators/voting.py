"""Predict subjects by similarity-weighted k-nearest-neighbour voting, and evaluate the predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tomekin.functions.votes import vote_line_book, vote_line_items
from tomekin.operators.joins import fits_broadcast, broadcast_if_small, lookup_join
from tomekin.operators.partitioning import repartition_for_aggregation
from tomekin.operators.ranking import round_for_ranking, first_per_group, ranked
from tomekin.operators.statistics import build_option_grid
from tomekin.sources.scratch import Measured, measure

# Approximate payload size of one subject entry in the ``ballot`` column.
_SUBJECT_BYTES = 50


def ballots(labels: DataFrame) -> Measured:
    """Return each book's label counts as ``book_id, ballot``, a sorted ``array<struct<subject, times>>``.

    Duplicate label rows are aggregated first, so the array has one entry per distinct subject.
    """
    counts = labels.groupBy("book_id", "subject").agg(count("*").alias("times"))
    ballot = sort_array(collect_list(struct("subject", "times")))
    return measure(counts.groupBy("book_id").agg(ballot.alias("ballot")))


def expand_ballot(ballot: Column) -> Column:
    """Expand label counts into a sorted array of subjects, with one element per original label row."""
    return flatten(
        transform(
            ballot,
            lambda entry: array_repeat(entry["subject"], entry["times"].cast("int")),
        )
    )


def with_ballots(neighbors: DataFrame, label_counts: Measured) -> DataFrame:
    """Join each neighbour's label counts on ``neighbor_id``, adding the ``ballot`` column.

    If the join requires a shuffle, the result is repartitioned by book, sized by the estimated number of votes.
    """
    neighbor_labels = label_counts.select(col("book_id").alias("neighbor_id"), "ballot")
    if fits_broadcast(neighbor_labels):
        return lookup_join(neighbors, neighbor_labels, "neighbor_id")
    measured = measure(neighbors)
    n_votes = (
        measured.rows
        * label_counts.payload
        // (max(label_counts.rows, 1) * _SUBJECT_BYTES)
    )
    return repartition_for_aggregation(
        lookup_join(measured.frame, neighbor_labels, "neighbor_id"),
        ["book_id"],
        n_votes,
    )


def vote(neighbors: DataFrame, label_counts: Measured, k: int) -> DataFrame:
    """Rank each book's candidate subjects by weighted vote, returning ``book_id, subject, score, rank``.

    Each neighbour contributes its similarity once per label row. The sum is divided by ``k`` even if a book has fewer
    neighbours, so predictions with little support get low scores.
    """
    scores = _sum_votes(with_ballots(neighbors, label_counts), ["book_id"]).withColumn(
        "score", col("score") / k
    )
    return ranked(scores, ["book_id"], _score_ordering())


def top_subject_accuracy(
    neighbors: DataFrame, label_counts: Measured, k_values: Sequence[int]
) -> DataFrame:
    """Compute top-1 accuracy for each ``k``, returning ``k, n_books, n_correct, accuracy``.

    A prediction from the first ``k`` neighbours is correct if it is one of the book's own subjects. ``neighbors``
    must already be ranked up to the largest ``k``. Unlabelled books are excluded.
    """
    k_col = explode(lit(sorted(set(k_values)))).alias("k")
    top_neighbors = (
        with_ballots(neighbors, label_counts)
        .select("*", k_col)
        .where(col("rank") <= col("k"))
    )
    predictions = first_per_group(
        _sum_votes(top_neighbors, ["book_id", "k"]), ["book_id", "k"], _score_ordering()
    )
    outcomes = predictions.join(broadcast_if_small(label_counts), "book_id").select(
        "k", array_contains("ballot.subject", col("subject")).alias("correct")
    )
    k_grid = build_option_grid(neighbors.sparkSession, k=k_values)
    counts = (
        outcomes.unionByName(k_grid, allowMissingColumns=True)
        .groupBy("k")
        .agg(count("correct").alias("n_books"), count_if("correct").alias("n_correct"))
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_books"))


def count_confusions(neighbors: DataFrame, label_counts: Measured) -> DataFrame:
    """Count misclassified books by predicted and actual subject, returning ``voted, actual, n_books``.

    A labelled book is misclassified if its top predicted subject is not among its labels.
    """
    predictions = first_per_group(
        _sum_votes(with_ballots(neighbors, label_counts), ["book_id"]),
        ["book_id"],
        _score_ordering(),
    )
    misclassified = predictions.join(broadcast_if_small(label_counts), "book_id").where(
        ~array_contains("ballot.subject", col("subject"))
    )
    confusion_pairs = misclassified.select(
        col("subject").alias("voted"), explode("ballot.subject").alias("actual")
    )
    return confusion_pairs.groupBy("voted", "actual").agg(count("*").alias("n_books"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse saved vote lines, adding ``book_id``, ``votes`` and ``is_valid``. A malformed item invalidates its line."""
    line = col("line")
    parsed = lines.withColumns(
        {"book_id": vote_line_book(line), "votes": vote_line_items(line)}
    )
    return parsed.withColumn(
        "is_valid", forall("votes", lambda item: item["score"].isNotNull())
    )


def score_votes(records: DataFrame, label_counts: Measured) -> DataFrame:
    """Add ``hits, total, ratio, hit_score, top_subject, top_hit`` to rows with a ``book_id`` and its ``votes``.

    A vote is a hit if its subject is a substring of one of the book's labels, so 'Tales' matches 'Sea Tales'.
    """
    labelled = lookup_join(records, label_counts, "book_id", "left", costly=True)
    with_hits = labelled.withColumn("_hits", F.filter("votes", _is_hit))
    hits = array_size("_hits").cast("bigint")
    total = array_size("votes").cast("bigint")
    metrics = {
        "hits": hits,
        "total": total,
        "ratio": hits / total,
        "hit_score": aggregate(
            "_hits", lit(0.0), lambda acc, item: acc + item["score"]
        ),
        "top_subject": col("votes")[0]["subject"],
        "top_hit": _is_hit(col("votes")[0]),
    }
    return with_hits.withColumns(metrics).drop("_hits", "ballot")


def precision_by_position(records: DataFrame, label_counts: Measured) -> DataFrame:
    """Return ``pos, n_votes, n_hits, precision_rate, mean_score`` per position in the ``votes`` of labelled books."""
    flagged = transform(
        "votes",
        lambda item: struct(
            _is_hit(item).alias("is_hit"), item["score"].alias("score")
        ),
    )
    votes = lookup_join(records, label_counts, "book_id").select(
        posexplode(flagged).alias("place", "vote")
    )
    return votes.groupBy((col("place") + 1).alias("pos")).agg(
        count("*").alias("n_votes"),
        count_if("vote.is_hit").alias("n_hits"),
        avg(col("vote.is_hit").cast("int")).alias("precision_rate"),
        avg("vote.score").alias("mean_score"),
    )


def _is_hit(item: Column) -> Column:
    return coalesce(
        exists("ballot.subject", lambda label: label.contains(item["subject"])),
        lit(False),
    )


def _sum_votes(neighbors: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    votes = neighbors.select(*group_keys, "sim", inline("ballot"))
    return votes.groupBy(*group_keys, "subject").agg(
        F.sum(col("sim") * col("times")).alias("score")
    )


def _score_ordering() -> list[Column]:
    return [round_for_ranking("score").desc(), col("subject")]

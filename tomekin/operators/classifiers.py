"""Compare classifiers by how they rank the true subjects of held-out books.

Each classifier function returns ``fold, book_id, rank`` for every true subject. Ranks are 1-based over all subjects,
ordered by descending score and then by name, but no row is generated for a subject that has no evidence for a book.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tomekin.operators import voting
from tomekin.operators.joins import broadcast_if_small, lookup_join
from tomekin.operators.labels import LabelSets
from tomekin.operators.mlknn import HeldOut
from tomekin.operators.ranking import round_for_ranking, ranked, top_k
from tomekin.sources.scratch import Measured


def mlknn_ranks(held_out: HeldOut) -> DataFrame:
    """Rank subjects by their multi-label kNN probabilities."""
    return (
        held_out.ranked()
        .where("has_subject")
        .select(col("model").alias("fold"), "book_id", "rank")
    )


def vote_ranks(
    fold_neighbors: DataFrame, label_sets: LabelSets, ballots: Measured, k: int
) -> DataFrame:
    """By the vote of the ``k`` nearest books of the other folds; a subject without a vote scores 0.

    If all scores were 0, a subject's rank would follow from its id. A subject with evidence leaves that place, with
    the weight -1, and takes that of its score, with the weight 1.
    """
    out_of_fold = fold_neighbors.join(
        broadcast_if_small(label_sets.books.select("book_id", "fold")), "book_id"
    ).where("neighbor_fold != fold")
    votes = voting.vote(
        top_k(out_of_fold, ["book_id"], [desc("sim"), "neighbor_id"], k), ballots, k
    )
    vote_scores = lookup_join(
        votes, label_sets.subjects, "subject", costly=True
    ).select("book_id", "subject_id", "score")
    evidence = vote_scores.unionByName(
        _true_labels(label_sets), allowMissingColumns=True
    ).repartition("book_id")
    scored = evidence.groupBy("book_id", "subject_id").agg(
        F.max("fold").alias("fold"),
        round_for_ranking(coalesce(F.max("score"), lit(0.0))).alias("own"),
    )
    rank_deltas = scored.selectExpr("*", "stack(2, own, 1, 0d, -1) as (score, weight)")
    score = col("score")
    rank_window = Window.partitionBy("book_id").orderBy(desc("score"), "subject_id")
    baseline_rank = (
        when(score > 0, 0)
        .when(score < 0, label_sets.subjects.rows)
        .otherwise(col("subject_id") + 1)
    )
    with_ranks = rank_deltas.withColumn(
        "rank", baseline_rank + F.sum("weight").over(rank_window)
    )
    return with_ranks.where("weight > 0 and fold is not null").select(
        "fold", "book_id", "rank"
    )


def prior_ranks(label_sets: LabelSets, n_folds: int) -> DataFrame:
    """Rank subjects by their book count in the other folds."""
    labels = _true_labels(label_sets)
    exploded_folds = explode(sequence(lit(0), lit(n_folds - 1)))
    fold_counts = labels.groupBy("subject_id", "fold").count()
    totals = (
        fold_counts.groupBy("subject_id")
        .agg(F.sum("count").alias("total"))
        .withColumn("fold", exploded_folds)
    )
    counts = totals.join(fold_counts, ["subject_id", "fold"], "left").fillna(
        {"count": 0}
    )
    ranks = ranked(counts, ["fold"], [col("count") - col("total"), "subject_id"])
    return lookup_join(labels, ranks, ["subject_id", "fold"]).select(
        "fold", "book_id", "rank"
    )


def ranking_metrics(ranks: DataFrame) -> DataFrame:
    """Return ``fold, n_books, top_accuracy, coverage, average_precision``, averaging metrics over each fold's books."""
    book_ranks = ranks.groupBy("fold", "book_id").agg(
        sort_array(collect_list("rank")).alias("ranks")
    )
    precisions = transform("ranks", lambda rank, index: (index + 1) / rank)
    return book_ranks.groupBy("fold").agg(
        count("*").alias("n_books"),
        avg((array_min("ranks") == 1).cast("int")).alias("top_accuracy"),
        (avg(array_max("ranks")) - 1).alias("coverage"),
        avg(
            aggregate(precisions, lit(0.0), lambda acc, x: acc + x) / size("ranks")
        ).alias("average_precision"),
    )


def _true_labels(label_sets: LabelSets) -> DataFrame:
    return label_sets.books.frame.select(
        "fold", "book_id", explode("labels").alias("subject_id")
    )

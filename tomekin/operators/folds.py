"""Train/test splits for cross-validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from tomekin.operators.joins import lookup_join
from tomekin.operators.labels import LabelSets
from tomekin.operators.statistics import build_option_grid
from tomekin.operators.stored_pairs import with_folds


def labels_in_folds(label_sets: LabelSets, folds: Sequence[int]) -> DataFrame:
    """Return the distinct ``book_id, subject`` rows for the books in ``folds``."""
    fold_books = label_sets.books.frame.where(col("fold").isin(*folds))
    labels = fold_books.select("book_id", explode("labels").alias("subject_id"))
    return lookup_join(labels, label_sets.subjects, "subject_id").select(
        "book_id", "subject"
    )


def pairs_in_folds(
    pairs: DataFrame, label_sets: LabelSets, folds: Sequence[int]
) -> DataFrame:
    """Return the ``book_a, book_b, sim`` rows whose books are both in ``folds``."""
    both_in_folds = col("fold_a").isin(*folds) & col("fold_b").isin(*folds)
    return (
        with_folds(pairs, label_sets.books)
        .where(both_in_folds)
        .select("book_a", "book_b", "sim")
    )


def split_sizes(pairs: DataFrame, label_sets: LabelSets, n_folds: int) -> DataFrame:
    """Return ``test_fold, side, n_books, n_labels, n_subjects, n_pairs, sim_sum`` for every train and test set.

    Each input is aggregated by fold once; only these aggregates are replicated across the splits.
    """
    books = label_sets.books.frame
    test_fold_col = explode(sequence(lit(0), lit(n_folds - 1))).alias("test_fold")

    def assign_side(fold_col: str) -> Column:
        return when(col(fold_col) == col("test_fold"), "test").otherwise("train")

    def aggregate_by_side(
        fold_stats: DataFrame, side: Column, *agg_exprs: Column
    ) -> DataFrame:
        return (
            fold_stats.select("*", test_fold_col)
            .groupBy("test_fold", side.alias("side"))
            .agg(*agg_exprs)
        )

    pair_stats = (
        with_folds(pairs, label_sets.books)
        .groupBy("fold_a", "fold_b")
        .agg(count("*").alias("count"), F.sum("sim").alias("sim"))
    )
    sizes = build_option_grid(
        books.sparkSession, test_fold=range(n_folds), side=["test", "train"]
    )
    for side_stats in (
        aggregate_by_side(
            books.groupBy("fold").count(),
            assign_side("fold"),
            F.sum("count").alias("n_books"),
        ),
        aggregate_by_side(
            _count_by_fold_and_subject(label_sets),
            assign_side("fold"),
            F.sum("count").alias("n_labels"),
            count_distinct("subject_id").alias("n_subjects"),
        ),
        aggregate_by_side(
            pair_stats,
            when(assign_side("fold_a") == assign_side("fold_b"), assign_side("fold_a")),
            F.sum("count").alias("n_pairs"),
            F.sum("sim").alias("sim_sum"),
        ),
    ):
        sizes = sizes.join(side_stats, ["test_fold", "side"], "left")
    return sizes.fillna(0)


def summarize_fold_balance(label_sets: LabelSets, n_folds: int) -> DataFrame:
    """Return ``subject, n_books, fewest, most``: each subject's total book count and its per-fold min and max."""
    subject_stats = (
        _count_by_fold_and_subject(label_sets)
        .groupBy("subject_id")
        .agg(
            F.sum("count").alias("n_books"),
            when(count("*") == n_folds, F.min("count")).otherwise(0).alias("fewest"),
            F.max("count").alias("most"),
        )
    )
    return label_sets.subjects.frame.join(subject_stats, "subject_id").drop(
        "subject_id"
    )


def _count_by_fold_and_subject(label_sets: LabelSets) -> DataFrame:
    labels = label_sets.books.frame.select(
        "fold", explode("labels").alias("subject_id")
    )
    return labels.groupBy("fold", "subject_id").count()

"""Jobs that split labelled books into folds, and train, apply and evaluate multi-label kNN on saved similarities."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tomekin.concurrency import run_concurrently
from tomekin.operators import (
    classifiers,
    folds,
    labels,
    listing,
    mlknn,
    stored_pairs,
    voting,
)
from tomekin.operators.joins import lookup_join
from tomekin.operators.labels import LabelSets
from tomekin.operators.mlknn import SMOOTHING, HeldOut, Settings
from tomekin.operators.similarity import NEIGHBORS
from tomekin.operators.stratify import stratify
from tomekin.plans.run import Data, Run, cleans_up, write_parquet
from tomekin.sources.scratch import materialize

FOLDS = 10
HOLDOUT_SUBSETS = ("train", "validation", "test")


def label_priors(
    spark: SparkSession, data: Data, *, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute the book count and smoothed prior probability of each subject."""
    return mlknn.priors(Run(spark, data).labels(), smoothing)


@cleans_up
def label_matrix(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Build the one-hot matrix of listed books by subjects. The ``matrix_columns`` table maps columns to subjects."""
    run = Run(spark, data, output).require("labels", "listing")
    book_labels = run.labels()
    subjects = labels.assign_subject_ids(book_labels)
    run.save("matrix_columns", subjects.frame, write_parquet)
    return run.save_table(
        "label_matrix",
        labels.one_hot(book_labels, subjects, listing.listed_books(run.listing())),
    )


def stratified_folds(
    spark: SparkSession, data: Data, *, n_folds: int = FOLDS
) -> DataFrame:
    """Split the labelled books into equal folds stratified by subject, assigning the rarest subjects first."""
    label_sets = stratify(labels.encode(Run(spark, data).labels()), [1] * n_folds)
    subject_lookup = label_sets.subjects.select(
        col("subject_id").alias("placed_by"), "subject"
    )
    assignments = lookup_join(label_sets.books.frame, subject_lookup, "placed_by")
    return assignments.select("book_id", "fold", col("subject").alias("placed_by"))


def stratified_holdout_split(
    spark: SparkSession, data: Data, *, shares: Sequence[float] = (0.70, 0.15, 0.15)
) -> DataFrame:
    """Split the labelled books into training, validation and test sets, stratified by subject."""
    if len(shares) != len(HOLDOUT_SUBSETS):
        raise ValueError(f"Give one share for each of {HOLDOUT_SUBSETS}.")
    books = stratify(labels.encode(Run(spark, data).labels()), shares).books.frame
    return books.select(
        "book_id", lit(list(HOLDOUT_SUBSETS))[col("fold")].alias("subset")
    )


def fold_balance(spark: SparkSession, data: Data, *, n_folds: int = FOLDS) -> DataFrame:
    """Compare how evenly each subject is distributed across stratified folds and folds assigned by book id."""
    label_sets = labels.encode(Run(spark, data).labels())
    stratified = folds.summarize_fold_balance(
        stratify(label_sets, [1] * n_folds), n_folds
    )
    by_id = folds.summarize_fold_balance(label_sets.with_folds_by_id(n_folds), n_folds)
    return stratified.select(lit("stratified").alias("method"), "*").union(
        by_id.select(lit("by_id"), "*")
    )


@cleans_up
def fold_subsets(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    n_folds: int = FOLDS,
    export_folds: Sequence[int] = (),
) -> DataFrame:
    """Report the training and test set sizes of every split, with folds assigned by book id.

    The labels and similarities within ``export_folds`` are also saved as inputs for other jobs.
    """
    run = Run(spark, data, output).require("labels", "similarities")
    label_sets = labels.encode(run.labels()).with_folds_by_id(n_folds)
    pairs = stored_pairs.best_scores(run.similarities())
    if export_folds:
        run.save(
            "labels", folds.labels_in_folds(label_sets, export_folds), write_parquet
        )
        run.save(
            "similarities",
            folds.pairs_in_folds(pairs, label_sets, export_folds),
            write_parquet,
        )
    return run.save_table("split_sizes", folds.split_sizes(pairs, label_sets, n_folds))


def neighbor_label_counts(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS
) -> DataFrame:
    """For each labelled book and subject, count how many of the ``k`` nearest labelled neighbours have that subject."""
    run = Run(spark, data)
    label_sets = labels.encode(run.labels())
    evidence = mlknn.gather_evidence(
        label_sets.books.frame,
        stored_pairs.nearest(run.similarities(), k, label_sets.books),
        label_sets,
    )
    counts = lookup_join(
        mlknn.count_per_subject(evidence, label_sets), label_sets.subjects, "subject_id"
    )
    return counts.select("book_id", "subject", "j", "has_subject")


def mlknn_train(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS, smoothing: float = SMOOTHING
) -> DataFrame:
    """Fit multi-label kNN: estimate each subject's prior and the likelihood of each neighbour label count."""
    run = Run(spark, data)
    label_sets = labels.encode(run.labels())
    model = _fit_on_all(
        label_sets,
        stored_pairs.nearest(run.similarities(), k, label_sets.books),
        Settings(k, smoothing),
    )
    return model.select("subject", "j", "n_has", "n_not", "prior", "p_j_has", "p_j_not")


def mlknn_predict(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS, smoothing: float = SMOOTHING
) -> DataFrame:
    """Train on all labelled books, then predict and rank subjects for unlabelled books with a saved similarity."""
    run = Run(spark, data)
    label_sets = labels.encode(run.labels())
    neighbors = materialize(
        stored_pairs.nearest(run.similarities(), k, label_sets.books)
    )
    scored_books = (
        stored_pairs.symmetrize_pairs(run.similarities()).select("book_id").distinct()
    )
    unlabelled = scored_books.join(label_sets.books.frame, "book_id", "left_anti")
    evidence = mlknn.gather_evidence(
        unlabelled.withColumn("labels", array().cast("array<int>")),
        neighbors,
        label_sets,
    )
    predictions = mlknn.predict(
        evidence, _fit_on_all(label_sets, neighbors, Settings(k, smoothing)), label_sets
    )
    return predictions.select(
        "book_id", "subject", "j", "probability", "predicted", "rank"
    )


def mlknn_cross_validate(
    spark: SparkSession,
    data: Data,
    *,
    k: int = NEIGHBORS,
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate multi-label kNN without leakage on folds by book id: Hamming loss, one-error and coverage."""
    return mlknn.fold_metrics(
        _held_out_predictions(Run(spark, data), Settings(k, smoothing), n_folds)
    )


def mlknn_k_sweep(
    spark: SparkSession,
    data: Data,
    *,
    ks: Sequence[int] = (3, 10, 20),
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Compute the mean cross-validation metrics for each value in ``ks``, to tune the number of neighbours.

    Neighbours are computed once for the largest ``k`` and reused.
    """
    run = Run(spark, data)
    label_sets = labels.encode(run.labels()).with_folds_by_id(n_folds)
    neighbors = materialize(
        stored_pairs.nearest_by_fold(
            run.similarities(), label_sets.books, n_folds, max(ks)
        )
    )

    def evaluate_k(k: int) -> DataFrame:
        fold_metrics = mlknn.fold_metrics(
            mlknn.cross_validate(neighbors, label_sets, Settings(k, smoothing))
        )
        return mlknn.mean_metrics(fold_metrics).select(lit(k).alias("k"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(evaluate_k, k) for k in sorted(set(ks))]),
    )


def mlknn_subject_errors(
    spark: SparkSession,
    data: Data,
    *,
    k: int = NEIGHBORS,
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Break down the cross-validation errors by subject, to see which subjects can be predicted."""
    return mlknn.subject_errors(
        _held_out_predictions(Run(spark, data), Settings(k, smoothing), n_folds)
    )


def mlknn_calibration(
    spark: SparkSession,
    data: Data,
    *,
    bins: int = 10,
    k: int = NEIGHBORS,
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Compare cross-validated probabilities with observed label frequencies, to choose a threshold for suggestions."""
    return mlknn.calibration(
        _held_out_predictions(Run(spark, data), Settings(k, smoothing), n_folds), bins
    )


def classifier_comparison(
    spark: SparkSession,
    data: Data,
    *,
    k: int = NEIGHBORS,
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Compare multi-label kNN, weighted neighbour voting and a subject frequency baseline on the same folds."""
    run = Run(spark, data)
    label_sets = labels.encode(run.labels()).with_folds_by_id(n_folds)
    neighbors = materialize(
        stored_pairs.nearest_by_fold(run.similarities(), label_sets.books, n_folds, k)
    )
    methods = {
        "mlknn": lambda: classifiers.mlknn_ranks(
            mlknn.cross_validate(neighbors, label_sets, Settings(k, smoothing))
        ),
        "vote": lambda: classifiers.vote_ranks(
            neighbors, label_sets, voting.ballots(run.labels()), k
        ),
        "prior": lambda: classifiers.prior_ranks(label_sets, n_folds),
    }
    metrics = map(
        classifiers.ranking_metrics, run_concurrently(spark, *methods.values())
    )
    results = [
        fold_metrics.select(lit(name).alias("method"), "*")
        for name, fold_metrics in zip(methods, metrics)
    ]
    return reduce(DataFrame.union, results)


def cross_validate_stored(
    run: Run, label_sets: LabelSets, settings: Settings, n_folds: int
) -> HeldOut:
    """Return held-out predictions for books with a ``fold``, finding neighbours from the run's saved similarities."""
    same_fold = settings.pool == "test"
    neighbors = stored_pairs.nearest_by_fold(
        run.similarities(), label_sets.books, n_folds, settings.k, same_fold
    )
    return mlknn.cross_validate(neighbors, label_sets, settings)


def _held_out_predictions(run: Run, settings: Settings, n_folds: int) -> HeldOut:
    return cross_validate_stored(
        run, labels.encode(run.labels()).with_folds_by_id(n_folds), settings, n_folds
    )


def _fit_on_all(
    label_sets: LabelSets, neighbors: DataFrame, settings: Settings
) -> DataFrame:
    return mlknn.fit(
        mlknn.gather_evidence(label_sets.books.frame, neighbors, label_sets),
        label_sets,
        {0: label_sets.books.rows},
        settings,
    )

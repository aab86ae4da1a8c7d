"""Jobs that use similarity scores saved by earlier runs. None of them reads the book texts.

Unless a job says otherwise, a pair's similarity is its maximum finite score in either direction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from tomekin.operators import stored_pairs, voting
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import pack_ranked
from tomekin.operators.similarity import NEIGHBORS
from tomekin.plans.prediction import save_results
from tomekin.plans.run import Data, Run, cleans_up
from tomekin.sources.scratch import materialize

_PAIR = ["book_a", "book_b"]


def stored_nearest_books(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS
) -> DataFrame:
    """Find every book's ``k`` nearest books among the pairs that were scored."""
    return stored_pairs.nearest(Run(spark, data).similarities(), k)


def neighbor_popularity(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS
) -> DataFrame:
    """Count how often each book is a top-``k`` neighbor. Wrong labels on frequent neighbors affect the most votes."""
    return (
        stored_nearest_books(spark, data, k=k)
        .groupBy(col("neighbor_id").alias("book_id"))
        .agg(
            count("*").alias("times_chosen"),
            count_if(col("rank") == 1).alias("times_first"),
            avg("sim").alias("mean_sim"),
        )
    )


def stored_subject_vote(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    k: int = NEIGHBORS,
    as_text: bool = False,
) -> DataFrame:
    """Recompute the subject vote with the current labels and write one record per book."""
    run = Run(spark, data, output).require("similarities", "labels")
    book_subjects = voting.ballots(run.labels())
    votes = voting.vote(
        stored_pairs.nearest(run.similarities(), k, book_subjects), book_subjects, k
    )
    return save_results(run, pack_ranked(votes, "votes"), as_text)


def vote_k_sweep(
    spark: SparkSession, data: Data, *, ks: Sequence[int] = (1, 3, 5, 10, 20)
) -> DataFrame:
    """Compute the leave-one-out accuracy of the top-voted subject for each of ``ks``, to tune the neighbor count."""
    run = Run(spark, data)
    subjects = voting.ballots(run.labels())
    return voting.top_subject_accuracy(
        stored_pairs.nearest(run.similarities(), max(ks), subjects), subjects, ks
    )


def vote_confusions(
    spark: SparkSession, data: Data, *, k: int = NEIGHBORS
) -> DataFrame:
    """Count misclassified books for each pair of top-voted subject and true subject."""
    run = Run(spark, data)
    book_subjects = voting.ballots(run.labels())
    return voting.count_confusions(
        stored_pairs.nearest(run.similarities(), k, book_subjects), book_subjects
    )


@cleans_up
def similarity_store_merge(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert scores from multiple runs into the ``pairs`` table, which holds the latest score for each pair.

    The ``pair_runs`` table records every run that scored a pair, so merges are idempotent and order-independent.
    Only pairs in the incoming batch are written. Rows without a finite score are quarantined.
    """
    run = Run(spark, data, output)
    incoming = run.similarities()
    run.quarantine("similarities", stored_pairs.unscored_pairs(incoming))
    schema = "book_a bigint, book_b bigint, sim double, run_at timestamp"
    history = run.keyed_table("pair_runs", schema, *_PAIR, "run_at")
    pairs = run.keyed_table("pairs", f"{schema}, n_runs bigint", *_PAIR)

    scores = stored_pairs.canonicalize_pairs(incoming)
    if not history.is_new():
        affected_pairs = scores.select(*_PAIR).distinct()
        scores = scores.unionByName(
            lookup_join(history.read(), affected_pairs, _PAIR, "left_semi")
        )
    run_scores = materialize(stored_pairs.scores_per_run(scores, incoming.count()))
    history.upsert(run_scores)
    pairs.upsert(stored_pairs.newest_scores(run_scores))
    return pairs.read()

"""Jobs that evaluate the vote lines saved by earlier prediction runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tomekin.operators import statistics, voting
from tomekin.plans.run import Data, Run
from tomekin.sources.scratch import materialize


def parse_saved_votes(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Parse saved vote lines into one typed row per predicted subject. Invalid lines are quarantined."""
    run = Run(spark, data, output)
    votes = _valid_lines(run).select(
        "line_id", "book_id", posexplode("votes").alias("place", "vote")
    )
    return run.save_table(
        "votes",
        votes.select("line_id", (col("place") + 1).alias("pos"), "book_id", "vote.*"),
    )


def vote_accuracy(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """For each saved line, count the predicted subjects that match the book's labels and sum their scores."""
    run = Run(spark, data, output).require("votes", "labels")
    return run.save_table("vote_accuracy", _accuracy(run))


def vote_accuracy_histograms(
    spark: SparkSession, data: Data, *, bins: int = 10
) -> DataFrame:
    """Compute histograms of hit ratio and hit score over all saved predictions."""
    metrics = {name: col(name) for name in ("ratio", "hit_score")}
    histograms = statistics.histograms(
        materialize(_accuracy(Run(spark, data))), metrics, bins
    )
    return histograms.withColumnRenamed("series", "measure")


def vote_accuracy_fit(spark: SparkSession, data: Data) -> DataFrame:
    """Fit a linear regression of hit ratio on hit score, to check whether confident predictions are more accurate."""
    return statistics.linear_fit(_accuracy(Run(spark, data)), x="hit_score", y="ratio")


def vote_precision_by_position(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the precision at each vote position for labelled books, to decide how many predictions to use."""
    run = Run(spark, data)
    return voting.precision_by_position(_valid_lines(run), voting.ballots(run.labels()))


def _valid_lines(run: Run) -> DataFrame:
    """Return valid ``line_id, book_id, votes`` rows. Typed input has one row per book, so line_id is the book id."""
    if (records := run.vote_records()) is not None:
        return records.select(col("book_id").alias("line_id"), "book_id", "votes")
    parsed = materialize(voting.parse_lines(run.vote_lines()))
    run.quarantine("vote_lines", parsed.where("not is_valid").select("line_id", "line"))
    return parsed.where("is_valid").select("line_id", "book_id", "votes")


def _accuracy(run: Run) -> DataFrame:
    scored = voting.score_votes(_valid_lines(run), voting.ballots(run.labels()))
    return scored.select("line_id", "book_id", "hits", "total", "ratio", "hit_score")

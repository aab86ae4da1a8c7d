"""Jobs that process the stored sparse count vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sqrt

from tomekin.functions import sparse
from tomekin.operators import listing, vectors
from tomekin.plans.run import Data, Run, cleans_up, load_vector_files
from tomekin.sources.file_sets import FileSet


@cleans_up
def load_listed_vectors(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load the listed books' ``<book_id>.json`` files into a table, which other jobs can read much faster.

    Files are selected by name. Unlisted files are never opened, so corruption in them has no effect, but a listed
    file that is not a valid sparse vector fails the job. Listed books without a file are skipped.
    """
    run = Run(spark, data, output).require("vectors", "listing")
    loaded = load_vector_files(
        FileSet(spark, [run.locate("vectors")]),
        listing.listed_books(run.listing()),
        "int",
    )
    columns = (
        "book_id",
        "file_name",
        "vec_size",
        "nnz",
        "vec_data",
        "vec_index",
        "vec_default",
    )
    return run.save_table("vectors", loaded.frame.select(*columns))


def vector_cells(spark: SparkSession, data: Data) -> DataFrame:
    """Explode the vectors into one row per book and word."""
    return vectors.unpack(Run(spark, data).vectors())


def vector_norms(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each vector's token count, exact sum of squares and L2 norm."""
    vec = sparse.vector()
    sums = (
        Run(spark, data)
        .vectors()
        .select(
            "book_id",
            sparse.total(vec).alias("n_tokens"),
            sparse.sum_of_squares(vec).alias("sum_squares"),
        )
    )
    return sums.withColumn("norm", sqrt("sum_squares"))


def vector_lookup(
    spark: SparkSession,
    data: Data,
    *,
    word_ids: Sequence[int] = (0, 1, 412, 13825, 34992, 50000)
) -> DataFrame:
    """Look up the given word ids in every vector."""
    vec, word_id = sparse.vector(), col("word_id")
    lookups = (
        Run(spark, data)
        .vectors()
        .withColumn("word_id", explode(lit(sorted(set(word_ids)))))
    )
    return lookups.select(
        "book_id",
        "word_id",
        sparse.contains(vec, word_id).alias("present"),
        sparse.value_at(vec, word_id).alias("n"),
        sparse.value_at(vec, word_id, col("vec_default")).alias("n_or_default"),
    )


def subject_vector_merge(spark: SparkSession, data: Data) -> DataFrame:
    """Merge book vectors per subject, both by summing and by overwriting entries."""
    run = Run(spark, data)
    return vectors.merge_by_subject(run.vectors(), run.labels())


def subject_vector_fit(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each book's similarity to the other books in each of its subjects, to find suspect labels."""
    run = Run(spark, data)
    return vectors.similarity_to_subjects(run.vectors(), run.labels())

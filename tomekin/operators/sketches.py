"""Approximate corpus statistics from fixed-size sketches, which avoid shuffling individual words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    call_function,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tomekin.functions.text import boundary_words
from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import measure_without_writing

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8 %.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Sketches are pre-aggregated into this many groups so that no single task merges the sketches of all input splits.
_MERGE_GROUPS = 100
# A frequent-items sketch that tracks m items has an error below this factor times (total occurrences / m).
_FREQUENT_ITEMS_ERROR = 3.5


def vocabulary_per_subject(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate each subject's vocabulary size, returning ``subject, n_books, unique_words``.

    Each text is sketched once, regardless of how many subjects it has.
    """
    subjects = labels.groupBy("book_id").agg(collect_set("subject").alias("subjects"))
    words = texts.select(
        "book_id",
        explode_outer(array_distinct(boundary_words(col("text")))).alias("word"),
    )
    book_sketches = words.groupBy("book_id").agg(
        hll_sketch_agg("word", HLL_LOG_REGISTERS).alias("sketch")
    )
    subject_sketches = book_sketches.join(subjects, "book_id").select(
        explode("subjects").alias("subject"), "sketch"
    )
    return subject_sketches.groupBy("subject").agg(
        count("*").alias("n_books"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_words"),
    )


def frequent_words(
    occurrences: DataFrame, stop_words: DataFrame, min_support: float, tolerance: float
) -> DataFrame:
    """Return ``word, n_estimate`` for words with a relative frequency of at least ``min_support``.

    Stop words are removed before counting. No word below ``min_support - tolerance`` is reported, and the error of
    each estimate is at most ``tolerance`` times the total count.
    """
    if not 0 < tolerance < min_support <= 1:
        raise ValueError(
            "The tolerance must be positive and below the share, and the share at most 1."
        )
    error = tolerance / 2
    max_tracked = lit(int(_FREQUENT_ITEMS_ERROR / error) + 1)
    max_reported = lit(min(int(1 / (min_support - tolerance)) + 1, int(1 / error)))

    filtered = lookup_join(
        occurrences, measure_without_writing(stop_words), "word", "left_anti"
    )
    grouped = filtered.withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("group")
    partial_sketches = grouped.agg(
        call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no row; combining requires at least one sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top = merged.select(
        "total",
        inline(call_function("approx_top_k_estimate", col("sketch"), max_reported)),
    )
    frequent = top.where(col("count") >= (min_support - error) * col("total"))
    return frequent.select(col("item").alias("word"), col("count").alias("n_estimate"))


def approx_percentiles(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of ``column`` as ``percent, estimate``.

    Each estimate is an actual value of the column. The result is empty if the column has no non-null values.
    """
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    aggregated = df.agg(
        lit(list(percents)).alias("percent"), estimates.alias("estimate")
    )
    return aggregated.select(inline(arrays_zip("percent", "estimate")))

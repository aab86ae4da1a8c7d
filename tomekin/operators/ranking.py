"""Per-group ranking and global row numbering."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    rint,
    sort_array,
    spark_partition_id,
    struct,
)

from tomekin.functions.building import long_array
from tomekin.sources.scratch import Measured, measure

# Floating-point sums depend on summation order, so scores equal to this many decimals are treated as ties.
TIE_DECIMALS = 9


def round_for_ranking(score: Column | str) -> Column:
    """Round off floating-point noise before ranking. Avoids ``round``, whose string conversion is far slower."""
    scale = 10.0**TIE_DECIMALS
    return rint((col(score) if isinstance(score, str) else score) * scale) / scale


def ranked(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Each group is sorted in one task, so its size must be bounded."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    return ranked(df, group_by, order_by).where(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_by, order_by, 1).drop("rank")


def pack_ranked(df: DataFrame, array_col: str) -> DataFrame:
    """Return one row per ``book_id``, with the other columns collected into ``array_col`` in ``rank`` order."""
    fields = [column for column in df.columns if column not in ("book_id", "rank")]
    entries = sort_array(collect_list(struct("rank", struct(*fields).alias("entry"))))
    return df.groupBy("book_id").agg(entries["entry"].alias(array_col))


def unpack_ranked(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into ranked rows. Inverse of ``pack_ranked``."""
    entries = df.select("book_id", posexplode(array_col).alias("place", "entry"))
    return entries.select("book_id", (col("place") + 1).alias("rank"), "entry.*")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> Measured:
    """Add ``output_col``, a consecutive global row number that begins at ``start`` and follows ``order_by``.

    Each range partition numbers its own rows; only per-partition statistics are collected. The partitions are
    materialized first, because their boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = measure(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        last_range=F.max("_range"),
    )
    offsets = [start] * (1 + (materialized.figures["last_range"] or 0))
    if len(offsets) > 1:
        partition_stats = (
            materialized.frame.groupBy("_range")
            .agg(F.min("_serial"), count("*"))
            .collect()
        )
        for partition_id, first_serial, n_rows in sorted(partition_stats):
            offsets[partition_id] = start - first_serial
            start += n_rows
    row_number = col("_serial") + long_array(offsets)[col("_range")]
    return replace(
        materialized.select(*df.columns, row_number.alias(output_col)), figures={}
    )

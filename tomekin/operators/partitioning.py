"""Repartitioning for stages where Spark's size-based partitioning greatly underestimates the work."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

ROWS_PER_TASK = 5_000_000
# An aggregation holds all of a task's groups in memory, at roughly 100 bytes each.
GROUPS_PER_TASK = 1_000_000


def ensure_parallelism(scan: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan would use at most half the cores; otherwise return it unshuffled.

    ``scan`` must not contain a shuffle or join, because counting its partitions would execute it.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    n_partitions = scan.rdd.getNumPartitions()
    if cores / 2 < n_partitions <= cores and len(scan.inputFiles()) <= cores / 2:
        # Files are split by byte range but read by row group, so most of these splits may be empty.
        n_partitions = scan.select(spark_partition_id()).distinct().count()
    return scan.repartition(cores, key) if n_partitions <= cores / 2 else scan


def repartition_for_expansion(df: DataFrame, key: str, n_output_rows: int) -> DataFrame:
    """Repartition ``df`` by ``key`` ahead of a step that expands it to about ``n_output_rows`` rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_output_rows / ROWS_PER_TASK)), key)


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` for a high-cardinality aggregation (mostly one row per group)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / GROUPS_PER_TASK)), *keys)

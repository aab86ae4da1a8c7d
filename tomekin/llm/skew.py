"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64


class SaltedGroups:
    """A salted grouping of ``frame`` by ``keys``, which must not be null.

    Each row's salt is a hash of ``salt_columns`` modulo the number of shuffle partitions. Aggregates are combined
    map-side, then joined back on key and salt. This spreads a large group across all tasks, while a small group's
    aggregates are replicated at most once per row. ``frame`` is scanned twice.
    """

    def __init__(
        self, frame: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
    ):
        n_salts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = frame.withColumn(
            "salt", pmod(xxhash64(*salt_columns), lit(n_salts)).cast("int")
        )
        self._keys = list(keys)

    def agg(self, *aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, its distinct ``salts`` and the aggregates."""
        return self._rows.groupBy(*self._keys).agg(
            collect_set("salt").alias("salts"), *aggregates
        )

    def join(self, aggregated_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``aggregated_df``, which must derive from ``agg`` and retain its keys and ``salts``."""
        replicated_df = aggregated_df.withColumn("salt", explode("salts")).drop("salts")
        return self._rows.join(replicated_df, [*self._keys, "salt"], how).drop("salt")

    def with_totals(self, *aggregates: Column) -> DataFrame:
        """Add the group's aggregates to every row."""
        return self.join(self.agg(*aggregates))

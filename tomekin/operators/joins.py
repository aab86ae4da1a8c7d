"""Joins for skewed data, where a single key may account for most rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tomekin.sources.scratch import Measured, ensure_measured, materialize, measure

# Parquet can compress many rows, or very wide ones, into few bytes, so a broadcast must meet all three limits.
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_PAYLOAD = 64 * 2**20
# For each N, a key is hot if it has more than 1/N of the rows, so there are fewer than N hot keys. The first
# N whose hot keys have few enough lookup rows to broadcast is used.
HOT_KEY_RARITIES = (100_000, 1_000, 10)
# Hot keys are detected in a sample sized to the row count of this many average keys.
SAMPLED_KEYS = 1_000_000
# Maximum number of row combinations that a single task produces for one key.
MAX_COMBINATIONS = 1_000_000


def fits_broadcast(table: Measured) -> bool:
    """Return whether ``table`` is small enough to broadcast."""
    fits_memory = (
        table.rows <= MAX_BROADCAST_ROWS and table.payload <= MAX_BROADCAST_PAYLOAD
    )
    return fits_memory and table.bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: Measured) -> DataFrame:
    """Hint one join with ``table``: broadcast if it fits, else sort-merge. Spark would decide by file size alone."""
    return (
        broadcast(table.frame) if fits_broadcast(table) else table.frame.hint("merge")
    )


def lookup_join(
    facts: DataFrame,
    lookup: Measured | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` without sending all rows of a hot key to one task.

    The lookup is measured, and broadcast if it is small. Otherwise only its rows for the hot keys of ``facts`` are
    broadcast, and the remaining facts are shuffled; if even those rows do not fit, hot keys are salted on both sides.
    Both fallbacks scan ``facts`` three times; set ``costly`` to materialize it first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps or drops rows of its left side; it cannot be {how!r}."
        )
    keys = [on] if isinstance(on, str) else list(on)
    lookup = ensure_measured(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup.frame), keys, how)
    return _split_join(materialize(facts) if costly else facts, lookup, keys, how)


def cross_join_per_key(
    required: Sequence[DataFrame], optional: Sequence[DataFrame], key: str
) -> DataFrame:
    """Return the Cartesian product of the tables' rows for each key present in all ``required`` tables.

    An ``optional`` table without the key contributes nulls. Keys with very many combinations are salted across tasks.
    The tables are scanned several times.
    """
    tables = [*required, *optional]
    join_types = ["inner"] * (len(required) - 1) + ["left"] * len(optional)
    tagged = reduce(
        DataFrame.union,
        [table.select(key, lit(i).alias("table")) for i, table in enumerate(tables)],
    )
    row_counts = [
        greatest(count_if(col("table") == i), lit(1.0)) for i in range(len(tables))
    ]
    output_sizes = tagged.groupBy(key).agg(math.prod(row_counts).alias("size"))
    hot_keys = measure(output_sizes.where(col("size") > MAX_COMBINATIONS).select(key))

    def join_tables(filter_how: str | None) -> DataFrame:
        df, *others = [
            lookup_join(table, hot_keys, key, filter_how) if filter_how else table
            for table in tables
        ]
        for table, how in zip(others, join_types):
            df = (
                _salted_join(df, table, [key], how)
                if filter_how == "left_semi"
                else df.join(table, key, how)
            )
        return df

    return (
        join_tables("left_anti").union(join_tables("left_semi"))
        if hot_keys.rows
        else join_tables(None)
    )


def _split_join(
    facts: DataFrame, lookup: Measured, keys: list[str], how: str
) -> DataFrame:
    sample = facts.select(*keys).sample(
        SAMPLED_KEYS / max(lookup.rows, SAMPLED_KEYS), seed=0
    )
    key_counts = measure(
        sample.groupBy(*keys).count(), total=F.sum("count"), largest=F.max("count")
    )
    total, max_count = (key_counts.figures[name] or 0 for name in ("total", "largest"))
    thresholds = [
        threshold
        for rarity in HOT_KEY_RARITIES
        if (threshold := max(1, total // rarity)) < max_count
    ]
    if not thresholds:
        return facts.join(broadcast_if_small(lookup), keys, how)

    def filter_hot_keys(df: DataFrame, threshold: int, filter_how: str) -> DataFrame:
        return df.join(
            broadcast(key_counts.frame.where(col("count") > threshold).select(*keys)),
            keys,
            filter_how,
        )

    for threshold in thresholds:
        hot_lookup = measure(filter_hot_keys(lookup.frame, threshold, "left_semi"))
        if fits_broadcast(hot_lookup):
            hot_joined = filter_hot_keys(facts, threshold, "left_semi").join(
                broadcast(hot_lookup.frame), keys, how
            )
            break
    else:
        threshold = thresholds[0]
        hot_joined = _salted_join(
            filter_hot_keys(facts, threshold, "left_semi"),
            filter_hot_keys(lookup.frame, threshold, "left_semi"),
            keys,
            how,
        )
    cold_lookup = filter_hot_keys(lookup.frame, threshold, "left_anti").hint("merge")
    return hot_joined.union(
        filter_hot_keys(facts, threshold, "left_anti").join(cold_lookup, keys, how)
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join keys that are hot on both sides: each side is salted on one axis of a grid and replicated along the other.

    Salts are hashed from the row content, so that a retried task partitions its rows the same way.
    """
    if how != "inner":
        right_keys = measure(right.select(*keys).distinct())
        if how != "left":
            return left.join(broadcast_if_small(right_keys), keys, how)
        left = materialize(left)
        unmatched_keys = (
            left.select(*keys).distinct().join(right_keys.frame, keys, "left_anti")
        )
        right = right.unionByName(unmatched_keys, allowMissingColumns=True)
    n_salts = (
        math.isqrt(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64("*"), lit(n_salts)).cast("int"))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_salts - 1)))
        )

    salted_keys = [*keys, "_row", "_column"]
    salted_left = salt_and_replicate(left, "_row", "_column").repartition(
        n_salts * n_salts, *salted_keys
    )
    return salted_left.join(
        salt_and_replicate(right, "_column", "_row").hint("merge"), salted_keys
    ).drop("_row", "_column")

"""Prepare a large exact search by ordering books by similarity and computing lower bounds on their top-k scores.

Both steps have a constant cost per book. They only affect how much ``bounds`` can prune, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_size, col, floor, least, lit
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tomekin.functions.building import array_literal
from tomekin.operators.blocks import (
    Block,
    cosine_strips,
    cosines,
    split_table,
    release_memory,
)
from tomekin.operators.sampling import lot
from tomekin.operators.tiles import BROADCAST_ENTRIES, Prepared
from tomekin.sources.scratch import materialize
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Books are clustered around sampled *pivots*: at most MAX_PIVOTS in total, and one per BOOKS_PER_PIVOT books.
MAX_PIVOTS, BOOKS_PER_PIVOT = 1024, 8
# Average group size as a fraction of a part's capacity. Leaves headroom because group sizes vary.
_GROUP_FILL_FACTOR = 0.9


def with_similarity_position(books: Prepared) -> Prepared:
    """Add ``place``, a position in [0, 1) such that books with nearby positions tend to be similar.

    Pivots are ordered along a greedy nearest-neighbour path, and each book is assigned to its nearest pivot. Each pivot
    gets an interval proportional to its book count, so positions are uniform even if most books are duplicates. This
    holds separately for corpus and non-corpus books.
    """
    pivots = _sample_pivots(books)
    if not pivots.num_rows:
        return replace(books, frame=books.frame.withColumn("place", lot(1)))
    broadcast_pivots = books.frame.sparkSession.sparkContext.broadcast(pivots)
    part_size = books.part_books

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_block = Block(broadcast_pivots.value)
        for part in (
            part
            for batch in batches
            for part in split_table(pa.Table.from_batches([batch]), part_size)
        ):
            nearest = np.concatenate(
                [
                    sims.argmax(axis=1)
                    for _, sims in cosine_strips(Block(part), pivot_block)
                ]
            )
            yield from part.append_column("pivot", pa.array(nearest)).to_batches()
        release_memory()

    assigned = materialize(
        books.frame.mapInArrow(
            assign_pivots, StructType(list(books.frame.schema)).add("pivot", "long")
        )
    )
    corpus_flag = (col("pool") >= 0).cast("int")
    counts = np.zeros((2, pivots.num_rows))
    for in_corpus, pivot, n_books in (
        assigned.groupBy(corpus_flag, "pivot").count().collect()
    ):
        counts[in_corpus, pivot] = n_books
    fractions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    start, width = (
        array_literal(table.tolist(), "array<array<double>>")[corpus_flag][col("pivot")]
        for table in (np.cumsum(fractions, axis=1) - fractions, fractions)
    )
    return replace(
        books, frame=assigned.withColumn("place", start + width * lot(1)).drop("pivot")
    )


def with_lower_bounds(books: Prepared, k: int, n_pools: int = 1) -> Prepared:
    """Add ``floors`` to books with a ``place``: a per-pool lower bound on the ``k``-th best cosine with other books.

    Bounds are computed from a few thousand nearby books, and are ``-inf`` if too few of those are in the pool.
    """
    part_size = books.part_books
    n_groups = max(1, math.ceil(books.books / (part_size * _GROUP_FILL_FACTOR)))

    def add_lower_bounds(group: pa.Table) -> pa.Table:
        parts = split_table(group.drop_columns("nearby").sort_by("pool"), part_size)
        release_memory()
        return pa.concat_tables(
            part.append_column("floors", _kth_best_scores(Block(part), k, n_pools))
            for part in parts
        )

    group_id = least(floor(col("place") * n_groups), lit(n_groups - 1)).cast("int")
    groups = (
        books.frame.withColumn("nearby", group_id)
        .repartitionById(n_groups, "nearby")
        .groupBy("nearby")
    )
    schema = StructType(list(books.frame.schema)).add("floors", ArrayType(DoubleType()))
    return replace(
        books, frame=materialize(groups.applyInArrow(add_lower_bounds, schema))
    )


def _sample_pivots(books: Prepared) -> pa.Table:
    """Return sampled pivots in nearest-neighbour path order. Very long vectors are skipped to bound the entry count."""
    max_entries = min(math.ceil(2 * books.mean_entries), BROADCAST_ENTRIES)
    n_pivots = min(
        MAX_PIVOTS,
        math.ceil(books.books / BOOKS_PER_PIVOT),
        BROADCAST_ENTRIES // max(max_entries, 1),
    )
    sampled = books.frame.where(
        (lot(0) * books.books < n_pivots)
        & array_size("vec_index").between(1, max_entries)
    )
    pivots = (
        sampled.select("book_id", "vec_index", "vec_data")
        .limit(n_pivots)
        .toArrow()
        .sort_by("book_id")
    )
    if not pivots.num_rows:
        return pivots
    block, path = Block(pivots), [0]
    sims = cosines(block, block)
    while len(path) < len(block):
        sims[:, path[-1]] = -1
        path.append(int(sims[path[-1]].argmax()))
    return pivots.take(path)


def _kth_best_scores(block: Block, k: int, n_pools: int) -> pa.Array:
    lower_bounds = np.full((len(block), n_pools), -np.inf)
    pools = [
        (pool, run)
        for pool, run in block.runs_of("pool")
        if pool >= 0 and run.stop - run.start >= k
    ]
    for strip, sims in cosine_strips(block, block):
        np.fill_diagonal(sims[:, strip], -np.inf)
        for pool, members in pools:
            lower_bounds[strip, pool] = np.partition(sims[:, members], -k, axis=1)[
                :, -k
            ]
    return pa.ListArray.from_arrays(
        np.arange(0, lower_bounds.size + 1, n_pools, np.int32), lower_bounds.ravel()
    )

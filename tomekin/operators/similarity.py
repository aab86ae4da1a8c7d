"""Exact all-pairs and nearest-neighbour cosine similarity search over packed vectors. Entries must be positive.

Pass a ``SearchMetrics`` as ``effort`` to record how much work a search prunes.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tomekin.functions import sparse
from tomekin.functions.building import long_array
from tomekin.operators import arrangement, copies, tiles
from tomekin.operators.blocks import (
    Block,
    TopKAccumulator,
    cosine_strips,
    dot_strips,
    masked_cell_indices,
)
from tomekin.operators.bounds import SearchMetrics, cosines_above, candidate_block_pairs
from tomekin.operators.joins import lookup_join
from tomekin.operators.partitioning import repartition_for_expansion
from tomekin.operators.ranking import TIE_DECIMALS, round_for_ranking, top_k
from tomekin.operators.vectors import unpack
from tomekin.sources.scratch import measure
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NEIGHBORS = 10
# Up to this many books, pruning costs more than the comparisons it saves.
PRUNE_ABOVE = 50_000

_NEIGHBOR_SCHEMA = "book_id bigint, neighbor_id bigint, sim double, pool int"
# Rounding tolerance: pairs this far below a threshold are kept until Spark has rounded their similarity.
_SLACK = 10.0**-TIE_DECIMALS


def overlapping_pairs(vectors: DataFrame) -> DataFrame:
    """Return ``book_a, book_b, dot, sim`` with ``book_a < book_b`` for all count vectors that share a word."""
    tiling = tiles.all_with_all(tiles.prepare(vectors), all_written=True)
    return tiling.compare(
        _overlaps, "book_a bigint, book_b bigint, dot bigint, sim double"
    )


def pairs_at_least(
    vectors: DataFrame, threshold: float, effort: SearchMetrics | None = None
) -> DataFrame:
    """Return ``book_a, book_b, sim`` with ``book_a < book_b`` for all pairs with similarity at least ``threshold``.

    In a large corpus, prefix filtering limits candidates to books that share a sufficiently rare word; higher
    thresholds prune more. A candidate pair is fully scored only if its residual-norm bound can reach the threshold.
    """
    books = tiles.prepare(vectors)
    if books.books <= PRUNE_ABOVE:
        return pairs_in_tiling(tiles.all_with_all(books), threshold, effort)
    return pairs_in_tiling(
        tiles.tile_within_buckets(
            books, _prefix_filter_buckets(books.frame, threshold)
        ),
        threshold,
        effort,
    )


def pairs_in_tiling(
    tiling: tiles.Tiling | tiles.BroadcastScan,
    threshold: float,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return ``book_a, book_b, sim`` for the distinct pairs in ``tiling`` with similarity at least ``threshold``."""
    check_threshold(threshold)
    kernel = partial(_pairs_above, floor=max(threshold - _SLACK, 0.0), effort=effort)
    pairs = tiling.compare(kernel, "book_a bigint, book_b bigint, sim double").where(
        round_for_ranking("sim") >= threshold
    )
    return deduplicate_pairs(pairs) if tiling.repeats else pairs


def check_threshold(threshold: float) -> None:
    """Raise ``ValueError`` for a threshold outside (0, 1], which would match every pair or none."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs scored in multiple tiles. Their ``sim`` may differ in the last bit, so keep the maximum."""
    return pairs.groupBy(*pairs.drop("sim").columns).agg(F.max("sim").alias("sim"))


def nearest(
    vectors: DataFrame,
    k: int = NEIGHBORS,
    candidates: DataFrame | None = None,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return ``book_id, rank, neighbor_id, sim`` for each book's ``k`` nearest neighbours that share a word with it.

    ``candidates`` optionally restricts neighbours to a set of distinct ``book_id`` values. Ties go to the lower id.
    """
    return nearest_within(
        tiles.prepare(mark_candidates(vectors, candidates)), k, effort
    )


def nearest_within(
    books: tiles.Prepared, k: int, effort: SearchMetrics | None = None
) -> DataFrame:
    """Like ``nearest``, for vectors that are already marked and prepared. Two non-candidates are never compared.

    In a large corpus, each book first gets a similarity lower bound from similar books. A tile then emits no rows
    below that bound, and skips the book if the other block cannot reach it.
    """

    def search(subset: tiles.Prepared) -> DataFrame:
        if subset.books > PRUNE_ABOVE:
            subset = arrangement.with_lower_bounds(
                arrangement.with_similarity_position(subset), k
            )
        queries = subset.outsiders(col("pool") < 0, subset.books - subset.corpus_books)
        return top_k_neighbors(
            neighbors_in_tiling(
                tiles.tile_with_corpus(subset.corpus(), queries, within_corpus=True),
                k,
                effort,
            ),
            k,
        )

    return copies.search_neighbors_deduplicated(books, k, search)


def nearest_incremental(
    vectors: DataFrame, k: int, effort: SearchMetrics | None = None
) -> DataFrame:
    """Like ``nearest_within``, but reuse the ``neighbors`` previously computed among unchanged books.

    That column holds up to ``k`` ``struct<neighbor_id, sim>`` entries, best first, and is null for the other books.
    Two unchanged books are never compared, and each only gets candidates that can displace its k-th neighbour.
    """
    is_unchanged = isnotnull("neighbors")
    kth_sim = get("neighbors", k - 1)["sim"]
    n_entries = array_size("vec_index")
    is_candidate = col("pool") >= 0
    aggregates = {}
    for name, condition in {"settled": is_unchanged, "changed": ~is_unchanged}.items():
        aggregates[name] = count_if(condition)
        aggregates[f"{name}_offered"] = count_if(condition & is_candidate)
        aggregates[f"{name}_entries"] = coalesce(
            avg(when(condition, n_entries)), lit(0.0)
        )
    books = measure(
        vectors.withColumn("floors", array(coalesce(kth_sim, lit(-np.inf)))),
        **aggregates,
    )

    def prepare_subset(name: str, condition: Column) -> tiles.Prepared:
        sizes = (
            books.figures[name + suffix] for suffix in ("", "_offered", "_entries")
        )
        return tiles.Prepared(
            books.frame.where(condition).drop("neighbors"), *sizes, books.bytes
        )

    unchanged = prepare_subset("settled", is_unchanged)
    changed = prepare_subset("changed", ~is_unchanged)
    cross_pairs = neighbors_in_tiling(
        tiles.tile_against_corpus(unchanged, changed), k, effort
    )
    changed_pairs = nearest_within(
        replace(changed, frame=changed.frame.drop("floors")), k, effort
    ).drop("rank")
    existing = books.frame.select("book_id", inline("neighbors"))
    return top_k_neighbors(
        deduplicate_pairs(
            existing.unionByName(cross_pairs)
            .unionByName(changed_pairs)
            .repartition("book_id")
        ),
        k,
    )


def pad_neighbors(
    neighbors: DataFrame, queries: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    """Pad each ``book_id`` in ``queries`` to ``k`` neighbours, scoring books with no shared word as 0.

    Ties go to the lower id, so only the ``k + 1`` lowest ids in ``corpus`` are needed.
    """
    lowest_ids = [
        book_id
        for (book_id,) in corpus.select("book_id").orderBy("book_id").take(k + 1)
    ]
    padding = queries.select(
        "book_id",
        explode(long_array(lowest_ids)).alias("neighbor_id"),
        lit(0.0).alias("sim"),
    )
    candidates = neighbors.drop("rank").unionByName(
        padding.where("book_id != neighbor_id")
    )
    return top_k_neighbors(deduplicate_pairs(candidates.repartition("book_id")), k)


def nearest_in_corpus(
    queries: tiles.Prepared, corpus: tiles.Prepared, k: int = NEIGHBORS
) -> DataFrame:
    """Like ``nearest``, but only for the books in ``queries`` and with neighbours only from ``corpus``."""
    query_books = queries.outsiders(lit(True), queries.books)
    return top_k_neighbors(
        neighbors_in_tiling(tiles.tile_against_corpus(corpus, query_books), k), k
    )


def nearest_by_fold(
    vectors: DataFrame,
    n_folds: int,
    k: int = NEIGHBORS,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return ``book_id, neighbor_id, neighbor_fold, sim`` for each book's ``k`` nearest neighbours in every ``fold``.

    All pairs are eligible, scoring 0 if they share no word. ``sim`` is rounded so that ties compare equal. In a large
    corpus each book has a lower bound per fold, as in ``nearest_within``.
    """

    def assign_block_by_fold(n_blocks: int) -> Column:
        within_fold = pmod(xxhash64("book_id"), lit(n_blocks))
        return F.floor((col("fold") * n_blocks + within_fold) / n_folds)

    def search(books: tiles.Prepared) -> DataFrame:
        if books.books > PRUNE_ABOVE:
            tiling = tiles.all_with_all(
                arrangement.with_lower_bounds(
                    arrangement.with_similarity_position(books), k, n_folds
                )
            )
        else:
            tiling = tiles.all_with_all(books, assign_block_by_fold)
        neighbors = tiling.compare(
            partial(_nearest_per_pool, k=k, above=-1.0, effort=effort), _NEIGHBOR_SCHEMA
        ).select(
            "book_id",
            "neighbor_id",
            col("pool").alias("neighbor_fold"),
            round_for_ranking("sim").alias("sim"),
        )
        return top_k(
            neighbors, ["book_id", "neighbor_fold"], [desc("sim"), "neighbor_id"], k
        ).drop("rank")

    return copies.search_neighbors_deduplicated(
        tiles.prepare(vectors.withColumn("pool", col("fold"))), k, search
    )


def explain_nearest(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` words that contribute most to each book's similarity with its nearest neighbour.

    The output columns are ``book_id, neighbor_id, sim, place, word_id, contribution``.
    """
    books = tiles.prepare(vectors)
    pairs = repartition_for_expansion(
        nearest_within(books, 1).drop("rank"),
        "book_id",
        int(books.books * books.mean_entries),
    )
    book_vec = sparse.vector()
    neighbor_vec = col("other")
    neighbor_vectors = books.frame.select(
        col("book_id").alias("neighbor_id"), book_vec.alias("other")
    )
    joined = lookup_join(pairs, neighbor_vectors, "neighbor_id", costly=True).join(
        books.frame, "book_id"
    )
    shared_words = joined.withColumn(
        "lengths", sparse.norm(book_vec) * sparse.norm(neighbor_vec)
    ).select(
        "book_id",
        "neighbor_id",
        "sim",
        "lengths",
        inline(sparse.intersect_entries(book_vec, neighbor_vec)),
    )
    terms = shared_words.withColumn(
        "contribution", col("left") * col("right") / col("lengths")
    )
    top_terms = top_k(
        terms, ["book_id"], [round_for_ranking("contribution").desc(), "word_id"], k
    )
    return top_terms.select(
        "book_id",
        "neighbor_id",
        "sim",
        col("rank").alias("place"),
        "word_id",
        "contribution",
    )


def mark_candidates(vectors: DataFrame, candidates: DataFrame | None) -> DataFrame:
    """Add ``pool``: 0 for candidate neighbours (all books by default) and -1 for the rest."""
    if candidates is None:
        return vectors.withColumn("pool", lit(0))
    # Force a sort-merge join: ids are so small on disk that Spark would otherwise broadcast millions of them.
    pools = candidates.select("book_id", lit(0).alias("pool")).hint("merge")
    return vectors.join(pools, "book_id", "left").fillna({"pool": -1})


def neighbors_in_tiling(
    tiling: tiles.Tiling | tiles.BroadcastScan,
    k: int,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return ``book_id, neighbor_id, sim`` for each marked book's top ``k`` neighbours per tile."""
    return tiling.compare(
        partial(_nearest_per_pool, k=k, above=0.0, effort=effort), _NEIGHBOR_SCHEMA
    ).drop("pool")


def top_k_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    """Rank each book's distinct neighbours by similarity and keep the top ``k``."""
    top_neighbors = top_k(
        neighbors, ["book_id"], [round_for_ranking("sim").desc(), "neighbor_id"], k
    )
    return top_neighbors.select("book_id", "rank", "neighbor_id", "sim")


def _prefix_filter_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``book_id, bucket`` with one bucket per word that passes the prefix filter.

    Each book's most common words are dropped while their share of its norm stays below the threshold. If all words
    shared by two books are in the dropped prefix of one of them, the Cauchy-Schwarz inequality bounds their cosine
    below the threshold (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
    """
    entries = unpack(vectors).select(
        "book_id", "word_id", F.pow("n", 2).alias("square")
    )
    with_doc_freq = lookup_join(
        entries, entries.groupBy("word_id").agg(count("*").alias("df")), "word_id"
    )
    window = Window.partitionBy("book_id").orderBy(desc("df"), "word_id")
    cumulative = F.sum("square").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("square").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    indexed = with_doc_freq.withColumn("reach", sqrt(cumulative / total)).where(
        col("reach") >= threshold - _SLACK
    )
    return indexed.select("book_id", col("word_id").cast("bigint").alias("bucket"))


def _pair_batch(
    left_ids: np.ndarray, right_ids: np.ndarray, **figures: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "book_a": np.minimum(left_ids, right_ids),
            "book_b": np.maximum(left_ids, right_ids),
            **figures,
        }
    )


def _overlaps(left: Block, right: Block) -> Iterator[pa.RecordBatch]:
    for strip, dots in dot_strips(left, right):
        rows, columns = masked_cell_indices(dots > 0, strip, left is right)
        dot = dots[rows, columns].astype(np.int64)
        sim = dot / (left.norms[strip][rows] * right.norms[columns])
        yield _pair_batch(left.ids[strip][rows], right.ids[columns], dot=dot, sim=sim)


def _pairs_above(
    left: Block, right: Block, floor: float, effort: SearchMetrics | None
) -> Iterator[pa.RecordBatch]:
    for rows, columns, sims in cosines_above(left, right, floor, effort):
        yield _pair_batch(left.ids[rows], right.ids[columns], sim=sims)


def _nearest_per_pool(
    left: Block, right: Block, k: int, above: float, effort: SearchMetrics | None
) -> Iterator[pa.RecordBatch]:
    """Yield each book's top ``k`` neighbours per ``pool`` of the other block, skipping negative pools."""

    def min_lower_bounds(queries: Block, candidates: Block) -> np.ndarray:
        bounds = [
            _floors(queries, pool, above)
            for pool, _ in candidates.runs_of("pool")
            if pool >= 0
        ]
        return np.min([np.full(len(queries), np.inf), *bounds], axis=0)

    has_bounds = "floors" in left.table.column_names and left is not right
    bounds = (
        [min_lower_bounds(left, right), min_lower_bounds(right, left)]
        if has_bounds
        else None
    )
    for block_pair in candidate_block_pairs(left, right, bounds, effort):
        for batch in _nearest_in_block_pair(*block_pair, k, above):
            if effort:
                effort.rows.add(batch.num_rows)
            yield batch


def _nearest_in_block_pair(
    left: Block, right: Block, bidirectional: bool, k: int, above: float
) -> Iterator[pa.RecordBatch]:
    """Accumulate the top ``k`` over cosine strips: by row for ``left`` and, if bidirectional, by column for ``right``."""

    def init_accumulators(
        queries: Block, candidates: Block
    ) -> list[tuple[int, slice, TopKAccumulator]]:
        pools = [
            (pool, members) for pool, members in candidates.runs_of("pool") if pool >= 0
        ]
        return [
            (
                pool,
                members,
                TopKAccumulator(_floors(queries, pool, above), k, TIE_DECIMALS),
            )
            for pool, members in pools
        ]

    left_accs = init_accumulators(left, right)
    right_accs = init_accumulators(right, left) if bidirectional else []
    _, self_rows, self_columns = np.intersect1d(
        left.ids, right.ids, assume_unique=True, return_indices=True
    )
    for strip, sims in cosine_strips(left, right):
        in_strip = (self_rows >= strip.start) & (self_rows < strip.stop)
        sims[self_rows[in_strip] - strip.start, self_columns[in_strip]] = -np.inf
        for _, members, acc in left_accs:
            acc.add(sims[:, members], strip.start, members.start)
        for _, members, acc in right_accs:
            start = max(members.start, strip.start)
            end = min(members.stop, strip.stop)
            if start < end:
                acc.add(sims[start - strip.start : end - strip.start].T, 0, start)
    for queries, candidates, accs in (
        (left, right, left_accs),
        (right, left, right_accs),
    ):
        for pool, _, acc in accs:
            rows, columns, sims = acc.best()
            ids = {"book_id": queries.ids[rows], "neighbor_id": candidates.ids[columns]}
            yield pa.record_batch(
                ids | {"sim": sims, "pool": np.full(len(rows), pool, np.int32)}
            )


def _floors(queries: Block, pool: int, above: float) -> np.ndarray:
    """Return each query's exclusive similarity lower bound, relaxed so that ties after rounding still qualify."""
    if "floors" not in queries.table.column_names:
        return np.full(len(queries), above)
    return np.maximum(
        pc.list_element(queries.table["floors"], int(pool)).to_numpy() - 2 * _SLACK,
        above,
    )

"""Deduplicate identical vectors before a similarity search.

Ties are broken by lowest id, so only the first ``k + 1`` identical vectors in a pool can be among a book's ``k``
nearest neighbours. The remaining *excess duplicates* all have the same neighbours as the last of those ``k + 1``.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, xxhash64

from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import top_k
from tomekin.operators.tiles import Prepared, prepare
from tomekin.sources.scratch import materialize, measure

# Up to this many books, detecting duplicates takes longer than comparing them.
LOOK_ABOVE = 20_000
# Below this fraction of excess duplicates, the anti join that removes them costs more than it saves.
MIN_SURPLUS_SHARE = 0.02

_HASH = ["hash_0", "hash_1"]


def search_neighbors_deduplicated(
    books: Prepared, k: int, search: Callable[[Prepared], DataFrame]
) -> DataFrame:
    """Compute ``search(books)``, the ``k`` neighbours per book and pool, reusing results for excess duplicates."""
    if books.books <= LOOK_ABOVE:
        return search(books)
    duplicates = measure(
        _find_excess_duplicates(books.frame, k), in_corpus=count_if(col("pool") >= 0)
    )
    if duplicates.rows <= MIN_SURPLUS_SHARE * books.books:
        return search(books)

    deduplicated = replace(
        books,
        frame=materialize(books.frame.join(duplicates.frame, "book_id", "left_anti")),
        books=books.books - duplicates.rows,
        corpus_books=books.corpus_books - duplicates.figures["in_corpus"],
    )
    neighbors = materialize(search(deduplicated))
    representatives = duplicates.frame.select("stand_in").distinct()
    reused_neighbors = neighbors.withColumnRenamed("book_id", "stand_in").join(
        representatives, "stand_in", "left_semi"
    )
    return neighbors.unionByName(
        lookup_join(duplicates.frame.drop("pool"), reused_neighbors, "stand_in").drop(
            "stand_in"
        )
    )


def search_pairs_deduplicated(
    books: Prepared, search: Callable[[Prepared], DataFrame]
) -> DataFrame:
    """Run ``search`` on deduplicated vectors and expand its ``book_a, book_b, sim`` rows to all duplicates."""
    hashed = _with_vector_hash(books.frame)
    duplicate_groups = (
        hashed.groupBy(_HASH)
        .agg(F.min("book_id").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    members = measure(
        lookup_join(hashed, duplicate_groups, _HASH).select("book_id", "first")
    )
    if not members.rows:
        return search(books)
    deduplicated = books.frame.join(
        members.frame.where("book_id != first"), "book_id", "left_anti"
    )
    self_pairs = members.frame.where("book_id = first").withColumn("sim", lit(1.0))
    pairs = (
        search(prepare(deduplicated))
        .union(self_pairs)
        .withColumn("is_own", col("book_a") == col("book_b"))
    )
    for book_col in ("book_a", "book_b"):
        member_lookup = members.select(col("first").alias(book_col), "book_id")
        pairs = lookup_join(
            pairs.repartition("book_a", "book_b"),
            member_lookup,
            book_col,
            "left",
            costly=True,
        )
        pairs = pairs.withColumn(book_col, coalesce("book_id", book_col)).drop(
            "book_id"
        )
    unique_pairs = pairs.where("not is_own or book_a < book_b")
    return unique_pairs.selectExpr(
        "least(book_a, book_b) as book_a", "greatest(book_a, book_b) as book_b", "sim"
    )


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    """Return ``book_id, pool`` and a 128-bit hash, in two columns, that identifies duplicate vectors."""
    hash_cols = (
        xxhash64(lit(salt), "pool", "vec_index", "vec_data").alias(name)
        for salt, name in enumerate(_HASH)
    )
    return vectors.select("book_id", "pool", *hash_cols)


def _find_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Return ``book_id, pool, stand_in`` per excess duplicate, where ``stand_in`` is its group's last retained book."""
    hashed = _with_vector_hash(vectors)
    representatives = top_k(hashed, _HASH, ["book_id"], k + 1).where(
        col("rank") == k + 1
    )
    members = lookup_join(
        hashed, representatives.select(*_HASH, col("book_id").alias("stand_in")), _HASH
    )
    return members.where(col("book_id") > col("stand_in")).drop(*_HASH)

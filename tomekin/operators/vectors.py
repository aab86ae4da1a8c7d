"""Sparse word vectors in two formats.

*Cells* are ``book_id, word_id, n`` rows in coordinate (COO) format, suited to grouping and joining by word. *Packed*
vectors are ``book_id, vec_index, vec_data`` rows with ascending word ids, suited to storing and comparing books.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    inline_outer,
    isnotnull,
    lit,
    log10,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tomekin.operators.joins import lookup_join
from tomekin.operators.partitioning import repartition_for_aggregation
from tomekin.sources.scratch import Measured, ensure_measured, materialize, measure

PACKED_COLUMNS = ("book_id", "vec_index", "vec_data")
# Weights up to this magnitude are treated as rounding error and dropped.
NEGLIGIBLE_WEIGHT = 10 * sys.float_info.epsilon

# Sums of squared counts over a whole subject overflow 64 bits, and doubles would lose precision when subtracted.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def encode_words(counts: DataFrame, dictionary: Measured) -> DataFrame:
    """Add ``word_id`` to ``book_id, word, n`` counts, dropping out-of-vocabulary words."""
    return lookup_join(counts, dictionary.select("word", "word_id"), "word")


def encode_stems(
    token_counts: DataFrame, stemmed: DataFrame, dictionary: DataFrame, books: DataFrame
) -> DataFrame:
    """Build a packed vector of stem counts for each of ``books``; empty if none of its stems is in the dictionary.

    Each distinct token is looked up once. A single shuffle by book serves both the per-stem aggregation and packing.
    Partitions are sized by counting the rows of ``token_counts``, so it should be materialized.
    """
    stem_ids = dictionary.select(col("word").alias("stem"), "word_id")
    token_ids = stemmed.join(stem_ids, "stem").select("word", "word_id")
    encoded_counts = lookup_join(token_counts, token_ids, "word").drop("word")
    cells = encoded_counts.unionByName(
        books.select("book_id"), allowMissingColumns=True
    )
    by_book = repartition_for_aggregation(cells, ["book_id"], token_counts.count())
    return pack(by_book.groupBy("book_id", "word_id").agg(F.sum("n").alias("n")))


def pack(
    cells: DataFrame, value_col: str = "n", keys: Sequence[str] = ("book_id",)
) -> DataFrame:
    """Aggregate cells into one packed vector per book. A null ``value_col`` keeps the book but adds no entry."""
    entry = struct(
        col("word_id").cast("int").alias("word_id"), col(value_col).alias("value")
    )
    books = cells.groupBy(*keys).agg(
        sort_array(collect_list(when(isnotnull(value_col), entry))).alias("entries")
    )
    return books.select(
        *keys,
        col("entries.word_id").alias("vec_index"),
        col("entries.value").alias("vec_data")
    )


def unpack(vectors: DataFrame) -> DataFrame:
    """Explode packed vectors into ``book_id, word_id, n, pos``, where ``pos`` is the entry's position in the vector."""
    cells = vectors.select("book_id", posexplode(_entries()).alias("pos", "entry"))
    return cells.select("book_id", "entry.word_id", "entry.n", "pos")


def to_stored_schema(vectors: DataFrame, size: Column) -> DataFrame:
    """Convert packed vectors to the storage schema."""
    return vectors.select(
        "book_id",
        size.cast("int").alias("vec_size"),
        array_size("vec_index").alias("nnz"),
        "vec_data",
        "vec_index",
        lit(0).alias("vec_default"),
    )


def document_frequencies(vectors: Measured) -> DataFrame:
    """Return ``word_id, df, total_n, idf`` with ``idf = log10(N / df)``, where N includes empty vectors."""
    word_stats = (
        unpack(vectors.frame)
        .groupBy("word_id")
        .agg(count("*").alias("df"), F.sum("n").alias("total_n"))
    )
    return word_stats.withColumn("idf", log10(vectors.rows / col("df")))


def tfidf_cells(vectors: DataFrame | Measured) -> DataFrame:
    """Explode vectors into ``word_id, n, weight`` cells with ``weight = n * idf``, preserving other columns.

    The weight is null for a word that occurs in every book, and an empty vector yields a single cell of nulls.
    """
    measured = ensure_measured(vectors)
    return _weighted_cells(measured.frame, document_frequencies(measured))


def tfidf(vectors: DataFrame | Measured) -> DataFrame:
    """Convert packed count vectors to TF-IDF vectors, empty if no weight remains. Other columns are preserved."""
    measured = ensure_measured(vectors)
    return apply_idf(measured.frame, document_frequencies(measured))


def apply_idf(vectors: DataFrame, idfs: DataFrame | Measured) -> DataFrame:
    """Like ``tfidf``, but use precomputed ``word_id, idf`` rows. Words missing from ``idfs`` are dropped."""
    return pack(_weighted_cells(vectors, idfs), "weight", _other_columns(vectors))


def merge_by_subject(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge each subject's book vectors into one ``subject, n_books, nnz, vec_index, summed, latest`` row.

    ``summed`` holds each word's total count; ``latest`` holds its count from the highest book id. Words are aggregated
    before packing, so a subject's group is bounded by the dictionary size regardless of how many books it has.
    """
    members = _subject_members(vectors, labels)
    word_counts = (
        _subject_cells(members)
        .groupBy("subject", "word_id")
        .agg(F.sum("n").alias("summed"), max_by("n", "book_id").alias("latest"))
    )
    packed = word_counts.groupBy("subject").agg(
        sort_array(collect_list(struct("word_id", "summed", "latest"))).alias("entries")
    )
    book_counts = (
        members.select(explode("subjects").alias("subject")).groupBy("subject").count()
    )
    entries = coalesce("entries", array())
    return book_counts.join(packed, "subject", "left").select(
        "subject",
        col("count").alias("n_books"),
        array_size(entries).alias("nnz"),
        entries["word_id"].alias("vec_index"),
        entries["summed"].alias("summed"),
        entries["latest"].alias("latest"),
    )


def similarity_to_subjects(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each book's cosine similarity to the sum of the other books in each of its subjects.

    Returns ``book_id, subject, n_common, dot, sim``. The leave-one-out sum is never built per book: it equals the
    subject total minus the book's own vector, so its norm follows from
    ``|total|^2 = |rest|^2 + 2 * dot(rest, own) + |own|^2``.
    """
    members = _subject_members(vectors, labels)
    cells = _subject_cells(members)
    totals = measure(cells.groupBy("subject", "word_id").agg(F.sum("n").alias("total")))
    squared_norms = totals.frame.groupBy("subject").agg(
        _sum_of_squares("total").alias("total_squares")
    )

    empty_books = members.where(array_size("vec_index") == 0).select(
        "book_id",
        explode("subjects").alias("subject"),
        lit(0).alias("n"),
        lit(0).alias("total"),
    )
    with_totals = (
        lookup_join(cells, totals, ["subject", "word_id"])
        .drop("word_id")
        .unionByName(empty_books)
    )
    rest_count = col("total") - col("n")
    sums = with_totals.groupBy("book_id", "subject").agg(
        count_if(rest_count > 0).cast("int").alias("n_common"),
        F.sum(col("n") * rest_count).alias("dot"),
        _sum_of_squares("n").alias("own_squares"),
    )
    rest_squared_norm = (
        col("total_squares")
        - col("own_squares")
        - 2 * col("dot").cast(_EXACT_DECIMAL_TYPE)
    )
    sim = try_divide("dot", sqrt("own_squares") * sqrt(rest_squared_norm))
    return lookup_join(sums, squared_norms, "subject", "left", costly=True).select(
        "book_id", "subject", "n_common", "dot", sim.alias("sim")
    )


def _entries() -> Column:
    return arrays_zip(col("vec_index").alias("word_id"), col("vec_data").alias("n"))


def _weighted_cells(vectors: DataFrame, idfs: DataFrame | Measured) -> DataFrame:
    cells = vectors.select(*_other_columns(vectors), inline_outer(_entries()))
    weight = col("n") * col("idf")
    with_idf = lookup_join(cells, idfs.select("word_id", "idf"), "word_id", "left")
    return with_idf.withColumn(
        "weight", when(F.abs(weight) > NEGLIGIBLE_WEIGHT, weight)
    ).drop("idf")


def _other_columns(vectors: DataFrame) -> list[str]:
    return [
        column for column in vectors.columns if column not in ("vec_index", "vec_data")
    ]


def _subject_members(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    subjects = labels.groupBy("book_id").agg(collect_set("subject").alias("subjects"))
    return materialize(vectors.select(*PACKED_COLUMNS).join(subjects, "book_id"))


def _subject_cells(members: DataFrame) -> DataFrame:
    return members.withColumn("subject", explode("subjects")).select(
        "book_id", "subject", inline(_entries())
    )


def _sum_of_squares(column: str) -> Column:
    return F.sum(col(column).cast(_EXACT_DECIMAL_TYPE) * col(column))

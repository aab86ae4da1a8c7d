"""Locate book files on a download mirror."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from tomekin.functions.ids import (
    MIRROR_SUFFIXES,
    id_from_mirror_path,
    mirror_suffix_priority,
    mirror_directory,
    mirror_path,
)
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import first_per_group
from tomekin.sources.scratch import Measured


def build_candidate_uris(books: DataFrame, base_uri: str) -> DataFrame:
    """Return ``book_id, attempt, directory, uri``: the URIs for each distinct positive id, numbered by priority."""
    book_id = col("book_id")
    valid_ids = books.select("book_id").where(book_id > 0).distinct()
    attempts = valid_ids.select(
        "book_id", posexplode(lit(list(MIRROR_SUFFIXES))).alias("place", "ending")
    )
    return attempts.select(
        "book_id",
        (col("place") + 1).alias("attempt"),
        mirror_directory(book_id).alias("directory"),
        concat(
            lit(base_uri.strip().rstrip("/") + "/"), mirror_path(book_id, col("ending"))
        ).alias("uri"),
    )


def candidate_file_names(books: DataFrame) -> DataFrame:
    """Return one ``file_name`` for each combination of book and mirror suffix."""
    names = [
        concat(col("book_id").cast("string"), lit(suffix)) for suffix in MIRROR_SUFFIXES
    ]
    return books.select(explode(array(*names)).alias("file_name"))


def find_invalid_files(mirror: DataFrame) -> DataFrame:
    """Return ``file_path, problem`` for files with an invalid book path or null content."""
    problem = when(
        id_from_mirror_path(col("file_path")).isNull(), "not the path of a book"
    ).when(col("content").isNull(), "no content")
    return mirror.select("file_path", problem.alias("problem")).dropna(subset="problem")


def with_book_ids(mirror: DataFrame) -> DataFrame:
    """Add ``book_id`` parsed from the file path, dropping files without a valid book path."""
    return mirror.withColumn("book_id", id_from_mirror_path(col("file_path"))).dropna(
        subset="book_id"
    )


def select_preferred_files(mirror: DataFrame, ids: Measured | None = None) -> DataFrame:
    """Select one file with content per book, by suffix priority then recency, optionally restricted to ``ids``."""
    files = (
        with_book_ids(mirror)
        if ids is None
        else lookup_join(with_book_ids(mirror), ids, "book_id", "left_semi")
    )
    order_by = [mirror_suffix_priority(col("file_path")), desc("modified_at")]
    return first_per_group(
        files.where(col("content").isNotNull()), ["book_id"], order_by
    )

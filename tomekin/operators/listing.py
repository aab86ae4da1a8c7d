"""Parse and apply the listing file, which selects books for analysis with one ``<book_id>.txt`` per line."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from tomekin.functions.ids import MAX_CATALOG_ID, id_from_listing_line, id_from_path
from tomekin.functions.text import trim_whitespace
from tomekin.operators.joins import broadcast_if_small
from tomekin.sources.scratch import measure

# Approximate size of one id in a broadcast hash table.
_ID_BYTES = 80


def parse(lines: DataFrame, catalog_ids_only: bool = False) -> DataFrame:
    """Return ``line, book_id`` for each non-blank line, with a null id if the line cannot be parsed.

    With ``catalog_ids_only``, ids outside the catalog range (negative or 19 digits long) are also set to null.
    """
    book_id = id_from_listing_line(col("line"))
    if catalog_ids_only:
        book_id = when(book_id.between(0, MAX_CATALOG_ID), book_id)
    return lines.where(trim_whitespace(col("line")) != "").select(
        "line", book_id.alias("book_id")
    )


def parse_paths(lines: DataFrame) -> DataFrame:
    """Parse whitespace-separated paths or file names, such as ``ls`` output, into ``entry, book_id``."""
    entries = lines.select(
        explode(regexp_extract_all("line", lit(r"\S+"), 0)).alias("entry")
    )
    return entries.withColumn("book_id", id_from_path(col("entry")))


def listed_books(lines: DataFrame, catalog_ids_only: bool = False) -> DataFrame:
    """Return the distinct ``book_id`` values in the listing."""
    return parse(lines, catalog_ids_only).select("book_id").dropna().distinct()


def invalid_lines(lines: DataFrame, catalog_ids_only: bool = False) -> DataFrame:
    """Return the non-blank lines that have no valid book id."""
    return parse(lines, catalog_ids_only).where(isnull("book_id")).select("line")


def filter_listed(books: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter a table with one row per ``book_id`` to the listed books. Only a small id set is broadcast."""
    listed = measure(listed_books(lines))
    return books.join(
        broadcast_if_small(replace(listed, payload=listed.rows * _ID_BYTES)),
        "book_id",
        "left_semi",
    )


def find_missing_books(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Return the listed ``book_id`` values missing from ``books``, a table with one row per book."""
    return listed_books(lines).join(books.select("book_id"), "book_id", "left_anti")


def check_coverage(
    lines: DataFrame, texts: DataFrame, vectors: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``book_id, n_lines, has_text, has_vector, n_subjects`` for every listed book."""
    valid_lines = parse(lines, catalog_ids_only=True).dropna(subset="book_id")
    report = valid_lines.groupBy("book_id").agg(count("*").alias("n_lines"))
    for coverage in (
        texts.select("book_id", isnotnull("text").alias("has_text")),
        vectors.select("book_id", lit(True).alias("has_vector")),
        labels.groupBy("book_id").agg(count_distinct("subject").alias("n_subjects")),
    ):
        report = report.join(coverage, "book_id", "left")
    return report.fillna({"has_text": False, "has_vector": False, "n_subjects": 0})

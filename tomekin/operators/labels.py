"""Encode labels as sets of subject ids for stratification and multi-label kNN."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_set,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
)

from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import number_rows
from tomekin.sources.scratch import Measured, measure


@dataclass(frozen=True)
class LabelSets:
    """A subject index and the encoded labels of each book.

    ``subjects`` has columns ``subject, subject_id``, with ids assigned from 0 in code point order.
    ``books`` has one row per book, with its subject ids sorted ascending in ``labels``.
    """

    subjects: Measured
    books: Measured

    def only(self, books: DataFrame) -> "LabelSets":
        """Filter to the ``book_id`` values in ``books``, leaving the subject index unchanged."""
        return replace(
            self, books=measure(self.books.frame.join(books, "book_id", "left_semi"))
        )

    def with_folds_by_id(self, n_folds: int) -> "LabelSets":
        """Add ``fold`` as the book id modulo ``n_folds``, so assignments stay stable as books are added."""
        if n_folds < 1:
            raise ValueError(f"There must be at least one fold, not {n_folds}.")
        fold = pmod("book_id", lit(n_folds)).cast("int")
        return replace(self, books=self.books.select("*", fold.alias("fold")))

    def all_subject_ids(self) -> Column:
        """Return an array column of all subject ids, ascending from 0."""
        return F.slice(sequence(lit(0), lit(self.subjects.rows)), 1, self.subjects.rows)


def encode(labels: DataFrame, book_ids: DataFrame | None = None) -> LabelSets:
    """Index all subjects in ``labels`` and build a label set per book, optionally restricted to ``book_ids``."""
    subjects = assign_subject_ids(labels)
    return LabelSets(
        subjects,
        measure(
            _build_label_sets(labels, subjects, book_ids).select("book_id", "labels")
        ),
    )


def assign_subject_ids(labels: DataFrame) -> Measured:
    """Return ``subject, subject_id`` for each distinct subject."""
    return number_rows(labels.select("subject").distinct(), ["subject"], "subject_id")


def one_hot(
    labels: DataFrame, subjects: Measured, book_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``book_id, flags, subjects``: a 0/1 indicator per subject id, and the book's subject names."""
    zeros = array_repeat(lit(0), subjects.rows)
    flags = transform(
        zeros, lambda _, subject_id: array_contains("labels", subject_id).cast("int")
    )
    return _build_label_sets(labels, subjects, book_ids).select(
        "book_id", flags.alias("flags"), "subjects"
    )


def _build_label_sets(
    labels: DataFrame, subjects: Measured, book_ids: DataFrame | None
) -> DataFrame:
    """Return ``book_id, labels, subjects``. Set size is bounded by the subject count, even with duplicate rows."""
    indexed = lookup_join(
        labels, subjects.select("subject", col("subject_id").cast("int")), "subject"
    )
    label_sets = indexed.groupBy("book_id").agg(
        sort_array(collect_set("subject_id")).alias("labels"),
        sort_array(collect_set("subject")).alias("subjects"),
    )
    return (
        label_sets
        if book_ids is None
        else label_sets.join(book_ids, "book_id", "left_semi")
    )

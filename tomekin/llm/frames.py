"""Helpers for joining results to documents that may have duplicate or null ids and arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import Measured

# Composite join key between results and documents. Rows with the same id and text get the same result.
DOC_KEY_COLUMNS = ["id_hash", "text_hash"]


def document_key() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``. They are never null."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(column, lit("")))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns. It is evaluated once per row, even if a filter uses its fields."""
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def pack_with_key(docs: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and nest the input columns in a ``document`` struct to avoid name collisions."""
    return docs.select(
        *document_key(), F.struct(*columns_except(docs, exclude)).alias("document")
    )


def join_results(docs: DataFrame, results: Measured) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``DOC_KEY_COLUMNS``. ``results`` must have at most one row per key.

    Documents are shuffled only if the results are too large to broadcast. Heavily duplicated rows are never shuffled.
    """
    result_columns = [
        name for name in results.frame.columns if name not in DOC_KEY_COLUMNS
    ]
    return lookup_join(
        pack_with_key(docs, result_columns), results, DOC_KEY_COLUMNS, "left"
    ).select("document.*", *result_columns)

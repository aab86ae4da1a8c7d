"""Plain text readers (whole-file or line by line) and writers (one line or one file per row)."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    is_valid_utf8,
    lit,
    regexp_extract,
    substr,
    when,
)

from tomekin.functions.ids import id_from_file_name, text_file_name
from tomekin.functions.votes import format_vote_line
from tomekin.sources import storage
from tomekin.sources.file_sets import FileSet, file_name, get_path_prefix
from tomekin.sources.task_files import resolve


def read_lines(spark: SparkSession, locations: str | Sequence[str]) -> DataFrame:
    """Read one or more files or folders as ``file_name, line`` rows."""
    lines = spark.read.text(_as_list(locations))
    return lines.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line")
    )


def read_file_tree(
    spark: SparkSession, root: str, only: DataFrame | None = None
) -> DataFrame:
    """Recursively read ``root`` as ``file_path, content, modified_at``, optionally limited to the names in ``only``."""
    return decode_file_tree(FileSet(spark, [root], recursive=True).read(only), root)


def decode_file_tree(files: DataFrame, root: str) -> DataFrame:
    """Convert ``FileSet.read`` rows to the ``read_file_tree`` schema, with paths relative to ``root``.

    For a glob such as ``mirror/[1-3]``, paths are relative to ``mirror``, so they match those from a full read.
    """
    return _decode_content(files).select(
        _relative_path(files.sparkSession, root), "content", "modified_at"
    )


def read_xml_tree(spark: SparkSession, root: str) -> DataFrame:
    """Like ``read_file_tree``, but keep ``content`` binary because each XML file declares its own encoding."""
    return as_xml_tree(FileSet(spark, [root], recursive=True).read(), root)


def as_xml_tree(files: DataFrame, root: str) -> DataFrame:
    """Convert ``FileSet.read`` rows to the ``read_xml_tree`` schema."""
    return files.select(
        _relative_path(files.sparkSession, root),
        col("bytes").alias("content"),
        "modified_at",
    )


def read_text_files(spark: SparkSession, locations: str | Sequence[str]) -> DataFrame:
    """Read one or more files or folders as ``book_id, file_name, text, saved_at``, one row per file.

    ``book_id`` is null if it cannot be parsed from the file name.
    """
    return decode_text_files(FileSet(spark, _as_list(locations)).read())


def decode_text_files(files: DataFrame) -> DataFrame:
    """Convert ``FileSet.read`` rows to the ``read_text_files`` schema."""
    name = file_name()
    return _decode_content(files).select(
        id_from_file_name(name).alias("book_id"),
        name.alias("file_name"),
        col("content").alias("text"),
        col("modified_at").alias("saved_at"),
    )


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each ``file_name, content`` row as one UTF-8 file, from the executors.

    Spark's writers do not support custom file names, so PyArrow must also be able to access the file system.
    Writes are idempotent: a retried task overwrites the same files.
    """
    storage.make_folder(files.sparkSession, folder)
    uri = storage.qualify_path(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                with file_system.open_output_stream(
                    f"{root}/{name.as_py()}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()


def write_text_files(texts: DataFrame, folder: str) -> None:
    """Write each non-null, non-empty text to ``<book_id>.txt``."""
    non_empty = texts.where(col("text") != "")
    write_named_files(
        non_empty.select(
            text_file_name(col("book_id")).alias("file_name"),
            col("text").alias("content"),
        ),
        folder,
    )


def write_listing(books: DataFrame, location: str) -> None:
    """Write one ``<book_id>.txt`` line per row."""
    books.select(text_file_name(col("book_id"))).write.text(location)


def write_unique_word_counts(counts: DataFrame, location: str) -> None:
    """Write one ``<book_id>.txt <unique_words>`` line per row."""
    counts.select(
        concat_ws(" ", text_file_name(col("book_id")), "unique_words")
    ).write.text(location)


def read_unique_word_counts(spark: SparkSession, location: str) -> DataFrame:
    """Parse ``[folder/]name count`` lines into ``book_id, unique_words, line``. Malformed lines produce nulls."""
    line_pattern = r"\A\s*(?:.*/)?([^/\s]+)\s+([0-9]+)\s*\z"
    return spark.read.text(location).select(
        id_from_file_name(regexp_extract("value", line_pattern, 1)).alias("book_id"),
        regexp_extract("value", line_pattern, 2)
        .try_cast("bigint")
        .alias("unique_words"),
        col("value").alias("line"),
    )


def write_vote_lines(results: DataFrame, location: str) -> None:
    """Write ``book_id, votes`` records in the line format defined in ``functions.votes``."""
    results.select(format_vote_line(col("book_id"), col("votes"))).write.text(location)


def _decode_content(files: DataFrame) -> DataFrame:
    """Decode files as UTF-8, falling back to Latin-1, the encoding of the ``-8.txt`` editions on mirrors.

    ``content`` is made non-nullable so that Spark can evaluate null checks without reading the files.
    """
    as_utf8 = col("bytes").cast("string")
    content = when(is_valid_utf8(as_utf8), as_utf8).otherwise(
        decode("bytes", "ISO-8859-1")
    )
    content = coalesce(content, lit("")).alias("content")
    return files.select("path", content, "modified_at")


def _relative_path(spark: SparkSession, root: str) -> Column:
    prefix = get_path_prefix(spark, root)
    path = col("path")
    return (
        when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
        .otherwise(path)
        .alias("file_path")
    )


def _as_list(locations: str | Sequence[str]) -> list[str]:
    return [locations] if isinstance(locations, str) else list(locations)

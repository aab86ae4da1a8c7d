"""Schemas, readers and format detection for the library's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tomekin.sources import storage

# Narrower stored types, such as float scores and 32-bit counts, are widened on read.
SCHEMAS = {
    "rdf_files": "file_path string, content string, fetched_at timestamp",
    "catalog_rows": "book string, title string, published string, language string, author string, subject string",
    "subject_codes": "code string, class_name string",
    "mirror_files": "file_path string, content string, modified_at timestamp",
    "boilerplate_markers": "kind string, prefix string",
    "book_texts": "book_id bigint, text string, saved_at timestamp",
    "stop_words": "line string",
    "book_labels": "book_id bigint, subject string",
    "text_listing": "line string",
    "word_vectors": (
        "book_id bigint, vec_size int, nnz int, vec_data array<bigint>, vec_index array<int>, vec_default int"
    ),
    "stored_similarities": "book_a bigint, book_b bigint, sim double, run_at timestamp",
    "vote_lines": "line_id bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
}


def required_columns(table: str) -> set[str]:
    """Return the required columns of ``table``. Timestamp columns are optional because few jobs use them."""
    return {
        column.split()[0]
        for column in SCHEMAS[table].split(", ")
        if not column.endswith(" timestamp")
    }


def table_location(folder: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``folder``."""
    return storage.join(folder, f"{table}.parquet")


def is_parquet_location(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a Parquet file or a folder of Parquet files."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    return (storage.find_first_data_file(spark, location) or "").endswith(".parquet")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the Parquet data at ``location`` with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(location)

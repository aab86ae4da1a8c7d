"""Helpers for writing and reading folders of small Parquet tables without Spark."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")

TABLE_COLUMNS = {
    "rdf_files": {"file_path": _TEXT, "content": _TEXT, "fetched_at": _TIME},
    "catalog_rows": dict.fromkeys(
        ("book", "title", "published", "language", "author", "subject"), _TEXT
    ),
    "subject_codes": {"code": _TEXT, "class_name": _TEXT},
    "mirror_files": {"file_path": _TEXT, "content": _TEXT, "modified_at": _TIME},
    "boilerplate_markers": {"kind": _TEXT, "prefix": _TEXT},
    "book_texts": {"book_id": _ID, "text": _TEXT, "saved_at": _TIME},
    "stop_words": {"line": _TEXT},
    "book_labels": {"book_id": _ID, "subject": _TEXT},
    "text_listing": {"line": _TEXT},
    "word_vectors": {
        "book_id": _ID,
        "vec_size": _INT,
        "nnz": _INT,
        "vec_data": pa.list_(_INT),
        "vec_index": pa.list_(_INT),
        "vec_default": _INT,
    },
    "stored_similarities": {
        "book_a": _ID,
        "book_b": _ID,
        "sim": pa.float32(),
        "run_at": _TIME,
    },
    "vote_lines": {"line_id": _ID, "line": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
}


def timestamp_at_day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number)


def make_vector_row(book_id: int, counts: dict[int, int], size: int = 50_000) -> tuple:
    """Build a sparse ``word_vectors`` row from word counts."""
    return (
        book_id,
        size,
        len(counts),
        [counts[word] for word in sorted(counts)],
        sorted(counts),
        0,
    )


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(TABLE_COLUMNS[table])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder``; omitted tables are written empty."""
    assert set(tables) <= set(TABLE_COLUMNS)
    for table in TABLE_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[tuple]:
    """Read a table from ``folder`` as a list of tuples."""
    return as_tuples(
        pq.read_table(
            Path(folder, f"{table}.parquet"), columns=list(TABLE_COLUMNS[table])
        )
    )


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_COLUMNS:
            connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
                table
            )
        return connection.sql(query).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))

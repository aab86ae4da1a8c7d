"""Compute the full pairwise similarity matrix, split it into chunks, and convert it to dense rows."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tomekin.operators import tiles
from tomekin.operators.blocks import Block, both_orientations, cosines, strip_slices
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import number_rows
from tomekin.sources.scratch import Measured, materialize, measure
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Chunking:
    """Configuration for splitting the matrix, ordered by book id, into rectangular chunks.

    Set either ``limit``, an exclusive upper bound on cells per chunk, or ``count``, the number of chunks.
    """

    limit: int | None = None
    count: int | None = None

    def __post_init__(self) -> None:
        if (self.limit is None) == (self.count is None):
            raise ValueError(
                "Give exactly one of the chunk size limit and the number of chunks."
            )
        if (self.limit < 2) if self.count is None else (self.count < 1):
            raise ValueError(
                "The chunk size limit must be at least 2, and the number of chunks at least 1."
            )

    def starts(self, n_books: int) -> tuple[list[int], list[int]]:
        """Return the start offsets of the row ranges and the column ranges."""
        if self.limit is not None:
            starts = list(range(0, n_books, math.isqrt(self.limit - 1)))
            return starts, starts
        n_cols = max(
            factor
            for factor in range(1, math.isqrt(self.count) + 1)
            if self.count % factor == 0
        )
        return _bisect_range(0, n_books, self.count // n_cols), _bisect_range(
            0, n_books, n_cols
        )


def cells(vectors: DataFrame | Measured, chunking: Chunking) -> DataFrame:
    """Return ``book_a, book_b, sim, chunk`` for every ordered pair of books.

    ``sim`` is 1 on the diagonal; off the diagonal it is null if either vector is empty. Each pair is computed once
    and mirrored. Blocks, like chunks, are contiguous id ranges, so a task touches few chunks and no cell is shuffled.
    """
    books = tiles.prepare(vectors)
    positions = number_rows(books.frame.select("book_id"), ["book_id"], "pos")
    tiling = tiles.all_with_all(
        replace(books, frame=books.frame.join(positions.frame, "book_id")),
        block=lambda n_blocks: floor(col("pos") * n_blocks / max(books.books, 1)),
        all_written=True,
    )
    kernel = partial(_all_cells, starts=chunking.starts(books.books))
    return tiling.compare(
        kernel, "book_a bigint, book_b bigint, sim double, chunk bigint"
    )


def describe_chunks(matrix: DataFrame) -> DataFrame:
    """Summarize each chunk: id range on both axes, cell count, null count and sum of similarities."""
    return matrix.groupBy(col("chunk").cast("int").alias("chunk")).agg(
        F.min("book_a").alias("first_a"),
        F.max("book_a").alias("last_a"),
        F.min("book_b").alias("first_b"),
        F.max("book_b").alias("last_b"),
        F.count("*").alias("n_cells"),
        count_if(isnull("sim")).alias("n_null"),
        coalesce(F.sum("sim"), lit(0.0)).alias("sim_sum"),
    )


def dense_rows(matrix: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``book_id, pos, sims``: single-precision rows of the submatrix for the distinct ``books``.

    Rows and columns are ordered by id. Contiguous cells are packed into arrays map-side, so the shuffle carries
    little more than their values. A missing or duplicate cell would misalign a row, so it raises ``ValueError``.
    """
    matrix_ids = materialize(
        matrix.selectExpr("stack(2, book_a, book_b) as book_id").distinct()
    )
    ids = number_rows(
        matrix_ids.join(books, "book_id", "left_semi"), ["book_id"], "pos"
    )
    for id_col, pos_col in (("book_a", "pos"), ("book_b", "column")):
        matrix = lookup_join(
            matrix,
            ids.select(col("book_id").alias(id_col), col("pos").alias(pos_col)),
            id_col,
        )
    values = matrix.select(
        col("book_a").alias("book_id"), "pos", "column", col("sim").cast("float")
    )
    segments = values.mapInArrow(
        _pack_contiguous_cells,
        "book_id bigint, pos bigint, column bigint, sims array<float>",
    )

    parts = sort_array(collect_list(struct("column", "sims"))).alias("parts")
    width = aggregate(
        "parts",
        lit(0),
        lambda acc, part: when(part["column"] == acc, acc + size(part["sims"])),
    )
    packed = segments.groupBy("book_id", "pos").agg(parts)
    rows = measure(
        packed.select(
            "book_id", "pos", flatten("parts.sims").alias("sims"), width.alias("width")
        ),
        whole=count_if(col("width") == ids.rows),
    )
    if rows.figures["whole"] != ids.rows:
        raise ValueError(
            "The chunks do not hold every cell of a square matrix exactly once."
        )
    return rows.frame.drop("width")


def dense_cells(rows: DataFrame) -> DataFrame:
    """Explode the output of ``dense_rows`` into ``book_a, book_b, sim``."""
    values = rows.select(
        col("book_id").alias("book_a"), posexplode("sims").alias("pos", "sim")
    )
    with_ids = lookup_join(
        values, rows.select("pos", col("book_id").alias("book_b")), "pos"
    )
    return with_ids.select("book_a", "book_b", col("sim").cast("double"))


def _pack_contiguous_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_cells = batch.sort_by([("pos", "ascending"), ("column", "ascending")])
        row = sorted_cells["pos"].to_numpy()
        column = sorted_cells["column"].to_numpy()
        offsets = np.flatnonzero(
            (np.diff(row, prepend=-1) != 0) | (np.diff(column, prepend=0) != 1)
        )
        sims = pa.ListArray.from_arrays(
            np.append(offsets, len(row)), sorted_cells["sim"]
        )
        yield sorted_cells.drop_columns("sim").take(offsets).append_column("sims", sims)


def _bisect_range(start: int, n_books: int, parts: int) -> list[int]:
    if parts == 1:
        return [start]
    left_parts = parts // 2
    split = n_books * left_parts // parts
    return _bisect_range(start, split, left_parts) + _bisect_range(
        start + split, n_books - split, parts - left_parts
    )


def _all_cells(
    left: Block, right: Block, starts: tuple[list[int], list[int]]
) -> Iterator[pa.RecordBatch]:
    row_starts, column_starts = starts
    tile = cosines(left, right)
    if left is right:
        # Enforce symmetry: (a, b) and (b, a) are summed separately and may differ in the last bit.
        tile = np.maximum(tile, tile.T)
    for rows, columns, view in both_orientations(left, right, tile):
        row_chunks = (
            np.searchsorted(row_starts, rows.column("pos"), "right") - 1
        ) * len(column_starts)
        column_chunks = (
            np.searchsorted(column_starts, columns.column("pos"), "right") - 1
        )
        for strip in strip_slices(len(rows)):
            diagonal = rows.ids[strip, None] == columns.ids
            sims = np.where(diagonal, 1.0, view[strip])
            null_mask = ~diagonal & (np.outer(rows.norms[strip], columns.norms) == 0)
            yield pa.record_batch(
                {
                    "book_a": np.repeat(rows.ids[strip], len(columns)),
                    "book_b": np.tile(columns.ids, len(sims)),
                    "sim": pa.array(sims.ravel(), mask=null_mask.ravel()),
                    "chunk": np.add.outer(row_chunks[strip], column_chunks).ravel(),
                }
            )

"""Distribute pairwise book comparisons across tasks using block matrix multiplication.

A self-join on words would shuffle one row for every word that two books share, and common words would skew it by
sending all their pairs to one task. Instead, books are partitioned into *blocks* of bounded size, and each task
processes one *tile*: a pair of blocks that it multiplies in memory and reduces locally before emitting results.
Neither common words nor large numbers of duplicate books skew the tile sizes.

With few blocks, each block is replicated to its tiles through the shuffle. With more, it is shuffled and written
once, and its tiles read it from storage with PyArrow, falling back to Spark's own reader. These reads are still
quadratic, as is any computation that ``bounds`` cannot prune.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tomekin.operators.blocks import Block, split_table, release_memory
from tomekin.operators.joins import lookup_join
from tomekin.sources import scratch, storage
from tomekin.sources.scratch import Measured, materialize, measure
from tomekin.sources.task_files import is_reachable, resolve
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate limits on books and entries per block. Blocks are multiplied in parts of at most PART_BOOKS books.
# A task then needs about 250 MB outside the JVM heap, and more if the books are so long that a block is a single part.
BLOCK_BOOKS = 32_768
BLOCK_ENTRIES = 4_000_000
PART_BOOKS = 4096
# Below this block size, startup overhead exceeds compute time.
SMALL_BLOCK_BOOKS = 256
# Maximum books per block when every pair is written, to keep each task's output small.
WRITTEN_BLOCK_BOOKS = 2048
# Cost of sending a vector to a task and indexing it there, in units of pairwise comparisons.
COPY_COST = 800
# Above this replication factor, blocks are written to storage instead of being shuffled to each tile.
SHUFFLED_COPIES = 8
# A single part with up to this many entries is broadcast to avoid shuffling the corpus.
BROADCAST_ENTRIES = 1_000_000

# Takes one part from each of a tile's blocks. When a part is compared with itself, both are the same object.
Kernel = Callable[[Block, Block], Iterator[pa.RecordBatch]]

_ENTRY_BYTES = 12
_TILES_PER_CORE = 4
_MAX_TASKS = 200_000
_WITHIN_PART = [("pool", "ascending"), ("book_id", "ascending")]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Prepared:
    """Materialized packed vectors, with the statistics used to size their blocks.

    Each vector has a ``pool``. Books with a non-negative pool, counted by ``corpus_books``, are candidate neighbours.
    If ``arrangement`` has added a ``place`` column, blocks and parts are range-partitioned on it; otherwise books are
    assigned to blocks by hash.
    """

    frame: DataFrame
    books: int
    corpus_books: int
    mean_entries: float
    bytes: int

    @property
    def table(self) -> Measured:
        """The vectors as a lookup table for joins."""
        return Measured(
            self.frame,
            self.books,
            self.bytes,
            math.ceil(self.books * self.mean_entries * _ENTRY_BYTES),
        )

    def corpus(self) -> "Prepared":
        """Return only the books that are candidate neighbours."""
        return replace(
            self, frame=self.frame.where(col("pool") >= 0), books=self.corpus_books
        )

    def outsiders(self, condition: Column, books: int) -> "Prepared":
        """Return the books matching ``condition`` as query-only vectors; ``books`` is their approximate count."""
        queries = self.frame.where(condition).withColumn("pool", lit(-1))
        return replace(self, frame=queries, books=books, corpus_books=0)

    @property
    def cores(self) -> int:
        """The number of tasks that can run concurrently."""
        return self.frame.sparkSession.sparkContext.defaultParallelism

    @property
    def largest_block(self) -> int:
        """The maximum number of books per block such that two blocks fit in a task's memory."""
        return min(BLOCK_BOOKS, math.ceil(BLOCK_ENTRIES / max(self.mean_entries, 1)))

    @property
    def part_books(self) -> int:
        """The maximum number of books on each side of a single multiplication."""
        return min(PART_BOOKS, self.largest_block)

    @property
    def block_books(self) -> int:
        """The largest block size that still yields enough tiles to keep all cores busy."""
        single_wave_size = max(
            SMALL_BLOCK_BOOKS, self.books / _max_blocks_for_tiles(self.cores)
        )
        multi_wave_size = max(
            PART_BOOKS, self.books / _max_blocks_for_tiles(_TILES_PER_CORE * self.cores)
        )
        return math.ceil(min(self.largest_block, single_wave_size, multi_wave_size))

    @property
    def written_block_books(self) -> int:
        """The block size when all pairs are written. Writing dominates the shuffle, so load balancing matters more."""
        multi_wave_size = max(
            2 * SMALL_BLOCK_BOOKS,
            self.books / _max_blocks_for_tiles(_TILES_PER_CORE * self.cores),
        )
        return math.ceil(min(self.block_books, WRITTEN_BLOCK_BOOKS, multi_wave_size))


@dataclass(frozen=True)
class Tiling:
    """Packed vectors, each assigned to a ``block`` that is compared with blocks ``first_partner`` to ``last_partner``.

    Blocks are compared only within the same ``group``. If ``repeats`` is false, there is a single group and no pair
    is compared twice; ``blocks`` is then the block count and ``copies`` the average number of tiles per book.
    """

    placed: DataFrame
    tasks: int
    repeats: bool = False
    copies: float = 1
    blocks: int = 1

    def compare(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every tile."""
        if self.tasks > _MAX_TASKS and not self.repeats:
            _log.warning(
                "This comparison takes %d tiles; an approximate search may need far fewer.",
                self.tasks,
            )
        if self.copies > SHUFFLED_COPIES:
            folder = storage.qualify_path(
                self.placed.sparkSession,
                scratch.new_scratch_folder(self.placed.sparkSession, "blocks"),
            )
            if is_reachable(folder):
                return self._compare_written(kernel, schema, folder)
            return self._compare_scanned(kernel, schema)

        def process_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            by_block = {block: [] for block in key[-2:]}
            for batch in batches:
                for block in by_block:
                    by_block[block].append(
                        batch.filter(pc.equal(batch["block"], block))
                    )
            yield from _apply_kernel(
                kernel,
                [
                    _split_into_parts(pa.Table.from_batches(by_block.pop(block)))
                    for block in list(by_block)
                ],
            )
            release_memory()

        return (
            self._to_tiles(self.placed)
            .groupBy("task", "group", "low", "high")
            .applyInArrow(process_tile, schema)
        )

    def _compare_written(self, kernel: Kernel, schema: str, folder: str) -> DataFrame:
        sort_columns = [name for name, _ in _block_sort_keys(self.placed.columns)]
        sorted_vectors = self.placed.repartition("block").sortWithinPartitions(
            "block", *sort_columns
        )
        sorted_vectors.write.partitionBy("block").parquet(folder)
        materialized = self.placed.sparkSession.read.schema(self.placed.schema).parquet(
            folder
        )

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_parts = lru_cache(2)(lambda block: _MaterializedParts(folder, block))
            for tile in (tile for batch in batches for tile in batch.to_pylist()):
                yield from _apply_kernel(
                    kernel,
                    [
                        load_parts(block)
                        for block in dict.fromkeys([tile["low"], tile["high"]])
                    ],
                )
            load_parts.cache_clear()
            release_memory()

        # Empty blocks are not written, so keep a tile only if both of its blocks reference it.
        blocks = materialized.select(
            "group", "block", "first_partner", "last_partner"
        ).distinct()
        valid_tiles = (
            self._to_tiles(blocks)
            .groupBy("task", "low", "high")
            .count()
            .where("count = 2 or low = high")
        )
        return valid_tiles.sortWithinPartitions("low", "high").mapInArrow(
            process_tiles, schema
        )

    def _compare_scanned(self, kernel: Kernel, schema: str) -> DataFrame:
        """Materialize each block as one row, then use a nested-loop self-join so that each task scans two files."""

        def serialize_block(block: pa.Table) -> pa.Table:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_table(block)
            return block.select(keys)[:1].append_column(
                "books", pa.array([sink.getvalue().to_pybytes()])
            )

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in zip(*batch.columns)):
                tables = [
                    pa.ipc.open_stream(payload.as_py()).read_all()
                    for payload in tile
                    if payload.is_valid
                ]
                yield from _apply_kernel(
                    kernel, [_split_into_parts(table) for table in tables]
                )

        keys = ["block", "first_partner", "last_partner"]
        blocks = self.placed.repartitionById(self.blocks, "block").groupBy("block")
        serialized = materialize(
            blocks.applyInArrow(
                serialize_block,
                "block int, first_partner int, last_partner int, books binary",
            )
        )
        partners = serialized.selectExpr(
            "block as partner", "books as partner_books"
        ).hint("shuffle_replicate_nl")
        tiles = serialized.join(
            partners,
            expr("partner between greatest(block, first_partner) and last_partner"),
        )
        return tiles.selectExpr(
            "books", "if(partner = block, null, partner_books)"
        ).mapInArrow(process_tiles, schema)

    def _to_tiles(self, rows: DataFrame) -> DataFrame:
        """Replicate rows to each ``low, high`` tile of their block.

        Tiles are assigned to tasks round-robin because hash partitioning would leave some tasks idle.
        """
        n_tasks = max(1, min(self.tasks, _MAX_TASKS))
        low = least("block", "partner")
        high = greatest("block", "partner")
        tile_index = (
            pmod("group", lit(n_tasks))
            + shiftright(high.cast("bigint") * (high + 1), 1)
            + low
        )
        replicated = rows.withColumn(
            "partner", explode(sequence("first_partner", "last_partner"))
        ).withColumns(
            {"task": (tile_index % n_tasks).cast("int"), "low": low, "high": high}
        )
        return replicated.drop(
            "partner", "first_partner", "last_partner"
        ).repartitionById(n_tasks, "task")


@dataclass(frozen=True)
class BroadcastScan:
    """A small set of query books that is broadcast and compared with each partition of the corpus."""

    few: Prepared
    corpus: Prepared
    repeats = False

    def compare(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` like ``Tiling.compare``, but without a shuffle."""
        broadcast_queries = self.corpus.frame.sparkSession.sparkContext.broadcast(
            self.few.frame.toArrow()
        )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_parts = _split_into_parts(broadcast_queries.value)
            for batch in batches:
                yield from _apply_kernel(
                    kernel,
                    [query_parts, _split_into_parts(pa.Table.from_batches([batch]))],
                )
            release_memory()

        return self.corpus.frame.mapInArrow(process_batches, schema)


class _MaterializedParts:
    """The parts of a materialized block. Files are read once, kept compressed and decoded on each iteration."""

    def __init__(self, folder: str, block: int):
        file_system, path = resolve(folder)
        self._files = []
        for file_path in pq.ParquetDataset(f"{path}/block={block}", file_system).files:
            with file_system.open_input_file(file_path) as file:
                self._files.append(file.read_buffer())

    def __iter__(self) -> Iterator[pa.Table]:
        for file in map(pq.ParquetFile, self._files):
            n_books = file.metadata.num_rows
            for part in file.iter_batches(
                math.ceil(n_books / _count_blocks(n_books, PART_BOOKS)),
                use_threads=False,
            ):
                part = part.sort_by(_WITHIN_PART)
                yield pa.Table.from_batches([part])


def prepare(vectors: DataFrame | Measured) -> Prepared:
    """Collect statistics on packed vectors, materializing them if necessary. A missing ``pool`` defaults to 0."""
    df = vectors.frame if isinstance(vectors, Measured) else vectors
    df = df if "pool" in df.columns else df.withColumn("pool", lit(0))
    corpus_books = count_if(col("pool") >= 0)
    mean_entries = coalesce(avg(array_size("vec_index")), lit(0.0))
    if isinstance(vectors, Measured):
        return Prepared(
            df, vectors.rows, *df.agg(corpus_books, mean_entries).first(), vectors.bytes
        )
    measured = measure(df, corpus_books=corpus_books, entries=mean_entries)
    return Prepared(
        measured.frame,
        measured.rows,
        measured.figures["corpus_books"],
        measured.figures["entries"],
        measured.bytes,
    )


def all_with_all(
    vectors: Prepared,
    block: Callable[[int], Column] | None = None,
    all_written: bool = False,
) -> Tiling:
    """Build an all-pairs tiling in which each pair of books is compared in exactly one tile.

    ``block`` is an optional custom partitioner that takes the number of blocks and returns a block id expression.
    """
    n_blocks = _count_blocks(
        vectors.books,
        vectors.written_block_books if all_written else vectors.block_books,
    )
    assigned = _assign_blocks(
        vectors,
        block(n_blocks) if block else _block_id(vectors, n_blocks),
        range(n_blocks),
    )
    return Tiling(
        assigned, _triangular_number(n_blocks), copies=n_blocks, blocks=n_blocks
    )


def tile_with_corpus(
    corpus: Prepared, queries: Prepared, within_corpus: bool
) -> Tiling:
    """Build a tiling of all query-corpus pairs, plus all pairs within the corpus if ``within_corpus`` is set.

    Queries are never compared with each other.
    """
    block_size = max(corpus.block_books, queries.block_books)
    corpus_blocks = _count_blocks(corpus.books, min(block_size, corpus.largest_block))
    query_blocks = math.ceil(queries.books / min(block_size, queries.largest_block))
    corpus_partners = range(
        0 if within_corpus else corpus_blocks, corpus_blocks + query_blocks
    )
    assigned = _assign_blocks(
        corpus, _block_id(corpus, corpus_blocks), corpus_partners
    ).unionByName(
        _assign_blocks(
            queries,
            corpus_blocks + _block_id(queries, query_blocks or 1),
            range(corpus_blocks),
        )
    )
    n_tasks = corpus_blocks * query_blocks + (
        _triangular_number(corpus_blocks) if within_corpus else 0
    )
    replication_factor = (
        corpus.books * len(corpus_partners) + queries.books * corpus_blocks
    ) / max(corpus.books + queries.books, 1)
    return Tiling(
        assigned,
        n_tasks,
        copies=replication_factor,
        blocks=corpus_blocks + query_blocks,
    )


def tile_against_corpus(corpus: Prepared, queries: Prepared) -> Tiling | BroadcastScan:
    """Plan a comparison of query-corpus pairs only, broadcasting ``queries`` if it is small enough."""
    can_broadcast = (
        queries.books <= PART_BOOKS
        and queries.books * queries.mean_entries <= BROADCAST_ENTRIES
    )
    return (
        BroadcastScan(queries, corpus)
        if can_broadcast
        else tile_with_corpus(corpus, queries, within_corpus=False)
    )


def tile_within_buckets(vectors: Prepared, members: DataFrame) -> Tiling:
    """Build a tiling in which books that share a non-negative ``bucket`` in ``members`` are compared at least once.

    Small buckets are combined into blocks, and large ones are split into blocks that are compared pairwise. Falls
    back to an all-pairs tiling if bucketing would be no cheaper.
    """
    members = materialize(members)
    block_size = min(vectors.block_books, PART_BOOKS)
    n = col("count")
    small_block_size = min(block_size, SMALL_BLOCK_BOOKS)
    n_blocks = ceil(n / block_size)
    buckets = measure(
        members.groupBy("bucket").count().where(n > 1),
        pairs=F.sum(n * (n - 1.0) / 2),
        in_small=F.sum(when(n <= small_block_size, n)),
        copies=F.sum(n * n_blocks),
    )
    n_pairs, small_bucket_rows, n_copies = (
        buckets.figures[name] or 0 for name in ("pairs", "in_small", "copies")
    )
    if n_pairs + COPY_COST * n_copies >= _triangular_number(vectors.books):
        return all_with_all(vectors)

    shared_group = -1 - pmod(
        xxhash64("bucket"), lit(_count_blocks(small_bucket_rows, small_block_size))
    )
    group = when(n <= small_block_size, shared_group).otherwise(col("bucket"))
    assignments = lookup_join(members, buckets, "bucket").select(
        "book_id", group.alias("group"), n_blocks.alias("n_blocks")
    )
    return tile_within_groups(vectors, assignments, n_copies)


def tile_within_groups(
    vectors: Prepared, assignments: DataFrame, copies: int
) -> Tiling:
    """Build a tiling that compares the books within each group, given ``book_id, group, n_blocks`` assignments.

    ``copies`` is the approximate total number of vectors after replication. Each vector is joined once with all of
    its assignments and replicated only after the join.
    """
    per_book = materialize(
        assignments.groupBy("book_id").agg(
            collect_set(struct("group", "n_blocks")).alias("seats")
        )
    )
    with_groups = vectors.frame.join(per_book, "book_id").select(
        *vectors.frame.columns, inline("seats")
    )
    n_blocks = col("n_blocks")
    partner_bounds = {"first_partner": lit(0), "last_partner": n_blocks - 1}
    assigned = with_groups.withColumns(
        {"block": _hash_block_id(n_blocks), **partner_bounds}
    )
    n_tasks = max(
        _TILES_PER_CORE * vectors.cores,
        _count_blocks(copies, 2 * vectors.largest_block),
    )
    return Tiling(assigned.drop("n_blocks"), n_tasks, repeats=True)


def _block_sort_keys(columns: list[str]) -> list[tuple[str, str]]:
    return [("place", "ascending")] if "place" in columns else _WITHIN_PART


def _split_into_parts(block: pa.Table) -> list[pa.Table]:
    block = block.combine_chunks()
    sort_indices = pa.table(
        {"row": pc.sort_indices(block, _block_sort_keys(block.column_names))}
    )
    return [
        block.take(part["row"]).sort_by(_WITHIN_PART)
        for part in split_table(sort_indices, PART_BOOKS)
    ]


def _apply_kernel(
    kernel: Kernel, sides: list[Iterable[pa.Table]]
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` on each pair of parts in a tile, unpacking only two parts at a time."""
    release_memory()
    for index, left in enumerate(map(Block, sides[0])):
        if len(sides) == 1:
            yield from kernel(left, left)
        for right in sides[1] if len(sides) == 2 else islice(sides[0], index):
            pa.default_memory_pool().release_unused()
            yield from kernel(left, Block(right))


def _assign_blocks(vectors: Prepared, block: Column, partners: range) -> DataFrame:
    partner_bounds = {
        "first_partner": lit(partners.start),
        "last_partner": lit(partners.stop - 1),
    }
    assigned = vectors.frame.withColumns(
        {"group": lit(0), "block": block.cast("int"), **partner_bounds}
    )
    return assigned if vectors.books and partners else assigned.limit(0)


def _block_id(vectors: Prepared, n_blocks: int) -> Column:
    if "place" in vectors.frame.columns:
        return least(floor(col("place") * n_blocks), lit(n_blocks - 1))
    return _hash_block_id(n_blocks)


def _hash_block_id(n_blocks: Column | int) -> Column:
    return pmod(xxhash64("book_id"), lit(n_blocks))


def _count_blocks(books: int, size: int) -> int:
    return max(1, math.ceil(books / size))


def _triangular_number(n: int) -> int:
    return n * (n + 1) // 2


def _max_blocks_for_tiles(n_tiles: int) -> int:
    """Return the largest block count whose all-pairs tiling has at most ``n_tiles`` tiles."""
    return (math.isqrt(8 * n_tiles + 1) - 1) // 2

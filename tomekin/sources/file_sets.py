"""Distributed listing and reading of large file sets as DataFrames.

Spark's readers collect every file name on the driver, open files before a join can filter them out, and return no row
for an empty file. Here the listing is a DataFrame and the content is a derived column, so a file is not opened if it
was not requested, if a filter on its name excludes it, or if its content is never used.

Tasks use PyArrow and traverse only the directories that can match the glob pattern. File systems that PyArrow cannot
access fall back to Spark's readers. In that case the names are held in the driver JVM, and empty files have no
modification time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    substring_index,
)

from tomekin.functions.building import array_literal
from tomekin.sources import storage
from tomekin.sources.globs import (
    Glob,
    SegmentPatterns,
    match_segment,
    is_full_match,
    is_hidden,
)
from tomekin.sources.scratch import materialize, measure
from tomekin.sources.task_files import FileSystemCache, get_file_type
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_SCHEMA = "path string, length bigint, modified_at timestamp"
# Maximum directories a task lists beyond those assigned to it. Any others are redistributed in the next pass.
FOLDERS_PER_TASK = 2000
# Maximum stat requests per task (mounted directories need one per file). Remaining files are also redistributed.
REQUESTS_PER_TASK = 20_000
# Target bytes read per task, and the estimated cost of opening a file, expressed in bytes.
BYTES_PER_TASK, OPENING_BYTES = 128 * 2**20, 64 * 2**10
# Output batch sizes: entries per listing batch and bytes per content batch.
ENTRIES_AT_A_TIME, BYTES_AT_A_TIME = 10_000, 8 * 2**20
# By default Spark's readers count every file as at least 4 MB, which would limit a task to about 30 books.
SPLITS_PER_TASK = 16

_ENTRY = pa.struct(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# An entry deferred to the next pass has a null length and carries its remaining segment patterns in ``routes``.
_STEP_SCHEMA = f"{LISTING_SCHEMA}, routes array<array<string>>"
_STEP = pa.struct([*_ENTRY, pa.field("routes", pa.list_(pa.list_(pa.string())))])


@dataclass
class FileSet:
    """The files at the given ``locations``, which may be directories, single files or glob patterns.

    A directory that matches a pattern expands to its files. Subdirectories are included only if ``recursive`` is set.
    Names starting with ``_`` or ``.`` are treated as hidden.
    """

    spark: SparkSession
    locations: Sequence[str]
    recursive: bool = False

    @cached_property
    def is_in_reach(self) -> bool:
        """Whether tasks can list and open the files directly with PyArrow."""
        return all(
            get_file_type(glob.root) in (FileType.File, FileType.Directory)
            for glob in self._globs
        )

    @cached_property
    def listing(self) -> DataFrame:
        """The materialized ``path, length, modified_at`` of every file, built without opening any of them."""
        if self.is_in_reach:
            return self._listed_by_tasks()
        non_empty_df = from_binary_files(self._scan).drop("bytes")
        return materialize(
            storage.files_of_scan(self._scan)
            .join(non_empty_df, "path", "left")
            .fillna({"length": 0})
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the listing with each file's ``bytes``, optionally limited to the ``file_name`` values in ``only``."""
        files = (
            self.listing
            if only is None
            else materialize(self.listing.join(only, file_name() == only[0], "semi"))
        )
        if self.is_in_reach:
            return with_file_content(files)
        scan = (
            self._scan
            if only is None
            else storage.scan_binary_files(files.select("path"))
        )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            scan.rdd.getNumPartitions() // SPLITS_PER_TASK,
        )
        return (
            from_binary_files(scan)
            .coalesce(n_tasks)
            .union(files.where("length = 0").withColumn("bytes", lit(b"")))
        )

    @cached_property
    def _globs(self) -> list[Glob]:
        return [storage.as_glob(self.spark, location) for location in self.locations]

    @cached_property
    def _scan(self) -> DataFrame:
        uris = [
            storage.qualify_path(self.spark, location) for location in self.locations
        ]
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", self.recursive)
            .load(uris)
        )

    def _listed_by_tasks(self) -> DataFrame:
        """List files on the executors in passes. Each pass handles the previous one's deferred (null-length) rows."""
        walk = partial(
            _list_file_batches,
            recursive=self.recursive,
            further_folders=FOLDERS_PER_TASK,
            requests=REQUESTS_PER_TASK,
        )
        root_entries = [
            {"path": glob.root, "routes": glob.routes} for glob in self._globs
        ]
        roots = inline(
            array_literal(
                root_entries,
                "array<struct<path: string, routes: array<array<string>>>>",
            )
        )
        pending_df = self.spark.range(1, numPartitions=1).select(roots)
        listings = []
        while True:
            entries = measure(
                pending_df.mapInArrow(walk, _STEP_SCHEMA),
                left=count_if(isnull("length")),
            )
            listings.append(entries.frame.where(isnotnull("length")).drop("routes"))
            if not (n_pending := entries.figures["left"]):
                return reduce(DataFrame.union, listings)
            n_tasks = min(
                n_pending,
                max(
                    self.spark.sparkContext.defaultParallelism,
                    math.ceil(n_pending / FOLDERS_PER_TASK),
                ),
            )
            pending_df = (
                entries.frame.where(isnull("length"))
                .select("path", "routes")
                .repartition(n_tasks, "path")
            )


def get_path_prefix(spark: SparkSession, location: str) -> str:
    """Return the common ``path`` prefix of a directory or pattern: its leading literal segments, ending in a slash."""
    return storage.join(storage.as_glob(spark, location).root, "")


def file_name() -> Column:
    """Return the last segment of the ``path`` column."""
    return substring_index("path", "/", -1)


def stat_files(paths: DataFrame) -> DataFrame:
    """Return file metadata for the URIs in ``path`` without listing directories. Missing files get null metadata."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    return (
        paths.select("path")
        .repartition(parallelism, "path")
        .mapInArrow(_stat_file_batches, LISTING_SCHEMA)
    )


def with_file_content(files: DataFrame) -> DataFrame:
    """Add a ``bytes`` column to a materialized or streaming listing, distributing the files evenly across tasks."""
    spark = files.sparkSession
    if files.isStreaming:
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_files, cost_bytes = files.agg(
            count("*"), F.sum(col("length") + OPENING_BYTES)
        ).first()
        n_tasks = max(
            min(n_files, spark.sparkContext.defaultParallelism),
            math.ceil((cost_bytes or 1) / BYTES_PER_TASK),
        )
    return files.repartition(n_tasks, "path").withColumn(
        "bytes", arrow_udf(_read, "binary")("path")
    )


def from_binary_files(scan: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the schema of ``FileSet.read``."""
    return scan.selectExpr(
        "path", "length", "modificationTime as modified_at", "content as bytes"
    )


def _list_file_batches(
    batches: Iterator[pa.RecordBatch],
    recursive: bool,
    further_folders: int,
    requests: int,
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()

    def list_directory(directory: str, patterns: SegmentPatterns) -> Iterator[tuple]:
        nonlocal further_folders, requests
        for info in fs_cache.entries(directory):
            path, remaining = (
                f"{directory.rstrip('/')}/{info.base_name}",
                match_segment(patterns, info.base_name),
            )
            if (
                is_full_match(patterns)
                and (recursive or info.is_file)
                and not is_hidden(info.base_name)
            ):
                remaining.append([])
            should_descend, is_match = (
                remaining and info.type == FileType.Directory,
                info.is_file and is_full_match(remaining),
            )
            if should_descend and further_folders:
                further_folders -= 1
                yield from list_directory(path, remaining)
            elif is_match and info.size is None and requests:
                requests -= 1
                yield from list_path(path, remaining)
            elif should_descend or is_match:
                yield *_build_file_entry(path, info), remaining

    def list_path(path: str, routes: SegmentPatterns) -> Iterator[tuple]:
        """Yield the entries for a file or directory, or nothing if it was deleted after being listed."""
        info = fs_cache.info(path)
        if info.is_file:
            yield *_build_file_entry(path, info), routes
        elif info.type == FileType.Directory:
            yield from list_directory(path, routes)

    return _to_record_batches(
        (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in list_path(**row)
        ),
        _STEP,
    )


def _stat_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    return _to_record_batches(
        _build_file_entry(path, fs_cache.info(path))
        for batch in batches
        for path in batch["path"].to_pylist()
    )


def _read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fs_cache = FileSystemCache()
    for paths in batches:
        contents, buffered_bytes = [], 0
        for n_read, path in enumerate(paths.to_pylist(), start=1):
            contents.append(fs_cache.read(path))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_AT_A_TIME or n_read == len(paths):
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0


def _build_file_entry(path: str, info: FileInfo) -> tuple:
    """Build a listing row, truncating the modification time to milliseconds to match Hadoop."""
    has_metadata = info.is_file and info.size is not None
    return (
        (path, info.size, info.mtime_ns // 10**6 * 1000)
        if has_metadata
        else (path, None, None)
    )


def _to_record_batches(
    entries: Iterator[tuple], kind: pa.StructType = _ENTRY
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(entries, ENTRIES_AT_A_TIME)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, kind))

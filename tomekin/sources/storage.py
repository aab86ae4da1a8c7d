"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from tomekin.sources.globs import (
    Glob,
    SegmentPatterns,
    match_segment,
    is_full_match,
    is_hidden,
)
from tomekin.sources.task_files import FileSystemCache

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def join(folder: str, *names: str) -> str:
    """Join the path segments in ``names`` onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including the scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def as_glob(spark: SparkSession, location: str) -> Glob:
    """Parse ``location`` as a glob pattern, or treat it as a literal if that exact path exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    uri = file_system.makeQualified(path).toString()
    return Glob.literal(uri) if file_system.exists(path) else Glob.parse(uri)


def iter_matching_uris(spark: SparkSession, location: str) -> Iterator[str]:
    """Lazily yield the URIs that match ``location``, which may be a literal path or a glob pattern."""
    glob = as_glob(spark, location)

    def walk(uri: str, is_folder: bool, patterns: SegmentPatterns) -> Iterator[str]:
        if is_full_match(patterns):
            yield uri
        if any(patterns) and is_folder:
            for name, is_subfolder in _entries(spark, uri):
                yield from walk(
                    join(uri, name), is_subfolder, match_segment(patterns, name)
                )

    if exists(spark, glob.root):
        yield from walk(
            qualify_path(spark, glob.root), not is_file(spark, glob.root), glob.routes
        )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at or under ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first non-hidden file found at or under ``location``, without a full listing.

    As in Spark's readers, hidden folders are skipped unless they are partition folders, such as ``_day=1``.
    """

    def iter_file_names(uri: str, is_folder: bool) -> Iterator[str]:
        if not is_folder:
            yield uri.rpartition("/")[2]
            return
        for name, is_subfolder in _entries(spark, uri):
            if not is_hidden(name) or "=" in name:
                yield from iter_file_names(join(uri, name), is_subfolder)

    names = (
        name
        for match in iter_matching_uris(spark, location)
        for name in iter_file_names(match, not is_file(spark, match))
    )
    return next((name for name in names if not is_hidden(name)), None)


def files_of_scan(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, including empty files. The paths stay in the JVM."""
    spark = scan_df.sparkSession
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toList()
    )
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, _string_encoder(spark)).toDF(),
        spark,
    )
    decoded = url_decode(replace("value", lit("+"), lit("%2B")))
    return uris.select(regexp_replace(decoded, r"\A(\w+):///", "$1:/").alias("path"))


def scan_binary_files(paths: DataFrame) -> DataFrame:
    """Read exactly the files in the ``path`` column with Spark's ``binaryFile`` source. The paths stay in the JVM."""
    spark = paths.sparkSession
    escaped_paths = paths.select(regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0"))
    jvm_paths = getattr(escaped_paths._jdf, "as")(_string_encoder(spark)).collect()
    return DataFrame(
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        ._jreader.load(jvm_paths),
        spark,
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like ``make_temporary_folder``, but delete the folder as soon as the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def create_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def _entries(spark: SparkSession, uri: str) -> Iterator[tuple[str, bool]]:
    """Lazily yield ``(name, is_folder)`` for each entry. Local folders bypass Hadoop, which lists them eagerly."""
    if uri.startswith("file:"):
        yield from (
            (info.base_name, info.type == FileType.Directory)
            for info in FileSystemCache().entries(uri)
        )
        return
    file_system, path = _get_filesystem_and_path(spark, uri)
    statuses = file_system.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status.isDirectory()


def _string_encoder(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

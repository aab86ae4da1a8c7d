"""Manifest-based tracking of the files delivered to a folder.

Streaming the files directly would keep every file name on the driver indefinitely and would skip empty files.
Instead, new files are recorded in *manifests*, small Parquet files that the stream reads. New files are detected by
an anti join against the existing manifests. Each file is in exactly one manifest, even if a job stops mid-write.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, isnotnull, isnull, lit, substr
from pyspark.sql.streaming import DataStreamReader

from tomekin.functions.text import trim_whitespace
from tomekin.plans.run import Run
from tomekin.sources import file_sets, scratch, storage
from tomekin.sources.file_sets import FileSet

# Paths are stored relative to the source folder so that the folder can be moved.
MANIFEST_SCHEMA = "file_path string, length bigint, modified_at timestamp"

# An empty, "." or ".." path segment could escape the folder or alias another file's path.
_INVALID_PATH_SEGMENT_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


class FileManifestSource:
    """A source that tracks the files of a ``folder`` or glob pattern under ``manifests/<name>`` in a run's output.

    Files are discovered by listing the folder. If ``notices`` is set to a folder of notification files (text, one path
    per line), only those paths are ingested. The source folder is then never listed and may contain partial copies.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        folder: str,
        recursive: bool,
        notices: str | None = None,
    ):
        if notices and not storage.exists(run.spark, folder):
            raise ValueError(
                f"Notices name the files of a folder, and {folder} is a pattern."
            )
        self._run = run
        self._name = name
        self._folder = folder
        self._recursive = recursive
        self._notices = notices and run.existing(notices)
        self._prefix = file_sets.get_path_prefix(run.spark, folder)
        self._manifests = storage.join(run.output, "manifests", name)
        self._n_missing = 0
        storage.make_folder(run.spark, self._manifests)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream ``path, length, modified_at`` rows from the manifests."""
        return self._with_paths(reader.schema(MANIFEST_SCHEMA).parquet(self._manifests))

    def record(self, files_per_manifest: int | None = None) -> int:
        """Write manifests for files that are not yet recorded, and return the number of new files."""
        spark = self._run.spark
        known_paths = (
            spark.read.schema(MANIFEST_SCHEMA)
            .parquet(self._manifests)
            .select("file_path")
        )
        with scratch.discarded_afterwards(spark):
            new_files = scratch.measure(
                self._noticed(known_paths)
                if self._notices
                else self._listed(known_paths)
            )
            if new_files.rows:
                new_files.frame.write.option(
                    "maxRecordsPerFile", files_per_manifest or 0
                ).parquet(self._manifests, "append")
        return new_files.rows

    def _listed(self, known_paths: DataFrame) -> DataFrame:
        files = FileSet(self._run.spark, [self._folder], self._recursive).listing
        return self._relative(files).join(known_paths, "file_path", "left_anti")

    def _noticed(self, known_paths: DataFrame) -> DataFrame:
        """Return new files from the notifications. Missing or invalid paths are reported and retried next time."""
        notified_paths = self._run.spark.read.text(self._notices).select(
            trim_whitespace(col("value")).alias("file_path")
        )
        new_paths = scratch.materialize(
            notified_paths.where("file_path != ''")
            .join(known_paths, "file_path", "left_anti")
            .distinct()
        )
        is_invalid = col("file_path").rlike(
            _INVALID_PATH_SEGMENT_PATTERN
            if self._recursive
            else rf"/|{_INVALID_PATH_SEGMENT_PATTERN}"
        )
        file_stats = self._relative(
            file_sets.stat_files(self._with_paths(new_paths.where(~is_invalid)))
        )
        files = scratch.measure(
            file_stats.unionByName(
                new_paths.where(is_invalid), allowMissingColumns=True
            ),
            missing=count_if(isnull("length")),
        )
        if files.figures["missing"] != self._n_missing:
            self._run.report(
                f"undelivered_{self._name}",
                files.frame.where(isnull("length")).select("file_path"),
            )
            self._n_missing = files.figures["missing"]
        return files.frame.where(isnotnull("length"))

    def _relative(self, files: DataFrame) -> DataFrame:
        relative_path = substr("path", lit(len(self._prefix) + 1))
        return files.withColumn("path", relative_path).withColumnRenamed(
            "path", "file_path"
        )

    def _with_paths(self, files: DataFrame) -> DataFrame:
        absolute_path = concat(lit(self._prefix), "file_path")
        return files.withColumn("file_path", absolute_path).withColumnRenamed(
            "file_path", "path"
        )

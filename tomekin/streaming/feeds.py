"""Streaming sources and the micro-batch loop that consumes them."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tomekin.functions.ids import id_from_file_name, text_file_name
from tomekin.operators.partitioning import ensure_parallelism
from tomekin.plans.run import INPUT_TABLES, REPARTITION_KEYS, Run
from tomekin.sources import file_sets, scratch, storage, tables, text_files
from tomekin.sources.file_sets import FileSet
from tomekin.streaming.deliveries import FileManifestSource

# Inputs that may arrive as plain files as well as Parquet.
FILE_INPUTS = ("rdf", "mirror", "texts")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and polling interval. By default, all available files are processed once."""

    files_per_batch: int | None = None
    every_seconds: int | None = None

    @property
    def trigger(self) -> dict:
        """The keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )


class StreamSource:
    """A streaming source for the named input, with its declared schema. ``location`` overrides the input's path.

    Plain files are ingested through ``FileManifestSource``, which also documents ``notices``. If tasks cannot access
    the files, this falls back to Spark's file source, which skips empty files. A folder that is still empty is
    treated as Parquet only if its name ends in ``.parquet``.

    A stream cannot wait for a book's preferred file, so only texts named ``<book_id>.txt`` are accepted. Other
    file names are written to ``quarantine/stray_texts``.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        pace: Pace,
        location: str | None = None,
        notices: str | None = None,
    ):
        spark = run.spark
        location = location or run.require(name).given(name)
        if run.existing(location) != location:
            raise ValueError(
                f"{location} holds versions of a table; a stream needs a folder that only gains files."
            )
        self._run = run
        self._name = name
        self._pace = pace
        self._location = location
        self._is_table = name not in FILE_INPUTS or (
            not notices and tables.is_parquet_location(spark, location)
        )
        self._deliveries = None
        is_file = storage.is_file(spark, location)
        is_recursive = name != "texts"
        folder, _, file_name = location.rpartition("/")
        # Spark's file source accepts a single file only as a glob pattern.
        pattern = f"{folder or '.'}/{{{file_name}}}" if is_file else location

        if self._is_table:
            schema = tables.SCHEMAS[INPUT_TABLES[name]]
            self._source = (
                self._reader(pace.files_per_batch).schema(schema).parquet(pattern)
            )
        elif not is_file and FileSet(spark, [location]).is_in_reach:
            self._deliveries = FileManifestSource(
                run, name, location, is_recursive, notices
            )
            self._source = self._deliveries.stream(
                self._reader(pace.files_per_batch and 1)
            )
        elif notices:
            raise ValueError(
                f"Notices need a folder that PyArrow can reach, and {location} is none."
            )
        else:
            _log.warning(
                "Tasks cannot list %s, so Spark keeps every file's name and passes over empty ones.",
                location,
            )
            reader = self._reader(pace.files_per_batch).option(
                "recursiveFileLookup", is_recursive
            )
            self._source = file_sets.from_binary_files(
                reader.load(pattern, "binaryFile", storage.BINARY_FILE_SCHEMA)
            )

    def consume(
        self,
        name: str,
        process_batch: Callable[[DataFrame], object],
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch, checkpointing to ``checkpoints/<name>``.

        If ``aggregate`` defines a running aggregation, ``process_batch`` receives only the rows the batch updated.
        """

        def on_batch(batch: DataFrame, _: int) -> None:
            with scratch.discarded_afterwards(self._run.spark):
                process_batch(batch if aggregate else self._rows_of(batch))

        stream = aggregate(self._rows_of(self._source)) if aggregate else self._source
        writers = {
            name: stream.writeStream.outputMode(
                "update" if aggregate else "append"
            ).foreachBatch(on_batch)
        }
        if self._name == "texts" and not self._is_table:
            invalid_files = self._source.where(~_has_canonical_file_name()).select(
                file_sets.file_name().alias("file_name")
            )
            quarantine_path = storage.join(
                self._run.output, "quarantine", "stray_texts"
            )
            writers["stray_texts"] = invalid_files.writeStream.format("parquet").option(
                "path", quarantine_path
            )

        self._look_for_files()
        with ExitStack() as stack:
            main_query, *other_queries = [
                stack.enter_context(self._running(*item)) for item in writers.items()
            ]
            if self._pace.every_seconds:
                while not main_query.awaitTermination(self._pace.every_seconds):
                    self._look_for_files()
            else:
                for query in (main_query, *other_queries):
                    query.awaitTermination()

    def _rows_of(self, source_df: DataFrame) -> DataFrame:
        if self._is_table:
            should_repartition = (
                self._name in REPARTITION_KEYS and not source_df.isStreaming
            )
            return (
                ensure_parallelism(source_df, REPARTITION_KEYS[self._name])
                if should_repartition
                else source_df
            )
        files = (
            file_sets.with_file_content(source_df) if self._deliveries else source_df
        )
        if self._name == "texts":
            return text_files.decode_text_files(
                files.where(_has_canonical_file_name())
            ).drop("file_name")
        if self._name == "rdf":
            return text_files.as_xml_tree(files, self._location).withColumnRenamed(
                "modified_at", "fetched_at"
            )
        return text_files.decode_file_tree(files, self._location)

    def _look_for_files(self) -> None:
        if self._deliveries:
            self._deliveries.record(self._pace.files_per_batch)

    def _reader(self, files_per_batch: int | None) -> DataStreamReader:
        """Build a reader with a large ``maxFileAge``; by default Spark skips files a week older than the newest."""
        reader = self._run.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    @contextmanager
    def _running(self, name: str, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        checkpoint_path = storage.join(self._run.output, "checkpoints", name)
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**self._pace.trigger)
            .start()
        )
        try:
            yield query
        finally:
            query.stop()


def _has_canonical_file_name() -> Column:
    name = file_sets.file_name()
    return name.eqNullSafe(text_file_name(id_from_file_name(name)))

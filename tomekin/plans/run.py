"""Shared job infrastructure: input resolution, input readers and output management."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
    when,
)

from tomekin.errors import CorruptInputError, MissingInputError
from tomekin.functions.ids import text_file_name
from tomekin.operators.joins import lookup_join
from tomekin.operators.listing import listed_books, filter_listed, parse_paths
from tomekin.operators.matrix import dense_cells
from tomekin.operators.mirror import candidate_file_names
from tomekin.operators.partitioning import ensure_parallelism
from tomekin.operators.ranking import first_per_group, number_rows
from tomekin.sources import (
    csv_files,
    json_files,
    scratch,
    storage,
    tables,
    text_files,
    versions,
)
from tomekin.sources.file_sets import FileSet
from tomekin.sources.keyed import KeyedTable
from tomekin.sources.rdf import Namespaces
from tomekin.sources.scratch import Measured

_log = logging.getLogger(__name__)

# Maps each input name to its table name in the tables directory.
INPUT_TABLES = {
    "rdf": "rdf_files",
    "catalog": "catalog_rows",
    "subject_codes": "subject_codes",
    "mirror": "mirror_files",
    "markers": "boilerplate_markers",
    "texts": "book_texts",
    "stop_words": "stop_words",
    "labels": "book_labels",
    "listing": "text_listing",
    "vectors": "word_vectors",
    "similarities": "stored_similarities",
    "votes": "vote_lines",
    "documents": "documents",
}
# Key columns of the inputs that other jobs maintain as upsert tables.
_STORE_KEYS = {"texts": ["book_id"], "similarities": ["book_a", "book_b"]}
# Repartition keys for inputs that are expensive to process per row, so that small tables still use all cores.
REPARTITION_KEYS = {
    "rdf": "file_path",
    "mirror": "file_path",
    "texts": "book_id",
    "vectors": "book_id",
    "votes": "line_id",
    "documents": "doc_id",
}


@dataclass(frozen=True)
class Inputs:
    """Input locations and read options for a job.

    An explicit location may point to a Parquet table, files in the input's native format, or another job's output
    directory. Inputs without an explicit location are read from the ``tables`` directory.

    With ``listing_of_paths``, the listing may contain any whitespace-separated paths or names that end in a book id.
    ``namespaces`` overrides the namespaces declared in the catalog files.
    """

    tables: str | None = None
    rdf: str | None = None
    catalog: str | None = None
    subject_codes: str | None = None
    mirror: str | None = None
    markers: str | None = None
    texts: str | None = None
    stop_words: str | None = None
    labels: str | None = None
    listing: str | None = None
    vectors: str | None = None
    similarities: str | None = None
    votes: str | None = None
    documents: str | None = None
    raw_labels: bool = False
    listing_of_paths: bool = False
    namespaces: Namespaces = field(default_factory=Namespaces)


Data = str | Inputs
Writer = Callable[[DataFrame, str], None]


def write_parquet(frame: DataFrame, location: str) -> None:
    """Write ``frame`` as Parquet. This is the ``Writer`` used for tables."""
    frame.write.parquet(location)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on return. Its result must depend only on saved outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch.discarded_afterwards(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class Run:
    """The input and output context of a single job run."""

    def __init__(self, spark: SparkSession, data: Data, output: str | None = None):
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(tables=str(data))
        self._output = output
        self._located: dict[str, str] = {}
        self._frames: dict[str, DataFrame] = {}

    # Inputs

    def require(self, *names: str) -> "Run":
        """Fail fast if any of the named inputs is missing."""
        for name in names:
            self.locate(name)
        return self

    def given(self, name: str) -> str:
        """Return the configured location of the named input, falling back to the tables directory."""
        if getattr(self.inputs, name):
            return getattr(self.inputs, name)
        if not self.inputs.tables:
            raise MissingInputError("Give its location, or a folder of tables.")
        return tables.table_location(self.inputs.tables, INPUT_TABLES[name])

    def locate(self, name: str) -> str:
        """Resolve and cache the read location of the named input."""
        if name not in self._located:
            try:
                self._located[name] = self.existing(self.given(name))
            except MissingInputError as error:
                raise MissingInputError(
                    f"The input '{name}' is missing. {error}"
                ) from None
        return self._located[name]

    def existing(self, location: str) -> str:
        """Resolve an arbitrary location to its current version; raise if it does not exist."""
        return versions.current(self.spark, location)

    def rdf_files(self) -> DataFrame:
        """Read ``file_path, content, fetched_at`` from a table or an RDF/XML file tree (as binary content)."""
        return self._read("rdf", text_files.read_xml_tree).withColumnRenamed(
            "modified_at", "fetched_at"
        )

    def catalog(self) -> DataFrame:
        """Read the flat catalog from a table or CSV files with a header."""
        return self._read("catalog", csv_files.read_catalog_csv)

    def subject_codes(self) -> DataFrame:
        """Read ``code, class_name`` from a table or CSV files with a header."""
        return self._read_table_or_csv("subject_codes")

    def mirror(self) -> DataFrame:
        """Read ``file_path, content, modified_at`` from a table or a mirror's root directory."""
        return self._read("mirror", text_files.read_file_tree)

    def mirror_of(self, books: DataFrame) -> DataFrame:
        """Read at least the ``mirror`` rows for each ``book_id``. In a directory, other books' files are not opened."""
        location = self.locate("mirror")
        if tables.is_parquet_location(self.spark, location):
            return self.mirror()
        return text_files.read_file_tree(
            self.spark, location, only=candidate_file_names(books)
        )

    def markers(self) -> DataFrame:
        """Read ``kind, prefix`` from a table or CSV files with a header."""
        return self._read_table_or_csv("markers")

    def texts(self) -> DataFrame:
        """Read ``book_id, text, saved_at`` from a table, a text store or a directory of ``<book_id>.txt`` files."""
        return self._read("texts", lambda *_: self.text_files().drop("file_name"))

    def text_files(self) -> DataFrame:
        """Read ``book_id, file_name, text, saved_at`` from a directory of texts, deduplicated to one file per book.

        Prefer ``<book_id>.txt``, then the first file by name. Duplicates and files without an id are quarantined.
        """
        files = text_files.read_text_files(self.spark, self.locate("texts"))
        names = files.select("book_id", "file_name")
        name = col("file_name")
        deduplicated = first_per_group(
            names.dropna(), ["book_id"], [name != text_file_name(col("book_id")), name]
        )
        reason = when(isnull("book_id"), "no book id").otherwise(
            "another file has this book id"
        )
        rejects = names.join(deduplicated, "file_name", "left_anti").select(
            "file_name", reason.alias("problem")
        )
        return lookup_join(
            files, self.quarantine("text_files", rejects), "file_name", "left_anti"
        ).select(files.columns)

    def stop_words(self) -> DataFrame:
        """Read the stop words as a ``line`` column from a table or a text file."""
        return self._read("stop_words", text_files.read_lines).select("line")

    def labels(self) -> DataFrame:
        """Read ``book_id, subject`` from a table or headerless CSV files, quarantining CSV records without an id."""

        def read_files(spark: SparkSession, location: str) -> DataFrame:
            records = csv_files.read_label_records(
                spark, location, self.inputs.raw_labels
            )
            return self.sound_rows(
                "labels", records, isnull("book_id"), "field", "subject"
            ).frame.drop("field")

        return self._read("labels", read_files)

    def listing(self) -> DataFrame:
        """Read ``line`` from a table or text file. In a path listing, each entry becomes a line or is quarantined."""
        return (
            self._lines_of_paths
            if self.inputs.listing_of_paths
            else self._listing_lines()
        )

    def vectors(self) -> DataFrame:
        """Read packed count vectors from a table or JSON sparse vector files."""
        return self._read(
            "vectors", lambda _, location: self.json_vectors(location).frame
        )

    @cached_property
    def listed_vectors(self) -> DataFrame:
        """The ``vectors`` of the listed books. The ``<book_id>.json`` files of unlisted books are not opened."""
        location = self.require("vectors", "listing").locate("vectors")
        if tables.is_parquet_location(self.spark, location):
            return filter_listed(self.vectors(), self.listing())
        return self.listed_json_vectors(location).frame

    def listed_json_vectors(
        self, location: str, element_type: str = "bigint"
    ) -> Measured:
        """Read the ``json_vectors`` of the listed books."""
        return self.json_vectors(
            location, element_type, only=listed_books(self.listing())
        )

    def json_vectors(
        self, location: str, element_type: str = "bigint", only: DataFrame | None = None
    ) -> Measured:
        """Read JSON sparse vectors, optionally filtered to the books in ``only``, and quarantine invalid ones.

        When filtering a directory of ``<book_id>.json`` files, delegate to ``load_vector_files`` instead.
        """
        files = FileSet(self.spark, [location])
        if only is not None and json_files.has_file_per_book(files):
            selected = load_vector_files(files, only, element_type)
            return selected.select(*selected.frame.drop("file_name").columns)
        vectors = json_files.read_vectors_json(self.spark, location, element_type)
        is_invalid = isnotnull("problem")
        if only is not None:
            flagged = vectors.join(
                only.withColumn("is_wanted", lit(True)), "book_id", "left"
            )
            vectors = flagged.where(is_invalid | col("is_wanted")).drop("is_wanted")
        valid = self.sound_rows(
            "vectors", vectors, is_invalid, "file_name", "book_id", "problem"
        )
        return valid.select(*vectors.drop("file_name", "problem").columns)

    def sound_rows(
        self, name: str, parsed: DataFrame, is_invalid: Column, *quarantine_columns: str
    ) -> Measured:
        """Materialize ``parsed`` and return its valid rows, quarantining ``quarantine_columns`` of the invalid ones."""
        saved = scratch.measure(parsed, unsound=count_if(is_invalid))
        if saved.figures["unsound"] or self.folder("quarantine", name).exists():
            self.quarantine(
                name, saved.frame.where(is_invalid).select(*quarantine_columns)
            )
        return replace(
            saved,
            frame=saved.frame.where(~is_invalid),
            rows=saved.rows - saved.figures["unsound"],
        )

    def similarities(self) -> DataFrame:
        """Read ``book_a, book_b, sim, run_at`` from a table, JSON chunks or a dense matrix.

        Scores without a ``run_at`` default to the Unix epoch, so they count as the oldest run.
        """
        if "sims" in self._own_columns("similarities"):
            scores = dense_cells(self.spark.read.parquet(self.locate("similarities")))
        else:
            scores = self._read("similarities", json_files.read_similarity_chunks)
        epoch = timestamp_seconds(lit(0))
        run_at = coalesce("run_at", epoch) if "run_at" in scores.columns else epoch
        return scores.select("book_a", "book_b", "sim", run_at.alias("run_at"))

    def vote_lines(self) -> DataFrame:
        """Read ``line_id, line`` from a table or from text files, whose lines are numbered from 1 in path order."""
        return self._read("votes", _read_numbered_lines)

    def vote_records(self) -> DataFrame | None:
        """Read ``book_id, votes`` if the votes input is a prediction's ``results`` table; otherwise return None."""
        return (
            self.spark.read.parquet(self.locate("votes"))
            if "votes" in self._own_columns("votes")
            else None
        )

    def documents(self) -> DataFrame:
        """Read ``doc_id, text, lang`` from a table or CSV files with a header."""
        return self._read_table_or_csv("documents")

    # Outputs

    @cached_property
    def output(self) -> str:
        """The output directory of the run."""
        return self._output or scratch.new_scratch_folder(
            self.spark, "output", lasting=True
        )

    def folder(self, *names: str) -> versions.VersionedFolder:
        """Return the versioned directory of a named output."""
        return versions.VersionedFolder(self.spark, storage.join(self.output, *names))

    def save(self, name: str, frame: DataFrame, writer: Writer) -> str:
        """Write a new version of a named output and return its location."""
        return self.folder(name).publish(lambda location: writer(frame, location))

    def saved(self, name: str) -> str:
        """Return the location of a named output's current version; raise if there is none."""
        return self.existing(self.folder(name).location)

    def save_table(self, name: str, frame: DataFrame) -> DataFrame:
        """Save ``frame`` as Parquet and return a DataFrame backed by the saved files."""
        return self.spark.read.schema(frame.schema).parquet(
            self.save(name, frame, write_parquet)
        )

    def save_csv(self, name: str, frame: DataFrame) -> DataFrame:
        """Save ``frame`` as CSV with a header and return a DataFrame backed by the saved files."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in frame.dtypes)
        return csv_files.read_csv(
            self.spark, self.save(name, frame, csv_files.write_csv), schema
        )

    def keyed_table(self, name: str, schema: str, *key_columns: str) -> KeyedTable:
        """Return a named output as a table that supports upserts."""
        return KeyedTable(self.spark, self.folder(name).location, schema, key_columns)

    def quarantine(self, name: str, rows: DataFrame) -> Measured:
        """Save rejected input rows under ``quarantine/<name>`` and return the saved rows."""
        return self._set_aside("quarantine", name, rows)

    def report(self, name: str, rows: DataFrame) -> None:
        """Save non-fatal findings under ``reports/<name>``."""
        self._set_aside("reports", name, rows)

    def _set_aside(self, category: str, name: str, rows: DataFrame) -> Measured:
        saved = []
        location = self.folder(category, name).publish(
            lambda path: saved.append(scratch.write_measured(rows, path))
        )
        if saved[0].rows:
            _log.warning("%s: %d rows, see %s", name, saved[0].rows, location)
        return saved[0]

    def _listing_lines(self) -> DataFrame:
        return self._read("listing", text_files.read_lines).select("line")

    @cached_property
    def _lines_of_paths(self) -> DataFrame:
        entries = self.sound_rows(
            "listing_entries",
            parse_paths(self._listing_lines()),
            isnull("book_id"),
            "entry",
        )
        return entries.frame.select(text_file_name(col("book_id")).alias("line"))

    def _read(
        self, name: str, read_files: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        """Read the named input, memoizing it so that file listing and validation happen once per run."""
        if name not in self._frames:
            location = self.locate(name)
            is_table = tables.is_parquet_location(self.spark, location)
            self._frames[name] = (
                self._read_table(name) if is_table else read_files(self.spark, location)
            )
        return self._frames[name]

    def _read_table(self, name: str) -> DataFrame:
        table = INPUT_TABLES[name]
        if (columns := self._own_columns(name)) and (
            missing := tables.required_columns(table) - set(columns)
        ):
            raise ValueError(
                f"The input '{name}' lacks the columns {sorted(missing)}; it has {columns}."
            )
        if name in _STORE_KEYS and self.locate(name) != self.given(name):
            return KeyedTable(
                self.spark, self.given(name), tables.SCHEMAS[table], _STORE_KEYS[name]
            ).read()
        scan = tables.read_table(self.spark, self.locate(name), table)
        return (
            ensure_parallelism(scan, REPARTITION_KEYS[name])
            if name in REPARTITION_KEYS
            else scan
        )

    def _own_columns(self, name: str) -> list[str]:
        """Return the columns of an explicitly configured Parquet input. The tables directory is not inspected."""
        location = self.locate(name)
        is_explicit_table = getattr(self.inputs, name) and tables.is_parquet_location(
            self.spark, location
        )
        return self.spark.read.parquet(location).columns if is_explicit_table else []

    def _read_table_or_csv(self, name: str) -> DataFrame:
        return self._read(
            name,
            lambda spark, path: csv_files.read_csv(
                spark, path, tables.SCHEMAS[INPUT_TABLES[name]]
            ),
        )


def load_vector_files(
    files: FileSet, books: DataFrame, element_type: str = "bigint"
) -> Measured:
    """Load the vector and ``file_name`` of each book in ``books`` that has a file; raise if any is corrupt."""
    error_message = concat("file_name", lit(": "), "problem")
    vectors = json_files.read_vector_files(files, books, element_type)
    saved = scratch.measure(
        vectors, damaged=count("problem"), first=F.min(error_message)
    )
    if saved.figures["damaged"]:
        paths, (n_corrupt, error) = ", ".join(files.locations), (
            saved.figures[name] for name in ("damaged", "first")
        )
        raise CorruptInputError(
            f"{n_corrupt} of the listed files in {paths} cannot be read. The first is {error}."
        )
    return saved.select(*vectors.drop("problem").columns)


def _read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    lines = spark.read.text(location).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    numbered = number_rows(
        lines, ["file_path", "file_block_start", "serial"], "line_id", start=1
    )
    return numbered.frame.select("line_id", "line")

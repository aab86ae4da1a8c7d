"""Jobs that ingest cleaned texts from a mirror into the text store."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from tomekin.concurrency import run_concurrently
from tomekin.functions.ids import MAX_CATALOG_ID
from tomekin.operators import boilerplate, catalog, listing, mirror
from tomekin.plans.catalog import WORKS_SCHEMA, choose_eligible, save_labels, save_works
from tomekin.plans.graph import load_graph
from tomekin.plans.run import Data, Run, cleans_up
from tomekin.plans.stages import run_stages
from tomekin.sources import csv_files, text_files
from tomekin.sources.keyed import DELETED, KeyedTable
from tomekin.sources.scratch import materialize, measure

DEFAULT_MIRROR_ROOT = "http://mirror.example/books"


def text_store(run: Run) -> KeyedTable:
    """Return the run's table of cleaned texts. Any job can read its directory as the ``texts`` input."""
    schema = "book_id bigint, file_path string, text string, saved_at timestamp, source_hash bigint"
    return run.keyed_table("texts", schema, "book_id")


def clean_texts(files: DataFrame, markers: boilerplate.Markers) -> DataFrame:
    """Strip boilerplate from the output of ``mirror.select_preferred_files`` and return text store rows."""
    texts = boilerplate.strip(
        files.withColumn("source_hash", _source_hash(markers)), markers
    )
    return texts.withColumn("saved_at", col("modified_at"))


def acquisition_stages(run: Run) -> dict[str, Callable[[], object]]:
    """Return the pipeline stages that write works, labels and texts from the catalog files and the mirror."""
    run.require("rdf", "subject_codes", "mirror", "markers")

    def select_eligible_works() -> None:
        eligible = choose_eligible(
            run,
            materialize(csv_files.read_catalog_csv(run.spark, run.saved("catalog"))),
        )
        run_concurrently(
            run.spark,
            lambda: save_works(run, eligible.works),
            lambda: save_labels(run, eligible.labels),
        )

    return {
        "collate": lambda: run.save_csv("catalog", load_graph(run).flat_catalog()),
        "select": select_eligible_works,
        "fetch": lambda: _fetch(run, _read_saved_works(run).select("book_id")),
    }


def read_acquired_corpus(run: Run) -> DataFrame:
    """Read the outputs of ``acquisition_stages`` as ``book_id, title, subject, labels, file_path, text``."""
    labels = csv_files.read_labels_csv(run.spark, run.saved("labels"))
    label_lists = labels.groupBy("book_id").agg(
        sort_array(collect_list("subject")).alias("labels")
    )
    corpus = (
        _read_saved_works(run)
        .join(label_lists, "book_id")
        .join(_read_fetched_texts(run), "book_id", "left")
    )
    return corpus.select("book_id", "title", "subject", "labels", "file_path", "text")


def strip_boilerplate(spark: SparkSession, data: Data) -> DataFrame:
    """Remove the header, footer and legal notices from every mirror file."""
    run = Run(spark, data)
    return boilerplate.strip(
        run.mirror().select("file_path", "content"),
        boilerplate.collect_markers(run.markers()),
    )


def marker_usage(spark: SparkSession, data: Data) -> DataFrame:
    """Count the files and lines that each marker matches, to find unused or overly broad markers."""
    run = Run(spark, data)
    markers = run.markers().where(col("kind").isin(*boilerplate.MARKER_KINDS))
    matches = boilerplate.marker_matches(
        run.mirror(), boilerplate.collect_markers(markers)
    )
    return (
        markers.distinct()
        .join(matches, "prefix", "left")
        .fillna(0)
        .select("kind", "prefix", "n_files", "n_lines")
    )


def mirror_candidate_uris(
    spark: SparkSession, data: Data, *, root: str = DEFAULT_MIRROR_ROOT
) -> DataFrame:
    """List the candidate mirror URIs for each catalog book, in the order a downloader should try them."""
    return mirror.build_candidate_uris(
        catalog.rows_with_book_id(Run(spark, data).catalog()), root
    )


def fetch_clean_texts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    ids_csv: str | None = None,
    as_files: bool = False
) -> DataFrame:
    """Store the cleaned text of every requested book available on the mirror.

    Book ids come from the listing, or from the first column of ``ids_csv`` if given. Later runs are incremental: they
    reprocess only books whose file or markers changed and delete those whose file was removed, so the result matches a
    full load. With ``as_files``, texts are also written as ``<book_id>.txt`` files for tools that cannot read Parquet.
    """
    run = Run(spark, data, output).require("mirror", "markers")
    if ids_csv:
        requests = csv_files.read_id_column(spark, run.existing(ids_csv))
    else:
        requests = listing.parse(run.listing())
    is_valid = coalesce(col("book_id").between(1, MAX_CATALOG_ID), lit(False))
    run.quarantine("wanted_ids", requests.where(~is_valid))
    requested_ids = requests.where(is_valid).select("book_id").distinct()
    _fetch(run, requested_ids)
    texts = _read_fetched_texts(run).join(requested_ids, "book_id", "left_semi")
    if as_files:
        run.save("text_files", texts, text_files.write_text_files)
    return texts


@cleans_up
def acquire_corpus(
    spark: SparkSession, data: Data, output: str | None = None, *, restart: bool = False
) -> DataFrame:
    """Build the corpus of eligible works, with labels and cleaned texts, from the catalog files and the mirror.

    The stages are 'collate', 'select' and 'fetch'; an interrupted run resumes at the first incomplete stage. A work
    without a mirror file is reported, and stays in the result with a null text.
    """
    run = Run(spark, data, output)
    run_stages(run, acquisition_stages(run), restart=restart)
    return read_acquired_corpus(run)


def text_store_upsert(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert mirror texts into the text store: insert new books and update those whose file is newer.

    The first run in an output directory seeds the store from the ``texts`` input; later runs write only changes.
    Returns the full store, with the ``action`` taken for each book: 'inserted', 'updated' or 'kept'.
    """
    run = Run(spark, data, output).require("mirror", "markers")
    store = text_store(run)
    if store.is_new():
        store.upsert(run.texts())

    existing = store.read().select("book_id", "saved_at", lit(True).alias("was_stored"))
    source_files = mirror.select_preferred_files(run.mirror()).join(
        existing, "book_id", "left"
    )
    changed_files = source_files.where(
        isnull("was_stored") | (col("modified_at") > col("saved_at"))
    )
    upserted = store.upsert(
        clean_texts(changed_files, boilerplate.collect_markers(run.markers()))
    )

    action = when(col("was_stored"), "updated").otherwise("inserted").alias("action")
    changes = upserted.join(existing, "book_id", "left").select("book_id", action)
    result = store.read().join(changes, "book_id", "left")
    return result.select("book_id", "text", "saved_at", "action").fillna(
        {"action": "kept"}
    )


def _fetch(run: Run, books: DataFrame) -> None:
    store = text_store(run)
    markers = boilerplate.collect_markers(run.markers())
    requested = measure(books)
    source_files = mirror.select_preferred_files(
        run.mirror_of(requested.frame), requested
    )
    if not store.is_new():
        existing = store.read().selectExpr(
            "book_id", "file_path as stored_path", "source_hash as stored_hash"
        )
        source_files = requested.frame.join(source_files, "book_id", "left").join(
            existing, "book_id", "left"
        )
        is_missing = isnull("file_path")
        is_unchanged = col("stored_hash").eqNullSafe(_source_hash(markers))
        needs_sync = when(is_missing, isnotnull("stored_path")).otherwise(~is_unchanged)
        source_files = source_files.where(needs_sync).withColumn(DELETED, is_missing)
    store.upsert(clean_texts(source_files, markers))
    run.report(
        "books_without_file",
        requested.frame.join(_read_fetched_texts(run), "book_id", "left_anti"),
    )


def _read_fetched_texts(run: Run) -> DataFrame:
    """Read the stored texts that were fetched from the mirror."""
    return (
        text_store(run)
        .read()
        .where(isnotnull("file_path"))
        .select("book_id", "file_path", "text")
    )


def _read_saved_works(run: Run) -> DataFrame:
    return csv_files.read_csv(run.spark, run.saved("eligible_works"), WORKS_SCHEMA)


def _source_hash(markers: boilerplate.Markers) -> Column:
    """Hash every input that a stored text depends on, for change detection."""
    return xxhash64("file_path", "modified_at", "content", lit(json.dumps(markers)))

"""Streaming jobs. Those that read plain files accept file notifications through ``notices``; see ``deliveries``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, isnull, struct

from tomekin.functions.ids import mirror_suffix_priority
from tomekin.functions.text import boundary_words, tally
from tomekin.operators import (
    boilerplate,
    dictionary,
    mirror,
    similarity,
    stored_pairs,
    tiles,
    vectors,
    voting,
)
from tomekin.operators.graph import CatalogGraph
from tomekin.operators.joins import broadcast_if_small
from tomekin.operators.ranking import first_per_group, pack_ranked, unpack_ranked
from tomekin.operators.similarity import NEIGHBORS
from tomekin.plans.acquisition import clean_texts, text_store
from tomekin.plans.prediction import Prediction
from tomekin.plans.run import Data, Run
from tomekin.sources import storage
from tomekin.sources.keyed import KeyedTable
from tomekin.sources.scratch import Measured, materialize, measure_parquet
from tomekin.streaming.feeds import StreamSource, Pace


def stream_clean_texts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    pace: Pace = Pace(),
    notices: str | None = None,
) -> DataFrame:
    """Clean mirror files as they arrive and upsert each book's preferred file into the text store.

    A file is cleaned only if the book is new or its suffix outranks the stored file's. Invalid files are quarantined.
    """
    run = Run(spark, data, output).require("mirror", "markers")
    markers = boilerplate.collect_markers(run.markers())
    store = text_store(run)
    quarantine_table = _get_file_quarantine_table(run, "mirror_files")

    def process_batch(files: DataFrame) -> None:
        quarantine_table.upsert(mirror.find_invalid_files(files))
        existing_texts = store.read(only=mirror.with_book_ids(files))
        stored_priorities = existing_texts.select(
            "book_id", mirror_suffix_priority(col("file_path")).alias("stored_attempt")
        )
        candidates = mirror.select_preferred_files(files).join(
            stored_priorities, "book_id", "left"
        )
        is_preferred = isnull("stored_attempt") | (
            mirror_suffix_priority(col("file_path")) < col("stored_attempt")
        )
        store.upsert(clean_texts(candidates.where(is_preferred), markers))

    StreamSource(run, "mirror", pace, notices=notices).consume("texts", process_batch)
    return store.read().select("book_id", "file_path", "text")


def stream_catalog_upsert(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    pace: Pace = Pace(),
    notices: str | None = None,
) -> DataFrame:
    """Upsert one record per book, from the most recently fetched file that describes it.

    A late-arriving file never overwrites a newer record. Unreadable files are quarantined.
    """
    run = Run(spark, data, output)
    array_fields = (
        "titles array<string>, languages array<string>, subjects array<string>"
    )
    books = run.keyed_table(
        "book_records",
        f"book string, file_path string, fetched_at timestamp, {array_fields}",
        "book",
    )
    quarantine_table = _get_file_quarantine_table(run, "catalog_files")
    recency_key = struct("fetched_at", "file_path")

    def process_batch(files: DataFrame) -> None:
        graph = CatalogGraph.from_files(files, run.inputs.namespaces)
        quarantine_table.upsert(graph.unreadable_files())
        records = graph.file_records().join(
            files.select("file_path", "fetched_at"), "file_path"
        )
        latest = materialize(
            first_per_group(records, ["book"], [desc("fetched_at"), desc("file_path")])
        )
        candidates = latest.join(
            books.read(only=latest).select("book", recency_key.alias("stored")),
            "book",
            "left",
        )
        books.upsert(candidates.where(isnull("stored") | (recency_key > col("stored"))))

    StreamSource(run, "rdf", pace, notices=notices).consume(
        "book_records", process_batch
    )
    return books.read()


def stream_word_counts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    min_count: int = dictionary.MIN_COUNT,
    pace: Pace = Pace(),
    notices: str | None = None,
) -> DataFrame:
    """Incrementally update each dictionary word's total count, document frequency and first-seen timestamp.

    Spark's state store holds the counts of all words, including those still below ``min_count``. Each batch upserts
    only the dictionary words it updated.
    """
    run = Run(spark, data, output).require("texts", "stop_words")
    table = run.keyed_table(
        "word_counts",
        "word string, n bigint, n_books bigint, first_seen timestamp",
        "word",
    )
    stop_words = dictionary.parse_stop_lines(run.stop_words())

    def count_words(texts: DataFrame) -> DataFrame:
        counts_per_text = texts.select(
            "saved_at", inline(tally(boundary_words(col("text"))))
        )
        return counts_per_text.groupBy("word").agg(
            F.sum("n").alias("n"),
            count("*").alias("n_books"),
            F.min("saved_at").alias("first_seen"),
        )

    def process_batch(updated_counts: DataFrame) -> None:
        table.upsert(
            updated_counts.where(col("n") >= min_count).join(
                stop_words, "word", "left_anti"
            )
        )

    StreamSource(run, "texts", pace, notices=notices).consume(
        "word_counts", process_batch, count_words
    )
    return table.read()


def stream_predict_subjects(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    k: int = NEIGHBORS,
    pace: Pace = Pace(),
    notices: str | None = None,
) -> DataFrame:
    """Predict subjects for unlabelled texts as they arrive, by k-nearest-neighbour voting over the labelled texts.

    New texts are read from ``arrivals``, which defaults to the ``texts`` input. The labelled corpus is encoded and
    saved on the first run, so predictions do not depend on when a text arrives.
    """
    run = Run(spark, data, output)
    vocabulary, corpus_vectors, labels = _materialize_labelled_corpus(run)
    corpus = tiles.prepare(corpus_vectors)
    results = run.keyed_table(
        "results",
        "book_id bigint, votes array<struct<subject:string,score:double>>",
        "book_id",
    )

    def process_batch(texts: DataFrame) -> None:
        unlabelled = texts.join(
            broadcast_if_small(labels.select("book_id")), "book_id", "left_anti"
        )
        query_vectors = vectors.pack(
            vectors.encode_words(Prediction(run, unlabelled).counts, vocabulary)
        )
        votes = voting.vote(
            similarity.nearest_in_corpus(tiles.prepare(query_vectors), corpus, k),
            labels,
            k,
        )
        results.upsert(pack_ranked(votes, "votes"))

    StreamSource(run, "texts", pace, arrivals, notices).consume(
        "results", process_batch
    )
    return unpack_ranked(results.read(), "votes").select(
        "book_id", "subject", "score", "rank"
    )


def stream_nearest_books(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    k: int = NEIGHBORS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep every book's ``k`` nearest books current while similarity scores arrive.

    A pair's similarity is its largest score, so it can only rise. A book's stored neighbours are therefore all
    that must be remembered of its earlier scores.
    """
    run = Run(spark, data, output)
    schema = "book_id bigint, neighbors array<struct<neighbor_id:bigint,sim:double>>"
    table = run.keyed_table("nearest_books", schema, "book_id")

    def process_batch(scores: DataFrame) -> None:
        candidates = materialize(stored_pairs.nearest(scores, k))
        table.upsert(
            stored_pairs.changed_neighbors(table.read(only=candidates), candidates, k)
        )

    StreamSource(run, "similarities", pace).consume("nearest_books", process_batch)
    return unpack_ranked(table.read(), "neighbors")


def _get_file_quarantine_table(run: Run, name: str) -> KeyedTable:
    return run.keyed_table(
        f"quarantine/{name}", "file_path string, problem string", "file_path"
    )


def _materialize_labelled_corpus(run: Run) -> list[Measured]:
    """Return the dictionary, vectors and labels of the labelled texts, saving them together on the first run."""
    table_names = ("dictionary", "vectors", "ballots")

    def write_corpus(location: str) -> None:
        labels = voting.ballots(run.require("texts", "stop_words", "labels").labels())
        job = Prediction(
            run,
            run.texts().join(
                broadcast_if_small(labels.select("book_id")), "book_id", "left_semi"
            ),
        )
        for name, df in zip(
            table_names, (job.words.frame, job.count_vectors, labels.frame)
        ):
            df.write.parquet(storage.join(location, name))

    if run.folder("corpus").latest() is None:
        run.folder("corpus").publish(write_corpus)
    return [
        measure_parquet(run.spark, storage.join(run.saved("corpus"), name))
        for name in table_names
    ]

"""Transform flat catalog rows into typed records, subject frequencies, eligible works and training labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from tomekin.functions.catalog import (
    split_subject_heading,
    flatten_title,
    parse_strict_date,
)
from tomekin.functions.ids import id_from_uri
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import first_per_group
from tomekin.operators.statistics import build_option_grid
from tomekin.sources.scratch import materialize, measure, measure_without_writing

# A subject is frequent if its entry count exceeds this quantile of all subjects' counts.
FREQUENT_QUANTILE = 0.995
ELIGIBLE_LANGUAGE = "en"


@dataclass(frozen=True)
class EligibleBooks:
    """The books selected for the corpus.

    ``works`` has one ``book_id, title, published, subject, subject_freq`` row per book, with its most frequent
    subject. ``labels`` has one ``book_id, subject`` row per entry of a frequent subject.
    """

    works: DataFrame
    labels: DataFrame


def normalize(catalog: DataFrame) -> DataFrame:
    """Parse catalog rows without failing on invalid values: ``problem`` is 'bad_id', 'bad_date' or null."""
    typed = catalog.select(
        id_from_uri(col("book")).alias("book_id"),
        flatten_title(col("title")).alias("title"),
        parse_strict_date(col("published")).alias("published"),
        "language",
        "author",
        "subject",
    )
    return typed.withColumn(
        "problem",
        when(isnull("book_id"), "bad_id").when(isnull("published"), "bad_date"),
    )


def rows_with_book_id(catalog: DataFrame) -> DataFrame:
    """Return the typed rows that have a book id. These are the input to the other functions in this module."""
    return normalize(catalog).where(col("book_id").isNotNull()).drop("problem")


def rows_without_book_id(catalog: DataFrame) -> DataFrame:
    """Return the raw rows whose URI has no valid book id."""
    return catalog.where(id_from_uri(col("book")).isNull())


def works(rows: DataFrame) -> DataFrame:
    """Return the distinct ``book_id, title, published`` rows."""
    return rows.select("book_id", "title", "published").distinct()


def book_records(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per book, with the sorted distinct values of each field and the catalog row count."""
    fields = ("title", "published", "language", "author", "subject")
    records = rows.groupBy("book_id").agg(
        *[sort_array(collect_set(field)) for field in fields], count("*")
    )
    return records.toDF(
        "book_id", "titles", "dates", "languages", "authors", "subjects", "n_rows"
    )


def count_books_by_language(rows: DataFrame) -> DataFrame:
    """Return ``language, n_books, n_with_subject``. A book counts once per language, or under null if it has none."""
    books = rows.groupBy("language", "book_id").agg(
        bool_or(col("subject") != "").alias("has_subject")
    )
    return books.groupBy("language").agg(
        count("*").alias("n_books"), count_if("has_subject").alias("n_with_subject")
    )


def books_in_language(rows: DataFrame, language: str) -> DataFrame:
    """Return the distinct ``book_id`` values of the rows that match ``language`` exactly."""
    return rows.where(col("language") == language).select("book_id").distinct()


def subject_entries(
    rows: DataFrame, class_codes: DataFrame, split_headings: bool = True
) -> DataFrame:
    """Return ``book_id, piece, subject``: each book's distinct heading levels, with class codes mapped to names.

    Levels are deduplicated before the mapping, so two codes with the same name give a book that subject twice.
    """
    return _with_class_names(_extract_heading_levels(rows, split_headings), class_codes)


def subject_frequencies(
    entries: DataFrame, quantile: float = FREQUENT_QUANTILE
) -> DataFrame:
    """Return ``subject, n, frequency, threshold, is_frequent``, where the threshold is the exact quantile of ``n``."""
    counts = entries.groupBy("subject").agg(count("*").alias("n"))
    overall = counts.agg(
        struct(
            F.sum("n").alias("entries"),
            _frequency_threshold(quantile).alias("threshold"),
        )
    ).scalar()
    return counts.withColumn("overall", overall).select(
        "subject",
        "n",
        (col("n") / col("overall.entries")).alias("frequency"),
        "overall.threshold",
        (col("n") > col("overall.threshold")).alias("is_frequent"),
    )


def select_eligible(
    rows: DataFrame,
    class_codes: DataFrame,
    language: str = ELIGIBLE_LANGUAGE,
    quantile: float = FREQUENT_QUANTILE,
    split_headings: bool = True,
) -> EligibleBooks:
    """Select the books in ``language`` that have a frequent subject. Frequencies are computed across all languages."""
    entries = materialize(
        subject_entries(rows, class_codes, split_headings).drop("piece")
    )
    frequent_subjects = subject_frequencies(entries, quantile).where("is_frequent")
    frequent_entries = lookup_join(
        entries,
        frequent_subjects.select("subject", col("frequency").alias("subject_freq")),
        "subject",
    )
    labels = frequent_entries.join(
        books_in_language(rows, language), "book_id", "left_semi"
    )

    main_subjects = first_per_group(
        labels, ["book_id"], [desc("subject_freq"), "subject"]
    )
    deduplicated = first_per_group(
        rows.select("book_id", "title", "published"),
        ["book_id"],
        ["title", asc_nulls_last("published")],
    )
    return EligibleBooks(
        works=deduplicated.join(main_subjects, "book_id"),
        labels=labels.select("book_id", "subject"),
    )


def sweep_frequency_thresholds(
    rows: DataFrame, class_codes: DataFrame, permilles: Sequence[int], language: str
) -> DataFrame:
    """Summarize what each frequency threshold retains, with one row per ``split_hierarchical`` and ``permille``.

    ``n_frequent`` counts the subjects above the ``permille / 1000`` quantile. Among their entries for books in
    ``language``, ``number_labels`` counts the subjects, ``n_books`` the books and ``n_label_rows`` the entries.
    """
    split_col, permilles = "split_hierarchical", sorted(set(permilles))
    grid_keys = [split_col, "permille"]
    levels, headings = (
        _extract_heading_levels(rows, split).withColumn(split_col, lit(split))
        for split in (True, False)
    )
    in_language = books_in_language(rows, language).withColumn("is_kept", lit(True))
    named_entries = _with_class_names(levels.union(headings), class_codes).drop("piece")
    entries = materialize(
        lookup_join(named_entries, in_language, "book_id", "left", costly=True)
    )

    counts = entries.groupBy(split_col, "subject").agg(
        count("*").alias("n"), count("is_kept").alias("n_kept")
    )
    cut_offs = array(
        *[
            struct(lit(p).alias("permille"), _frequency_threshold(p / 1000).alias("at"))
            for p in permilles
        ]
    )
    cut_offs_by_split = broadcast(
        counts.groupBy(split_col).agg(cut_offs.alias("cut_offs"))
    )
    with_cut_offs = counts.join(cut_offs_by_split, split_col).select(
        *counts.columns, inline("cut_offs")
    )
    frequent_subjects = measure(with_cut_offs.where(col("n") > col("at")))

    subject_counts = frequent_subjects.frame.groupBy(*grid_keys).agg(
        count("*").alias("n_frequent"),
        count_if(col("n_kept") > 0).alias("number_labels"),
        F.sum("n_kept").alias("n_label_rows"),
    )
    labels = lookup_join(
        entries.where("is_kept"), frequent_subjects, [split_col, "subject"]
    )
    book_counts = labels.groupBy(*grid_keys).agg(
        count_distinct("book_id").alias("n_books")
    )
    grid = build_option_grid(
        rows.sparkSession, split_hierarchical=[True, False], permille=permilles
    )
    summary = (
        grid.join(subject_counts, grid_keys, "left")
        .join(book_counts, grid_keys, "left")
        .fillna(0)
    )
    return summary.select(
        *grid_keys, "n_frequent", "number_labels", "n_books", "n_label_rows"
    )


def agreement_with_labels(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``subject, n_curated, n_catalog, n_both, overlap`` per curated subject, over the books in both sources.

    ``overlap`` is the Jaccard index: books with the subject in both sources, divided by books with it in either.
    """
    combined = entries.select("book_id", "subject", lit(False).alias("curated")).union(
        labels.select("book_id", "subject", lit(True))
    )
    curated = col("curated")
    listed = col("listed")
    source_flags = bool_or(curated).alias("curated"), bool_or(~curated).alias("listed")
    flagged = materialize(combined.groupBy("book_id", "subject").agg(*source_flags))
    shared_books = (
        flagged.groupBy("book_id")
        .agg((bool_or(curated) & bool_or(listed)).alias("to_both"))
        .where("to_both")
    )
    shared_entries = lookup_join(flagged, shared_books, "book_id", "left_semi")
    counts = shared_entries.groupBy("subject").agg(
        count_if(curated).alias("n_curated"),
        count_if(listed).alias("n_catalog"),
        count_if(curated & listed).alias("n_both"),
        (count_if(curated & listed) / count("*")).alias("overlap"),
    )
    return counts.where(col("n_curated") > 0)


def upsert_books(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by book, replacing all of a book's rows. ``status`` is 'kept', 'replaced' or 'added'."""
    updates = materialize(updates)
    existing_keys = (
        existing.select("book").distinct().withColumn("status", lit("replaced"))
    )
    statuses = measure(
        updates.select("book")
        .distinct()
        .join(existing_keys, "book", "left")
        .fillna({"status": "added"})
    )
    unchanged = (
        lookup_join(existing, statuses, "book", "left_anti")
        .distinct()
        .withColumn("status", lit("kept"))
    )
    return unchanged.unionByName(lookup_join(updates, statuses, "book"))


def _extract_heading_levels(rows: DataFrame, split_headings: bool) -> DataFrame:
    level = (
        explode(split_subject_heading(col("subject")))
        if split_headings
        else col("subject")
    )
    return (
        rows.select("book_id", level.alias("piece"))
        .where(col("piece") != "")
        .distinct()
    )


def _with_class_names(levels: DataFrame, class_codes: DataFrame) -> DataFrame:
    joined = lookup_join(
        levels,
        measure_without_writing(class_codes.withColumnRenamed("code", "piece")),
        "piece",
        "left",
        costly=True,
    )
    return joined.select(
        *levels.columns, coalesce("class_name", "piece").alias("subject")
    )


def _frequency_threshold(quantile: float) -> Column:
    """Return the exact quantile of ``n``. The aggregate buffers each distinct count once: at most sqrt(2 * entries)."""
    return percentile("n", quantile)

"""Count words and stems, and assign them dictionary ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    split,
    when,
)

from tomekin.functions.stemming import english_stem
from tomekin.functions.text import (
    MIN_WORD_LENGTH,
    ascii_tokens,
    boundary_words,
    tally,
    trim_whitespace,
    extract_word_runs,
)
from tomekin.operators.ranking import number_rows
from tomekin.sources.scratch import Measured, materialize, measure

# Minimum number of occurrences in the corpus for a word to be included in the dictionary.
MIN_COUNT = 3

Tokenizer = Callable[[Column], Column]


def parse_stop_lines(lines: DataFrame) -> DataFrame:
    """Parse the stop words for the word dictionary: each trimmed ``line`` is one ``word``."""
    return lines.select(trim_whitespace(col("line")).alias("word"))


def parse_stop_entries(lines: DataFrame) -> DataFrame:
    """Parse the stop words for the stem dictionary: a ``line`` may hold several whitespace-separated entries."""
    return lines.select(explode(split("line", r"\s+")).alias("word"))


def words(texts: DataFrame, tokenize: Tokenizer = boundary_words) -> DataFrame:
    """Return one ``book_id, word`` row per word occurrence."""
    return texts.select("book_id", explode(tokenize(col("text"))).alias("word"))


def count_per_book(texts: DataFrame, tokenize: Tokenizer = boundary_words) -> DataFrame:
    """Return ``book_id, word, n``. Words are counted within each text's row to avoid a shuffle."""
    return texts.select("book_id", inline(tally(tokenize(col("text")))))


def count_overall(texts: DataFrame, tokenize: Tokenizer = boundary_words) -> DataFrame:
    """Return ``word, n`` counts across all books."""
    return words(texts, tokenize).groupBy("word").agg(count("*").alias("n"))


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one ``word, n`` row per word."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def build_word_dictionary(
    word_counts: DataFrame, stop_words: DataFrame, min_count: int = MIN_COUNT
) -> Measured:
    """Return ``word, n, word_id`` for the non-stop words that reach ``min_count``, numbered alphabetically from 0."""
    eligible_words = word_counts.where(col("n") >= min_count).join(
        stop_words, "word", "left_anti"
    )
    return number_rows(eligible_words, ["word"], "word_id")


def with_stems(word_counts: DataFrame) -> DataFrame:
    """Add a ``stem`` column to a vocabulary.

    The result is materialized, as the optimizer would otherwise push a filter on ``stem`` below the aggregation that
    built the vocabulary, and stem every occurrence.
    """
    repartitioned = word_counts.repartition(
        word_counts.sparkSession.sparkContext.defaultParallelism, "word"
    )
    return materialize(repartitioned.withColumn("stem", english_stem(col("word"))))


def build_stem_dictionary(stemmed: DataFrame, stop_words: DataFrame) -> Measured:
    """Build a stem dictionary from ``with_stems`` output. Length and stop word filters apply after stemming."""
    stems = stemmed.where(length("stem") >= MIN_WORD_LENGTH).select(
        col("stem").alias("word"), "n"
    )
    return build_word_dictionary(sum_counts(stems), stop_words, min_count=1)


def with_stem_stats(stemmed: DataFrame) -> DataFrame:
    """Add each stem's number of word forms and total occurrence count to ``with_stems`` output."""
    stem_stats = stemmed.groupBy("stem").agg(
        count("*").alias("n_forms"), F.sum("n").alias("stem_n")
    )
    return stemmed.join(stem_stats, "stem").select(
        "word", "stem", "n", "n_forms", "stem_n"
    )


def extend_dictionary(
    existing: DataFrame, new_counts: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Merge ``word, n`` counts into a ``word, n, word_id`` dictionary, preserving existing ids.

    Words below ``min_count`` are retained with a null id, so that their counts keep accumulating until they reach
    it. Returns ``word, n_old, n, old_id, word_id``; new words get the next ids in alphabetical order.
    """
    previous = existing.select(
        "word", col("n").alias("n_old"), col("word_id").alias("old_id")
    )
    joined = previous.join(new_counts, "word", "full").fillna({"n_old": 0, "n": 0})
    merged = measure(
        joined.select("word", "n_old", (col("n_old") + col("n")).alias("n"), "old_id"),
        ids=count("old_id"),
    )
    needs_id = isnull("old_id") & (col("n") >= min_count)
    numbered = number_rows(
        merged.frame.where(needs_id), ["word"], "word_id", start=merged.figures["ids"]
    )
    return (
        merged.frame.where(~needs_id)
        .withColumn("word_id", col("old_id"))
        .unionByName(numbered.frame)
    )


def unique_words(text: Column) -> Column:
    """Count the distinct words in a text, including stop words."""
    return array_size(array_distinct(boundary_words(text))).cast("bigint")


def unique_word_counts(texts: DataFrame) -> DataFrame:
    """Return ``book_id, unique_words`` for each text."""
    return texts.select("book_id", unique_words(col("text")).alias("unique_words"))


def compare_tokenizers(documents: DataFrame) -> DataFrame:
    """Return ``lang, word, n_boundary, n_ascii``: each tokenizer's word counts by language.

    The texts are split into character runs once, and only the distinct runs are tokenized.
    """
    lang = coalesce("lang", lit("")).alias("lang")
    run = col("run")
    runs = (
        documents.select(lang, explode(extract_word_runs(col("text"))).alias("run"))
        .groupBy("lang", "run")
        .count()
    )
    tokenized = posexplode(
        array(boundary_words(run), ascii_tokens(run, MIN_WORD_LENGTH))
    ).alias("tokenizer", "words")
    tokens = runs.select("lang", "count", tokenized).withColumn(
        "word", explode("words")
    )
    n_boundary, n_ascii = (
        F.sum(when(col("tokenizer") == index, col("count")).otherwise(0))
        for index in (0, 1)
    )
    return tokens.groupBy("lang", "word").agg(
        n_boundary.alias("n_boundary"), n_ascii.alias("n_ascii")
    )

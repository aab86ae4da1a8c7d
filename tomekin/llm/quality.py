"""Quality filters that compare a document's character and word distributions with a per-language reference.

Prose in a given language has a stable distribution of character classes and common words. Menus, all-caps text, symbol
spam and repetitive generated text deviate from it, which is measured by the Jensen-Shannon distance (0 to 1).

Common words differ between languages, but their rank-frequency distributions are much more similar.
Words are therefore binned by frequency rank, so that all languages can be pooled into a shared prior.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tomekin.functions.building import array_literal
from tomekin.llm import arrays, tasks
from tomekin.llm.frames import columns_except, sanitize_utf8
from tomekin.llm.text_statistics import STATISTICS, compute_statistics
from tomekin.llm.words import Words
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import top_k
from tomekin.sources.scratch import measure

# Unicode categories per class. Three extra classes cover all other characters, sentence marks and line breaks.
CHARACTER_CLASSES = (
    ("Ll",),
    ("Lu", "Lt"),
    ("Lm", "Lo", "M"),
    ("N",),
    ("Z",),
    ("P",),
    ("S",),
)
SENTENCE_MARKS, LINE_BREAKS = ".,", "\n\r"
N_CLASSES = len(CHARACTER_CLASSES) + 3
# Characters trimmed from both ends of a word before lookup.
WORD_TRIM_CHARS = ".,;:!?\"'()"
# Maximum vocabulary size of the pooled reference.
POOLED_WORDS = 1024

_SCORE_COLUMNS = [*STATISTICS, "base_failed", "char_distance", "word_distance", "kept"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The distance limit for a histogram of ``n`` items is ``sqrt(max_distance**2 + slack / n)``.

    The slack term allows for sampling noise in short texts. Below the minimum length a histogram is unreliable, so its
    distance check is skipped.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    char_slack: float = 12.0
    min_chars_compared: int = 200
    max_word_distance: float = 0.3
    word_slack: float = 8.0
    min_words_compared: int = 50

    def fail_base(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the texts with too few words, or too many words in repeated phrases."""
        n_words = stats["n_words"]
        return (n_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 32,
    prior_docs: float = 1.0,
) -> DataFrame:
    """Compute the mean histograms per language, as ``lang, char_shares, word_shares, words, ranks``.

    Documents that pass the base rules are weighted equally regardless of length; exact duplicates split the weight of
    one document. ``words`` holds the top ``common_words`` words by relative frequency, with ties broken alphabetically,
    and ``ranks`` holds their indices in ``word_shares``.

    The row with a null ``lang`` pools all documents, including those without a language, and uses the most frequent
    words across languages. Each language is smoothed toward it with a weight of ``prior_docs`` documents, so that a few
    outliers cannot define their own reference. The result is empty if no document passes the base rules.
    """
    texts = docs.select(
        "lang", sanitize_utf8().alias("text"), xxhash64("lang", "text").alias("hash")
    )
    dup_counts = texts.groupBy("hash").count().where("count > 1")
    weighted = lookup_join(texts, dup_counts, "hash", "left").selectExpr(
        "lang", "text", "1d / nvl(count, 1) as weight"
    )
    schema = "lang string, char_class int, word string, share double"
    partial_freqs = tasks.map_batches(
        weighted, partial(_sum_frequencies, rules=rules), schema
    )
    # For the top-k, each character class is its own group, while all words of a language form one group.
    freqs = partial_freqs.groupBy("lang", "char_class", "word").agg(
        F.round(F.sum("share"), 9).alias("share")
    )
    top_freqs = top_k(
        freqs, ["lang", "char_class"], [desc("share"), "word"], common_words
    )

    n_bins = N_CLASSES + common_words
    bin_sums = expr(
        "array("
        + ", ".join(f"sum(if(bin = {i}, share, 0d))" for i in range(n_bins))
        + ")"
    )
    n_docs = F.round(F.sum(when(isnull("word"), col("share"))))
    binned = top_freqs.withColumn(
        "bin", coalesce("char_class", N_CLASSES + col("rank") - 1)
    )
    binned = measure(binned, sums=bin_sums, n_docs=n_docs)
    n_total = binned.figures["n_docs"] or 0
    pooled = array_literal(
        [total / n_total for total in binned.figures["sums"]] if n_total else [],
        "array<double>",
    )

    def build_reference(df: DataFrame, lang: Column, means: Column) -> DataFrame:
        histograms = {
            "char_shares": F.slice(means, 1, N_CLASSES),
            "word_shares": F.slice(means, N_CLASSES + 1, n_bins),
        }
        columns = {
            "lang": lang,
            **histograms,
            "words": col("top.word"),
            "ranks": col("top.place"),
        }
        return df.select(*(column.alias(name) for name, column in columns.items()))

    entry = when(
        isnotnull("word"),
        struct(-col("share"), "word", (col("rank") - 1).alias("place")),
    )
    top = sort_array(collect_list(entry)).alias("top")
    lang_stats = (
        binned.frame.dropna(subset="lang")
        .groupBy("lang")
        .agg(bin_sums.alias("sums"), n_docs.alias("n"), top)
    )
    smoothed = zip_with(
        "sums",
        pooled,
        lambda total, prior: (total + prior_docs * prior) / (col("n") + prior_docs),
    )
    pooled_vocab = (
        binned.frame.dropna(subset="word")
        .orderBy(desc("share"), "word", "rank")
        .limit(POOLED_WORDS)
    )
    pooled_reference = build_reference(
        pooled_vocab.agg(top).where(lit(n_total > 0)), lit(None), pooled
    )
    return build_reference(lang_stats.where("n > 0"), col("lang"), smoothed).union(
        pooled_reference
    )


def score_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    ``references`` is the output of ``fit_references``, fitted on ``docs`` by default. A document is kept if it passes
    the base rules and neither distance exceeds its limit. A null or unknown ``lang`` falls back to the pooled
    reference. A distance is null, and its check skipped, if the text is too short or there are no references.

    Null or empty texts have no words and fail the base rules. Very long texts are processed in chunks, not truncated.
    Every row is scored regardless of its id, including duplicates. Empty input produces empty output.
    """
    references = measure(
        fit_references(docs, rules) if references is None else references
    )
    pooled = references.frame.where(isnull("lang")).first()
    packed = docs.select(
        "lang", struct(*columns_except(docs, _SCORE_COLUMNS)).alias("document")
    )
    joined = lookup_join(packed, references, "lang", "left").withColumn(
        "text", col("document.text")
    )
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    schema += ", base_failed boolean, char_distance double, word_distance double, kept boolean"
    reference_cols = {name: col(name) for name in references.frame.columns}
    score_fn = partial(_score_batch, rules=rules, pooled=pooled and pooled.asDict())
    scores = tasks.map_texts(
        docs.sparkSession, score_fn, schema, sanitize_utf8(), **reference_cols
    )
    return joined.select("document.*", inline(array(scores)))


def jensen_shannon_distance(probs: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``probs`` and ``reference``."""
    mixture = (probs + reference) / 2
    return np.sqrt(
        np.maximum(_entropy(mixture) - (_entropy(probs) + _entropy(reference)) / 2, 0)
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _sum_frequencies(batches: tasks.Batches, rules: QualityRules) -> tasks.Batches:
    for batch in tasks.slice_by_bytes(batches, limit=tasks.SMALL_SLICE_BYTES):
        words = Words.of(batch["text"])
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        word_counts = words.tally()
        stats = compute_statistics(batch["text"], words, word_counts)
        weight = batch["weight"].to_numpy() * ~rules.fail_base(stats)
        lang_ids = languages.indices.to_numpy().astype(np.int64)

        class_freqs = np.zeros((len(languages.dictionary), N_CLASSES))
        np.add.at(
            class_freqs,
            lang_ids,
            _normalize_histograms(_count_char_classes(batch["text"])) * weight[:, None],
        )
        lang_idx, char_class = np.divmod(np.arange(class_freqs.size), N_CLASSES)
        yield _build_frequency_batch(
            languages.dictionary.take(lang_idx),
            class_freqs.ravel(),
            char_class=char_class,
        )

        vocab = _normalize_words(words.distinct).dictionary_encode()
        pairs = pa.array(
            lang_ids[word_counts.text] << 32 | vocab.indices.to_numpy()[word_counts.ids]
        ).dictionary_encode()
        word_weight = weight / np.maximum(stats["n_words"], 1)
        freqs = np.bincount(
            pairs.indices, word_counts.counts * word_weight[word_counts.text]
        ).astype(float)
        lang_idx, word_idx = np.divmod(pairs.dictionary.to_numpy()[freqs > 0], 1 << 32)
        yield _build_frequency_batch(
            languages.dictionary.take(lang_idx),
            freqs[freqs > 0],
            word=vocab.dictionary.take(word_idx),
        )


def _build_frequency_batch(
    lang: pa.Array,
    freqs: np.ndarray,
    char_class: np.ndarray | None = None,
    word: pa.Array | None = None,
) -> pa.RecordBatch:
    char_class = (
        pa.nulls(len(lang), pa.int32())
        if char_class is None
        else char_class.astype(np.int32)
    )
    word = pa.nulls(len(lang), pa.string()) if word is None else word
    return pa.record_batch(
        {"lang": lang, "char_class": char_class, "word": word, "share": freqs}
    )


def _score_batch(
    batch: pa.RecordBatch, rules: QualityRules, pooled: dict | None
) -> dict:
    words = Words.of(batch["text"])
    word_counts = words.tally()
    vocab = _normalize_words(words.distinct)
    stats = compute_statistics(batch["text"], words, word_counts)
    class_counts = _count_char_classes(batch["text"])
    lang_ids = (
        batch["lang"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    char_distance, word_distance = np.full((2, batch.num_rows), np.nan)
    for lang_id, first_idx in zip(*np.unique(lang_ids, return_index=True)):
        (lang_reference,) = batch.drop_columns("text").slice(first_idx, 1).to_pylist()
        if (
            reference := pooled if lang_reference["words"] is None else lang_reference
        ) is None:
            continue
        mask, ref_probs = lang_ids == lang_id, np.array(reference["word_shares"])
        char_distance[mask] = jensen_shannon_distance(
            _normalize_histograms(class_counts[mask]),
            np.array(reference["char_shares"]),
        )

        ref_idx = (
            pc.index_in(vocab, pa.array(reference["words"], pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        bins = np.array([*reference["ranks"], len(ref_probs)])[ref_idx]
        n_bins = len(ref_probs) + 1
        text_idx, word_idx, counts = (
            column[mask[word_counts.text]] for column in word_counts
        )
        histograms = np.bincount(
            text_idx * n_bins + bins[word_idx], counts, batch.num_rows * n_bins
        ).reshape(-1, n_bins)
        word_distance[mask] = jensen_shannon_distance(
            _normalize_histograms(histograms[mask]),
            np.append(ref_probs, 1 - ref_probs.sum()),
        )

    n_chars = class_counts.sum(axis=1)
    n_words = stats["n_words"]
    base_failed = rules.fail_base(stats)
    char_distance[n_chars < max(rules.min_chars_compared, 1)] = np.nan
    word_distance[n_words < max(rules.min_words_compared, 1)] = np.nan
    char_failed = (
        char_distance**2 - rules.max_char_distance**2
    ) * n_chars > rules.char_slack
    word_failed = (
        word_distance**2 - rules.max_word_distance**2
    ) * n_words > rules.word_slack
    return stats | {
        "base_failed": base_failed,
        "char_distance": pa.array(char_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
        "kept": ~(base_failed | char_failed | word_failed),
    }


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, WORD_TRIM_CHARS))


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), N_CLASSES), np.int64)
    for row_counts, text in zip(counts, texts.to_pylist()):
        for start in range(0, len(text), arrays.PIECE_BYTES):
            code_points = np.frombuffer(
                text[start : start + arrays.PIECE_BYTES].encode("utf-32-le"), "<u4"
            )
            row_counts += np.bincount(
                _build_char_class_table().take(code_points), minlength=N_CLASSES
            )
    return counts


@cache
def _build_char_class_table() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        matches = (
            i
            for i, prefixes in enumerate(CHARACTER_CLASSES)
            if category.startswith(prefixes)
        )
        return next(matches, len(CHARACTER_CLASSES))

    table = np.fromiter(
        map(get_class_index, map(unicodedata.category, map(chr, range(0x110000)))),
        np.uint8,
    )
    table[list(SENTENCE_MARKS.encode())], table[list(LINE_BREAKS.encode())] = (
        N_CLASSES - 2,
        N_CLASSES - 1,
    )
    return table


def _normalize_histograms(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

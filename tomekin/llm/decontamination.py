"""Benchmark contamination detection by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Word k-grams are hashed in both the corpus and the benchmark, and the minimum of every ``w`` consecutive hashes becomes
a fingerprint, so texts sharing a run of ``k + w - 1`` words share one. After a join on fingerprint, each match is
expanded to its benchmark windows and verified word by word: there are no false negatives, and collisions are rejected.

Everything runs in the JVM, and only the words around a match are shuffled.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tomekin.functions.building import let
from tomekin.llm.frames import DOC_KEY_COLUMNS, join_results, document_key
from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import Measured, materialize, measure

# Matches anything except non-alphanumeric ASCII. Characters are listed individually because Java looks them up in a
# table, whereas it tests the ranges of a character class one by one, which is up to ten times slower.
WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Size of the bitmap prefilter broadcast to every executor. It has one row per 64 bits, regardless of benchmark size.
SIEVE_BITS = 2**26

# A packed fingerprint ("mark") stores its k-gram's position in the low bits, enough to index any word array in Spark.
_PLACE_BITS = 28
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Find the word spans in each document that match a window of ``benchmark`` (``item_id, text``).

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. A window is any
    ``window_words`` consecutive words of an item; a shorter item forms a single window. Adds these columns:

    * ``n_words``, ``n_hit`` and ``contaminated``: the word count, the matched word count and whether any word matched;
    * ``hit_spans``: the maximal runs of matched words in order, as word indices ``start`` to ``end`` (exclusive);
    * ``item_ids``: the distinct ids of the items with a matching window, sorted as strings.

    Null text has no words, and an item without words has no windows. Items with a null id match but are not listed.
    Every document row gets its own result regardless of its id, including duplicates. Very long text is searched in
    full, within a single row. An empty benchmark flags nothing, and empty input returns an empty DataFrame.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    windows = measure(
        _build_benchmark_windows(benchmark, window_words),
        sizes=collect_set(F.size("words")),
    )
    thresholds = get_guarantee_thresholds(
        windows.figures["sizes"] or [window_words], gram_words
    )
    anchors = measure(_build_anchor_index(windows.frame, thresholds, gram_words))
    candidates = _find_candidate_spans(
        docs, anchors, thresholds, gram_words, window_words
    )
    item_windows = windows.select(array_join("words", " ").alias("window"), "item_id")
    doc_matches = measure(_match_candidates_by_document(candidates, item_windows))

    counts_df = docs.withColumn(
        "n_words", regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    )
    n_hit = coalesce("n_hit", lit(0))
    array_columns = {
        name: coalesce(name, F.array()) for name in ("hit_spans", "item_ids")
    }
    return join_results(counts_df, doc_matches).withColumns(
        {"n_hit": n_hit, **array_columns, "contaminated": n_hit > 0}
    )


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only A to Z. Pure ASCII text uses ``lower``, which is much faster."""
    text = coalesce(text, lit(""))
    is_ascii = length(text) == octet_length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, _CAPITALS, _CAPITALS.lower())
    )
    return regexp_extract_all(lowercased, lit(WORD), 0)


def get_guarantee_thresholds(window_sizes: list[int], gram_words: int) -> list[int]:
    """Return the guaranteed match lengths in ascending order. The corpus is winnowed once for each.

    All windows long enough for a k-gram use the shortest one's threshold. Shorter windows need smaller k-grams, which
    produce more false positives, so they share a threshold only with windows less than twice their size.
    """
    buckets = groupby(
        sorted(window_sizes),
        lambda size: size.bit_length() if size < gram_words else None,
    )
    return [min(sizes) for _, sizes in buckets]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark's sliding word windows as distinct ``item_id, words`` rows."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_words(col("text")).alias("words")
    )
    start = explode(
        sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    )
    windows = items.withColumn("start", start).select(
        "item_id", F.slice("words", "start", window_words).alias("words")
    )
    return windows.where(F.size("words") > 0).distinct()


def _winnow(words: Column, threshold: int, gram_words: int) -> Column:
    """Return a packed fingerprint for each run of ``threshold`` words: its minimum k-gram hash, leftmost on ties."""
    k = min(gram_words, threshold)
    w = threshold - k + 1

    def hash_kgram(pos: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(get(words, pos + offset) for offset in range(k))),
                _PLACE_BITS,
            )
            + pos
        )

    def sliding_min(hashes: Column) -> Column:
        return transform(
            _window_starts(hashes, w),
            lambda i: least(*(get(hashes, i + offset) for offset in range(w))),
        )

    kgram_hashes = transform(_window_starts(words, k), hash_kgram)
    return let(kgram_hashes, sliding_min) if w > 1 else kgram_hashes


def _window_starts(array: Column, width: int) -> Column:
    last_start = F.size(array) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _unpack_fingerprint(packed: Column) -> dict[str, Column]:
    return {
        "fingerprint": shiftrightunsigned(packed, _PLACE_BITS),
        "place": pmod(packed, 2**_PLACE_BITS).cast("int"),
    }


def _build_anchor_index(
    windows: DataFrame, thresholds: list[int], gram_words: int
) -> DataFrame:
    """Return ``fingerprint, extents``: the fingerprint's offset in each of its windows, and that window's length."""
    # A window has no fingerprint for thresholds above its size, so use the largest threshold that fits.
    fingerprints = (
        get(_winnow(col("words"), threshold, gram_words), 0)
        for threshold in reversed(thresholds)
    )
    extent = struct(col("place").alias("before"), F.size("words").alias("length"))
    anchors = windows.withColumns(_unpack_fingerprint(coalesce(*fingerprints)))
    return anchors.groupBy("fingerprint").agg(collect_set(extent).alias("extents"))


def _find_candidate_spans(
    docs: DataFrame,
    anchors: Measured,
    thresholds: list[int],
    gram_words: int,
    window_words: int,
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS, start, end, window`` for spans that share a fingerprint with a benchmark window."""
    packed_fingerprints = concat(
        *(_winnow(col("words"), threshold, gram_words) for threshold in thresholds)
    )
    # An inner explode would make Spark compute the fingerprints two more times, to filter out empty arrays first.
    fingerprints = (
        docs.select(*document_key(), tokenize_words(col("text")).alias("words"))
        .withColumn("marks", array_distinct(packed_fingerprints))
        .withColumn("mark", explode_outer("marks"))
        .withColumns(_unpack_fingerprint(col("mark")))
    )
    context_start = greatest(col("place") - window_words + 1, lit(0))
    filtered_df = _prefilter_fingerprints(fingerprints, anchors.frame).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "place",
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("around"),
    )
    hits = lookup_join(filtered_df, anchors, "fingerprint", costly=True).select(
        "*", inline("extents")
    )
    start = col("place") - col("before")
    window = F.slice("around", start - context_start + 1, col("length"))
    return hits.where(start >= 0).select(
        *DOC_KEY_COLUMNS,
        start.alias("start"),
        (start + F.size(window)).alias("end"),
        array_join(window, " ").alias("window"),
    )


def _prefilter_fingerprints(fingerprints: DataFrame, anchors: DataFrame) -> DataFrame:
    """Drop most fingerprints absent from the benchmark via a broadcast bitmap, with no false negatives or shuffle."""
    bucket = shiftright(col("fingerprint") % SIEVE_BITS, 6).alias("cell")
    bit_mask = expr("shiftleft(1L, int(fingerprint % 64))")
    bitmap = broadcast(anchors.groupBy(bucket).agg(bit_or(bit_mask).alias("bits")))
    return (
        fingerprints.select("*", bucket)
        .join(bitmap, "cell")
        .where(col("bits").bitwiseAND(bit_mask) != 0)
    )


def _match_candidates_by_document(
    candidates: DataFrame, item_windows: Measured
) -> DataFrame:
    """Verify candidates. Each document's windows are deduplicated before the item join, as many items may share one."""
    matches = materialize(
        lookup_join(candidates, item_windows, "window", "left_semi", costly=True)
    )
    matched_items = lookup_join(
        matches.select(*DOC_KEY_COLUMNS, "window").distinct(), item_windows, "window"
    )
    item_ids = matched_items.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    window_spec = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.select(*DOC_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    doc_hits = spans.groupBy(DOC_KEY_COLUMNS).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )
    return doc_hits.join(item_ids, DOC_KEY_COLUMNS)

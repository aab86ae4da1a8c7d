"""Per-text statistics, computed for a whole batch at once. Words are split on ASCII whitespace.

* ``n_words`` and ``word_chars``: the number of words and their total length in code points;
* ``n_symbols``: the number of characters that are in ``SYMBOLS``;
* ``n_dup_lines``: the number of non-blank lines, split on LF, that duplicate an earlier line;
* ``n_repeat_words``: the number of words covered by an n-gram (n = ``PHRASE_WORDS``) that repeats within the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tomekin.llm import arrays
from tomekin.llm.words import LINES, TermFrequencies, Words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5
PHRASES_AT_A_TIME = 2**18


def compute_statistics(
    texts: pa.Array, words: Words, term_freqs: TermFrequencies
) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text, using the precomputed ``words`` and ``term_freqs``."""

    def sum_by_text(text_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    n_dup_lines = sum_by_text(*_count_duplicate_lines(texts))
    n_symbols = [
        len(text) - len(text.translate(None, SYMBOLS))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_by_text(
            term_freqs.text,
            pc.utf8_length(words.distinct).to_numpy()[term_freqs.ids]
            * term_freqs.counts,
        ),
        "n_symbols": np.array(n_symbols, np.int64),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and duplicate count of each distinct (text, line) pair. Blank lines count as zero."""
    lines = Words.of(texts, LINES)
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)
    text_indices, line_ids, counts = lines.tally()
    return text_indices, (counts - 1) * has_word[line_ids]


def _count_words_in_repeated_ngrams(words: Words) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text.

    N-grams are deduplicated within each chunk, then the representatives are compared to find repeats across chunks.
    """
    text_indices = words.owners()
    is_covered = np.zeros(len(words.ids) + 1, bool)
    n_ngrams = len(words.ids) - PHRASE_WORDS + 1

    def mark_and_deduplicate(starts: np.ndarray) -> np.ndarray:
        ngrams = np.column_stack(
            [text_indices[starts], sliding_window_view(words.ids, PHRASE_WORDS)[starts]]
        )
        ngram_ids = arrays.factorize_rows(ngrams)
        counts = np.bincount(ngram_ids)
        repeated_starts = starts[counts[ngram_ids] > 1]
        distinct_starts = np.empty(len(counts), np.int32)
        for offset in range(1, PHRASE_WORDS + 1):
            is_covered[repeated_starts + offset] = True
        distinct_starts[ngram_ids] = starts
        return distinct_starts

    chunk_starts = range(0, n_ngrams, PHRASES_AT_A_TIME)
    chunks = (
        np.arange(start, min(start + PHRASES_AT_A_TIME, n_ngrams))
        for start in chunk_starts
    )
    deduped_chunks = [
        mark_and_deduplicate(
            starts[text_indices[starts] == text_indices[starts + PHRASE_WORDS - 1]]
        )
        for starts in chunks
    ]
    if len(deduped_chunks) > 1:
        starts = np.concatenate(deduped_chunks)
        bucket_ids = sum(
            words.ids[offset:][starts] for offset in range(PHRASE_WORDS)
        ) % len(deduped_chunks)
        for bucket_id in range(len(deduped_chunks)):
            mark_and_deduplicate(starts[bucket_ids == bucket_id])
    return np.diff(np.cumsum(is_covered, dtype=np.int32)[words.offsets]).astype(
        np.int64
    )

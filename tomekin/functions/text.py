"""Tokenizers and other column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    sequence,
    sort_array,
    struct,
    transform,
)

from tomekin.functions.building import let

WHITESPACE = " \t\n\v\f\r"
MIN_WORD_LENGTH = 3

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
# Consumes every run of word characters, but captures only runs made up entirely of a-z.
_PLAIN_WORD_OR_OTHER_RUN = (
    rf"([a-z]{{{MIN_WORD_LENGTH},}}+)(?!{_WORD_CHARACTER})|{_WORD_CHARACTER}+"
)
# The only letter whose lowercase form ends in a combining mark, which would split the word in two.
_DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    return btrim(text, lit(WHITESPACE))


def extract_word_runs(text: Column) -> Column:
    """Extract the runs of letters, digits and underscores in ``text``. Neither tokenizer uses context outside a run."""
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)


def boundary_words(text: Column) -> Column:
    """Tokenize ``text`` on word boundaries into lowercase words, in order. Null text yields an empty array.

    A maximal run of letters, digits and underscores is a word only if it consists of three or more letters a-z,
    so ``_italic_``, ``abc123`` and ``étude`` yield no tokens.
    """
    lowercased = lower(
        replace(coalesce(text, lit("")), lit(_DOTTED_CAPITAL_I), lit("_"))
    )
    return array_remove(
        regexp_extract_all(lowercased, lit(_PLAIN_WORD_OR_OTHER_RUN), 1), ""
    )


def ascii_tokens(text: Column, min_length: int = 1) -> Column:
    """Lowercase ``text`` and tokenize it into runs of a-z, in order. Null text yields an empty array.

    Any other character is a delimiter, so ``abc1def`` yields two tokens and ``étude`` yields ``tude``.
    """
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"[a-z]{{{min_length},}}"), 0
    )


def tally(words: Column) -> Column:
    """Count the occurrences of each distinct word in an array, returning ``array<struct<word, n>>`` sorted by word."""

    def run_length_encode(sorted_words: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~get(sorted_words, index).eqNullSafe(get(sorted_words, index - 1))

        def to_word_counts(offsets: Column) -> Column:
            return transform(
                F.slice(offsets, 2, array_size(offsets)),
                lambda end, i: struct(
                    sorted_words[end - 1].alias("word"),
                    (end - offsets[i]).cast("bigint").alias("n"),
                ),
            )

        return let(
            F.filter(sequence(lit(0), array_size(sorted_words)), is_run_boundary),
            to_word_counts,
        )

    return let(sort_array(words), run_length_encode)


def count_lines(text: Column) -> Column:
    """Count the lines terminated by CRLF, CR or LF, plus any unterminated last line."""
    is_unterminated = ~right(text, lit(1)).isin("", "\r", "\n")
    return (regexp_count(text, lit(r"\r\n|\r|\n")) + is_unterminated.cast("int")).cast(
        "bigint"
    )

"""Tests for the tokenizers, the stemmer and the id parsing expressions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tomekin.functions import ids, text


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each value in a list."""

    def evaluate(func, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return (
            df.select(func(col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return evaluate


def test_tokenizers_differ_on_punctuation_digits_and_accents(apply):
    line = "_italic_ don't étude, abc123 Naïve word—dash"
    assert apply(text.boundary_words, [line, None]) == [["don", "word", "dash"], []]
    assert apply(text.ascii_tokens, [line, None]) == [
        "italic don t tude abc na ve word dash".split(),
        [],
    ]


def test_boundary_words_respects_unicode_word_boundaries(apply):
    rng = random.Random(0)
    special_chars = "_7é٣İ\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}\N{MATHEMATICAL FRAKTUR CAPITAL A}\N{GRINNING FACE}"
    lines = [
        "".join(rng.choices("abcXYZ" * 4 + "    \n-" + special_chars, k=60))
        for _ in range(300)
    ]
    token_lists = [
        [token.lower() for token in re.findall(r"\w+", line)] for line in lines
    ]
    assert apply(text.boundary_words, lines) == [
        [token for token in tokens if re.fullmatch("[a-z]{3,}", token)]
        for tokens in token_lists
    ]


def test_tally_counts_each_distinct_word(apply):
    word_lists = [[], ["a"], ["b", "a", "b"], ["c"] * 5, list("mississippi")]
    expected = [
        [{"word": word, "n": n} for word, n in sorted(Counter(words).items())]
        for words in word_lists
    ]
    assert apply(text.tally, word_lists, "array<string>") == expected


def test_count_lines_includes_unterminated_last_line(apply):
    assert apply(text.count_lines, ["", "a", "a\n", "\r\n\r\n", "a\rb\nc", "a\fb"]) == [
        0,
        1,
        1,
        2,
        3,
        1,
    ]


def test_mirror_directories(apply):
    assert apply(ids.mirror_directory, [1, 10, 19, 15453], "bigint") == [
        "0/1",
        "1/10",
        "1/19",
        "1/5/4/5/15453",
    ]


def test_ids_from_file_names(apply):
    names = [
        "12.txt",
        "-3.json",
        "007.txt",
        "1.2.txt",
        "notes.txt",
        "12",
        f"{2**63}.txt",
        "12 .txt",
    ]
    assert apply(ids.id_from_file_name, names) == [
        12,
        -3,
        7,
        None,
        None,
        None,
        None,
        None,
    ]

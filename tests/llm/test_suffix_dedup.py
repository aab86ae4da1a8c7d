"""Tests for repeated substring removal against a brute-force count of every sliding window."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCS, collect, frame, prose
from tests.support.compare import assert_rows
from tomekin.llm import arrays, minimizers, prefix_doubling
from tomekin.llm.suffix_dedup import remove_repeated_substrings


def assert_matches_brute_force(spark, docs, length):
    result_df = remove_repeated_substrings(
        frame(spark, docs).withColumn("N_REMOVED", lit("old")), length
    )
    result_df = result_df.withColumn("n_spans", F.size("removed_spans"))
    actual = collect(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    )
    assert_rows(actual, plain.remove_repeated_spans(docs, length))


def test_threshold_length_repeats_and_edge_case_rows(spark):
    passage = prose(1, 200)
    long_text = prose(2, 25_000)
    docs = [
        (100, f"<{passage[:400]}> a <{passage[500:899]}>"),
        (101, f"[{passage[:400]}] b [{passage[500:899]}]"),
        (102, "x" * 400),
        (103, "y" * 401),
        (104, prose(3, 80) + "|" + prose(4, 20) + "|" + prose(3, 80)),
        (105, prose(5, 200)[:300]),
        (106, prose(5, 200)[300:600]),
        (107, prose(5, 200)[:600]),
        (108, long_text),
        (
            109,
            long_text[:70_000]
            + "#"
            + long_text[70_000:70_399]
            + "#"
            + long_text[70_399:],
        ),
    ]
    assert_matches_brute_force(spark, docs + EDGE_CASE_DOCS, 400)


@pytest.mark.parametrize("length, crowded_bucket", [(7, 10_000), (130, 4)])
def test_periodic_and_overlapping_repeats(spark, monkeypatch, length, crowded_bucket):
    monkeypatch.setattr(prefix_doubling, "CROWDED_BUCKET", crowded_bucket)
    rng = random.Random(length)
    source = "".join(rng.choices("abcdefgh", k=6 * length))

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        size = rng.randint(1, 2 * length)
        period = "".join(rng.choices("ab", k=rng.randint(1, 4)))
        return rng.choice(
            [
                source[start : start + size],
                (period * size)[:size],
                rng.randbytes(size).hex()[:size],
            ]
        )

    assert_matches_brute_force(
        spark,
        [(n, "".join(make_fragment() for _ in range(n % 7))) for n in range(80)],
        length,
    )


def test_repeats_below_min_words_are_kept_unless_long(spark):
    four_words = "one two three four"
    five_words = "a b c d eeeeeeee"
    unspaced = "漢字かな交じり文は空白を使わない"
    docs = [
        (1, f"<{four_words}>1<{five_words}>"),
        (2, f"[{four_words}]2[{five_words}]3[{unspaced}]"),
        (3, f"({unspaced})"),
        (4, four_words),
    ]
    actual = collect(
        remove_repeated_substrings(frame(spark, docs), 12, min_words=5),
        "doc_id",
        "kept_text",
        "n_removed",
    )
    assert_rows(
        actual,
        [
            (1, f"<{four_words}>1<>", 16),
            (2, f"[{four_words}]2[]3[]", 64),
            (3, "()", 48),
            (4, four_words, 0),
        ],
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    docs = [(1, "1é-shared-é2"), (2, "3©-shared-è4"), (3, None), (4, "whole")]
    actual = collect(
        remove_repeated_substrings(frame(spark, docs), 8),
        "doc_id",
        "kept_bytes",
        "kept_text",
        "removed_spans",
    )
    spans = [{"start": 2, "end": 12}]
    expected = [
        (1, b"1\xc3\xa92", "12", spans),
        (2, b"3\xc2\xa84", "34", spans),
        (3, b"", None, []),
    ]
    assert sorted(actual) == [*expected, (4, b"whole", "whole", [])]


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 20),
    st.integers(1, 20),
)
def test_each_window_is_in_one_group_and_equal_windows_share_a_minimizer(
    texts, window, k
):
    groups = minimizers.group_windows(
        *arrays.flatten_bytes(pa.array(texts, pa.string())), window, min(k, window)
    )
    positions = [
        (row, pos, key)
        for row, start, n, key in zip(*groups)
        for pos in range(start, start + n)
    ]
    expected = [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    assert [position[:2] for position in positions] == expected
    window_keys = {(texts[row][pos : pos + window], key) for row, pos, key in positions}
    assert len(window_keys) == len(dict(window_keys))


def test_window_groups_are_independent_of_step_size(monkeypatch):
    texts = arrays.flatten_bytes(pa.array([prose(1, 500), "", prose(2, 300)]))
    expected = minimizers.group_windows(*texts, 60, 20)
    monkeypatch.setattr(minimizers, "STEP", 7)
    np.testing.assert_array_equal(minimizers.group_windows(*texts, 60, 20), expected)

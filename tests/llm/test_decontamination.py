"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import BENCHMARK_SCHEMA, EDGE_CASE_DOCS, collect, frame, prose
from tests.support.compare import assert_rows
from tomekin.llm import decontamination
from tomekin.llm.decontamination import find_contamination


def assert_matches_brute_force(spark, docs, benchmark_items, window=10, gram=5):
    docs_df = frame(spark, docs).withColumn("n_hit", lit("old"))
    result_df = find_contamination(
        docs_df, frame(spark, benchmark_items, BENCHMARK_SCHEMA), window, gram
    )
    actual_rows = []
    columns = "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    for doc_id, n_words, n_hit, spans, item_ids, contaminated in collect(
        result_df, *columns
    ):
        hit_positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert (n_hit, contaminated) == (len(hit_positions), bool(hit_positions))
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        actual_rows.append((doc_id, n_words, hit_positions, item_ids))
    assert_rows(actual_rows, plain.contamination(docs, benchmark_items, window))


def test_handles_passages_short_items_and_edge_cases(spark):
    words = prose(1, 40).split()
    benchmark_items = [
        (9, " ".join(words)),
        (10, " ".join(words[5:20])),
        (10, " ".join(words[5:20])),
        (11, "Two, WORDS!"),
        (12, "οδος"),
        (13, "ΟΔΟΣ straße"),
        (14, None),
        (15, "?!"),
        (None, "one"),
        (16, " ".join(prose(20, 30_000).split()[-2000:])),
        (17, " ".join(prose(21, 150).split()[:7])),
    ]
    docs = [
        (100, " ".join(words[:9])),
        (101, " ".join(words[:10]).upper()),
        (102, "-_-".join(words[8:19]) + " x " + " ".join(words[30:])),
        (103, " ".join(words[20:30] + words[:10])),
    ]
    assert_matches_brute_force(spark, docs + EDGE_CASE_DOCS, benchmark_items)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x100), 0x130, 0x2003, 0x212A, 0x1F600]
    assert_matches_brute_force(
        spark,
        [(code_point, f"Left{chr(code_point)}Right") for code_point in code_points],
        [(1, "left right")],
    )


@pytest.mark.parametrize(
    "sizes, winnowings", [([7, 8, 9, 10], [7]), ([1, 2, 3, 4, 5, 9, 10], [1, 2, 4, 5])]
)
def test_short_items_share_guarantee_thresholds_and_require_full_match(
    spark, sizes, winnowings
):
    assert decontamination.get_guarantee_thresholds(sizes, 5) == winnowings
    words_by_size = {size: [f"w{size}x{i}" for i in range(size)] for size in sizes}
    doc_words = [
        variant
        for item in words_by_size.values()
        for variant in (item, item[:-1], item[1:], ["a", *item, "z"])
    ]
    benchmark_items = [(size, " ".join(item)) for size, item in words_by_size.items()]
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, doc_words))), benchmark_items
    )


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 2)])
def test_handles_hash_ties_with_saturated_prefilter_and_no_broadcast(
    spark, monkeypatch, tiny_broadcasts, window, gram
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", 64)
    rng = random.Random(window)
    docs = [(doc_id, " ".join(rng.choices("ab", k=doc_id))) for doc_id in range(80)]
    benchmark_items = [
        (item_id, " ".join(rng.choices("ab", k=window - 3 + item_id)))
        for item_id in range(2, 12)
    ]
    assert_matches_brute_force(
        spark,
        [*docs, (80, "a " * 50)],
        [*benchmark_items, (0, "a " * 12)],
        window,
        gram,
    )

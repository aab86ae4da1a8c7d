"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_DOCS, collect, frame, prose
from tests.support.compare import assert_rows, collect_sorted_rows
from tomekin.llm import simhash
from tomekin.llm.components import find_component_roots

# Each document is one word longer than the previous one, so near-duplicates form transitive chains.
NEAR_DUPLICATE_DOCS = [
    (500 - n_words, prose(1, n_words)) for n_words in range(200, 330)
]


def test_groups_match_brute_force(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *NEAR_DUPLICATE_DOCS,
        (30, "TWO\twords"),
        (31, "É b c"),
        (32, "é b c"),
    ]
    actual = collect_sorted_rows(simhash.find_near_duplicate_groups(frame(spark, docs)))
    assert_rows(
        [(doc_id, bits % 2**64, group) for doc_id, bits, group in actual],
        plain.near_duplicates(docs),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (None, "a b c"),
        (3, prose(1, 50)),
        (None, "x"),
        (None, "x"),
    ]
    actual = collect(
        simhash.drop_near_duplicates(frame(spark, [*docs, (8, None), (9, "")])),
        "doc_id",
        "text",
    )
    assert_rows(actual, [(3, "A B C"), (3, prose(1, 50)), (None, "x"), (8, None)])


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", 30)
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(300)
    }
    fingerprints = sorted(
        bits - 2**63
        for bits in neighbors
        | {rng.getrandbits(64) for _ in range(100)}
        | set(range(40))
    )
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance
    )
    assert_rows(
        pairs_df,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = {(node, node + 1) for node in range(60)} | {
        (node, 200) for node in range(100, 150)
    }
    edges |= {tuple(sorted(rng.sample(range(300, 400), 2))) for _ in range(60)}
    components = plain.find_connected_components(
        {node for edge in edges for node in edge},
        lambda *pair: tuple(sorted(pair)) in edges,
    )
    roots_df = find_component_roots(
        spark.createDataFrame(sorted(edges), "low long, high long")
    )
    assert_rows(
        roots_df,
        [
            (node, min(component))
            for component in components
            for node in component - {min(component)}
        ],
    )

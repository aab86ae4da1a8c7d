"""Test the perfect hash, and compare the source audit with its reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import DOCUMENTS_WITH_SOURCE_SCHEMA, EDGE_CASE_DOCS, frame, prose
from tests.support.compare import assert_rows
from tomekin.llm import divergence, perfect_hash, term_counts
from tomekin.llm.perfect_hash import PerfectHash, hash_strings

# Covers source skew, null and empty names, a language with an empty vocabulary, a source with no terms, and tied sources.
CORPUS = [
    *(
        (*doc, ("xx", None, "")[i % 3], ("a", None, "", "é")[i % 4])
        for i, doc in enumerate(EDGE_CASE_DOCS * 3)
    ),
    *(
        (doc_id, prose(doc_id, 60), "xx", "hot" if doc_id % 2 else f"s{doc_id % 10}")
        for doc_id in range(40)
    ),
    *((50, "Zebra Ähre zebra ähre, ZEBRA 7 éa ea", "tied", source) for source in "pqr"),
    (51, "one two", "rare", "a"),
    (52, "one two", "rare", "b"),
    (53, "12 34", "xx", "wordless"),
    (54, "alone", "single", "a"),
]


def lookup_slots(table: PerfectHash, strings: list[str]) -> list[int]:
    strings = pa.array(strings, pa.string())
    return table.slots(strings, perfect_hash.hash_strings(strings)).tolist()


@settings(deadline=None, max_examples=60, database=None)
@given(st.sets(st.text(max_size=5), max_size=200), st.sets(st.text(max_size=5)))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probe_keys):
    table = PerfectHash.build(pa.array(keys, pa.string()))
    table = PerfectHash.from_row(pa.table(table.as_columns()), 0)
    assert sorted(lookup_slots(table, list(keys))) == list(range(len(keys)))
    assert set(lookup_slots(table, list(probe_keys - keys))) <= {-1}


def test_perfect_hash_uses_under_four_bits_per_key():
    keys = pa.array(map(str, range(50_000)))
    table = PerfectHash.build(keys)
    assert 8 * table.bits.nbytes < 4 * len(keys)
    assert table.keys.take(table.slots(keys, hash_strings(keys))).equals(keys)


def test_colliding_keys_get_distinct_slots(monkeypatch):
    monkeypatch.setattr(
        perfect_hash, "hash_strings", lambda strings: hash_strings(strings) % 80
    )
    table = PerfectHash.build(pa.array(map(str, range(100))))
    assert sorted(lookup_slots(table, list(map(str, range(110))))) == [-1] * 10 + list(
        range(100)
    )


def test_smoothed_probabilities_are_exact_when_products_exceed_64_bits():
    counts = [0, 1, 10**13 - 2, 10**13 - 1, 2 * 10**13]
    total = 4 * 10**13
    assert divergence.compute_smoothed_probabilities(
        np.array(counts), total, 1
    ).tolist() == [1, 1, 250_000_000, 250_000_001, 500_000_001]


def test_audit_matches_reference(spark):
    assert_rows(
        divergence.audit_sources(frame(spark, CORPUS, DOCUMENTS_WITH_SOURCE_SCHEMA)),
        plain.source_audit(CORPUS),
    )


@pytest.mark.usefixtures("tiny_broadcasts")
def test_audit_matches_reference_with_many_shards_and_blocks_at_broadcast_limit(
    spark, monkeypatch
):
    for name, value in {
        "SHARD_BYTES": 5000,
        "MAX_BROADCAST_BYTES": 20_000,
        "TASKS_PER_SUM": 2,
    }.items():
        monkeypatch.setattr(term_counts, name, value)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    audit_df = divergence.audit_sources(
        frame(spark, CORPUS, DOCUMENTS_WITH_SOURCE_SCHEMA), min_docs=2, top_terms=5
    )
    assert_rows(audit_df, plain.source_audit(CORPUS, min_docs=2, top_terms=5))
    assert (
        0
        < sum(
            shard.keys.nbytes + shard.bits.nbytes
            for shards in broadcast_values[0].values()
            for shard in shards
        )
        < 20_000
    )


def test_disabling_pairs_preserves_terms_and_skips_cross_block_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    cross_block_counts = []
    original_tiles = divergence._tiles

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        cross_block_counts.append(tiles_df.where("low != high").count())
        return tiles_df

    monkeypatch.setattr(divergence, "_tiles", spy_on_tiles)
    audit_df = divergence.audit_sources(
        frame(spark, CORPUS, DOCUMENTS_WITH_SOURCE_SCHEMA), with_pairs=False
    )
    assert_rows(
        audit_df, [row for row in plain.source_audit(CORPUS) if row[2] == "term"]
    )
    assert cross_block_counts == [0]

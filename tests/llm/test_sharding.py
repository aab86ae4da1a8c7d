"""Tests for slot table balance and stability, and for assigning rows to shards."""

from collections import Counter
from itertools import islice

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_DOCS, collect, frame
from tests.support.compare import assert_rows
from tomekin.llm.sharding import build_slot_table, iter_slot_preferences, write_shards


def test_slots_are_assigned_round_robin_in_preference_order():
    preferences = {
        shard: list(islice(iter_slot_preferences(shard, 101), 101))
        for shard in (2, 5, 9)
    }
    assert all(sorted(order) == list(range(101)) for order in preferences.values())
    shard_by_slot = {}
    for i in range(101):
        shard = (2, 5, 9)[i % 3]
        shard_by_slot[
            [slot for slot in preferences[shard] if slot not in shard_by_slot][0]
        ] = shard
    assert build_slot_table([9, 2, 5], 101) == [
        shard_by_slot[slot] for slot in range(101)
    ]


def test_slot_table_is_balanced_and_stable_under_shard_removal():
    before = build_slot_table(range(64))
    after = build_slot_table([shard for shard in range(64) if shard != 17])
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, n_slots", [([], 7), ([1, 1], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, n_slots)


def test_rows_are_written_to_their_assigned_shard(spark, output):
    slot_table = build_slot_table(range(5), 503)
    slots = [
        42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        for doc_id, _ in EDGE_CASE_DOCS
    ]
    slots = [((key_hash + 2**63) % 2**64 - 2**63) % 503 for key_hash in slots]
    sharded_df = write_shards(
        frame(spark, EDGE_CASE_DOCS).withColumn("Shard", lit("old")),
        output,
        range(5),
        n_slots=503,
    )
    expected = [
        (*doc, slot, slot_table[slot]) for doc, slot in zip(EDGE_CASE_DOCS, slots)
    ]
    assert_rows(collect(sharded_df, "doc_id", "text", "slot", "shard"), expected)

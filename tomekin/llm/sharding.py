"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. The table is filled round-robin,
with each shard taking its most preferred free slot. Slot counts therefore differ by at most one, and adding or
removing a shard reassigns few other slots. A row's key is hashed to a slot, which determines its shard.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, posexplode, struct, xxhash64

from tomekin.functions.building import array_literal
from tomekin.llm.frames import columns_except

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table, which is independent of the data volume.
MAX_SLOTS = 2_000_003


def build_slot_table(shards: Sequence[int], n_slots: int = DEFAULT_SLOTS) -> list[int]:
    """Map each slot to a shard. Keep ``n_slots`` fixed when resharding, and allow at least 100 slots per shard."""
    if not 0 < len(shards) == len(set(shards)) <= n_slots:
        raise ValueError(
            "Give at least one shard, none twice, and no more than there are slots."
        )
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_SLOTS}, not {n_slots}."
        )
    table = [None] * n_slots
    round_robin = cycle(
        [(shard, iter_slot_preferences(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def iter_slot_preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. ``n_slots`` is prime, so any stride visits every slot."""
    offset, stride = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), 2**128
    )
    return (
        slot % n_slots for slot in count(offset % n_slots, stride % (n_slots - 1) + 1)
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Both depend only on the key cast to a string, so equal keys and duplicate rows share a shard, as do all null keys.
    Other columns pass through, regardless of nulls or size. Empty input produces empty output.
    """
    slot_mapping = posexplode(
        array_literal(build_slot_table(shards, n_slots), "array<int>")
    ).alias("slot", "shard")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(slot_mapping)
    slot = pmod(xxhash64(col(key).cast("string")), n_slots).cast("int")
    keyed_df = df.select(
        struct(*columns_except(df, lookup_df.columns)).alias("row"), slot.alias("slot")
    )
    return keyed_df.join(broadcast(lookup_df), "slot").select(
        "row.*", *lookup_df.columns
    )


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Sequence[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` to a new ``folder`` as Parquet partitioned by ``shard``, and read it back.

    The rebalance shuffle splits large shards across tasks and files, and coalesces small shards into one task.
    """
    sharded_df = assign_shards(df, shards, key, n_slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)

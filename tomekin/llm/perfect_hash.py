"""A minimal perfect hash that maps ``n`` strings to slots 0 to ``n - 1`` using under four bits per string.

Keys are hashed into a bit array (a level) twice as long as the number of keys. A key with no collision sets its bit,
and colliding keys are retried at the next, smaller level (Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable
minimal perfect hashing for massive key sets", 2017). A key's slot is its rank: the number of set bits before its own.
Other strings can produce false positives, so the keys are stored in slot order and every hit is verified.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tomekin.llm import arrays

SCHEMA = "keys array<string>, bits binary, row_starts array<long>"
# Maximum number of levels, as equal hashes always collide. Remaining keys take the last slots and are found by search.
MAX_ROWS = 32

_SPARK_SEED = 42
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash strings as Spark's ``xxhash64`` does, so that Python tasks and query plans agree on a string's shard."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)), np.uint64
    ).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The ``keys`` in slot order, the concatenated ``bits`` of all levels, and their bit offsets in ``row_starts``."""

    keys: pa.StringArray
    bits: np.ndarray
    row_starts: np.ndarray

    @classmethod
    def build(cls, keys: pa.StringArray) -> "PerfectHash":
        """Build a perfect hash over ``keys``, which must be distinct."""
        hashes = hash_strings(keys)
        pending = np.arange(len(keys))
        assigned, levels = [], []
        while len(pending) and len(levels) < MAX_ROWS:
            size = 64 * (len(pending) // 32 + 1)
            positions = _hash_to_positions(hashes[pending], len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_unique = levels[-1][positions]
            assigned.append(pending[is_unique][np.argsort(positions[is_unique])])
            pending = pending[~is_unique]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        level_offsets = arrays.lengths_to_offsets(
            np.array([len(level) for level in levels])
        )
        return cls(keys.take(np.concatenate([*assigned, pending])), bits, level_offsets)

    @classmethod
    def from_row(cls, table: pa.Table, row: int) -> "PerfectHash":
        """Deserialize a table row produced by ``as_columns``."""
        keys, level_offsets = (
            pa.concat_arrays([table[name][row].values])
            for name in ("keys", "row_starts")
        )
        return cls(
            keys,
            np.frombuffer(table["bits"][row].as_py(), "<u8"),
            level_offsets.to_numpy(),
        )

    def as_columns(self) -> dict[str, pa.Array]:
        """Serialize to a single row matching ``SCHEMA``."""
        bits = pa.array([self.bits.tobytes()])
        return {
            "keys": arrays.singleton_list_array(self.keys),
            "bits": bits,
            "row_starts": arrays.singleton_list_array(self.row_starts),
        }

    def slots(self, strings: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Look up each string's slot, or -1 if it is not a key. ``hashes`` must come from ``hash_strings``."""
        slots = np.full(len(strings), -1)
        pending = np.arange(len(strings))
        for level, (start, end) in enumerate(pairwise(self.row_starts.tolist())):
            positions = start + _hash_to_positions(hashes[pending], level, end - start)
            prefix_bits = self.bits[positions >> 6] << (~positions & 63).view(np.uint64)
            is_hit = prefix_bits.view(np.int64) < 0
            slots[pending[is_hit]] = (
                self._set_before[positions[is_hit] >> 6]
                + np.bitwise_count(prefix_bits[is_hit])
                - 1
            )
            pending = pending[~is_hit]
        if (n_assigned := int(self._set_before[-1])) < len(self.keys):
            slots[pending] = pc.add(
                pc.index_in(strings.take(pending), self.keys[n_assigned:]), n_assigned
            ).fill_null(-1)
        hits = np.flatnonzero(slots >= 0)
        is_false_positive = pc.not_equal(
            self.keys.take(slots[hits]), strings.take(hits)
        )
        slots[hits[is_false_positive.to_numpy(zero_copy_only=False)]] = -1
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return arrays.lengths_to_offsets(np.bitwise_count(self.bits))


def _hash_to_positions(hashes: np.ndarray, row: int, size: int) -> np.ndarray:
    mixed = (hashes + row).view(np.uint64) * _MULTIPLIER
    mixed = (mixed ^ mixed >> 32) * _MULTIPLIER
    return ((mixed >> 32) * size >> 32).view(np.int64)

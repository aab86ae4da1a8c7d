"""Detect near-duplicates with SimHash, using pigeonhole blocking to generate candidate pairs.

The 64 bits are split into blocks, so fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks.
Each combination of ``d`` excluded blocks defines a table keyed by the remaining bits. Fingerprints are self-joined on
these keys, and the candidate pairs are verified by Hamming distance.

Fingerprints are deduplicated first. Oversized buckets skip the join, and their members are re-bucketed with smaller
blocks, which give longer keys. No pair is lost, because both fingerprints of a pair in such a bucket are re-bucketed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    posexplode,
    struct,
    xxhash64,
)

from tomekin.functions.building import long_array
from tomekin.llm import arrays, tasks
from tomekin.llm.components import find_component_roots
from tomekin.llm.frames import (
    DOC_KEY_COLUMNS,
    document_key,
    pack_with_key,
    text_bytes,
    with_struct_fields,
)
from tomekin.llm.skew import SaltedGroups
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import first_per_group
from tomekin.sources.scratch import materialize, measure

BITS = 64
SEED = 42
# Maximum number of fingerprints in a bucket that is self-joined.
CROWDED_BUCKET = 256
# Number of blocks per join key in the first pass. At distance 2, this gives ten tables with 38-bit keys.
KEY_BLOCKS = 3


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the strict bitwise majority of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace and joined with spaces. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words forms one shingle. Null texts and texts without words
    get fingerprint 0. Very long texts are hashed in chunks, without truncation.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    def hash_batch(batch: pa.RecordBatch) -> dict:
        return {
            "fingerprint": np.array(
                [
                    _fingerprint(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ]
            )
        }

    return with_struct_fields(
        docs,
        tasks.map_texts(
            docs.sparkSession, hash_batch, "fingerprint long", text_bytes()
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row, including duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Sharing an id does not connect
    two rows. See ``with_fingerprints`` for the handling of null, empty and very long texts. Empty input produces empty
    output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties are broken by the text hash, then by a hash of the whole row. Only tied rows are sorted, and no other text is
    shuffled as long as the dropped keys are few enough to broadcast.
    """
    components = materialize(
        _assign_components(docs, shingle_words, max_distance).select(
            *DOC_KEY_COLUMNS, "doc_id", "root", "component_id"
        )
    )
    candidates = (
        components.where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", *DOC_KEY_COLUMNS)
        .count()
    )
    canonical_keys = materialize(
        candidates.groupBy("root")
        .agg(F.min(struct(*DOC_KEY_COLUMNS, "count")).alias("row"))
        .select("row.*")
    )
    excluded_keys = (
        components.select(DOC_KEY_COLUMNS)
        .distinct()
        .join(canonical_keys.where("count = 1"), DOC_KEY_COLUMNS, "left_anti")
    )
    deduped_df = lookup_join(
        pack_with_key(docs), excluded_keys, DOC_KEY_COLUMNS, "left_anti"
    )
    if (
        tied_keys := measure(canonical_keys.where("count > 1").select(DOC_KEY_COLUMNS))
    ).rows:
        tiebreaker = xxhash64(col("document").cast("string"))
        deduped_df = deduped_df.union(
            first_per_group(
                lookup_join(
                    pack_with_key(docs), tied_keys, DOC_KEY_COLUMNS, "left_semi"
                ),
                DOC_KEY_COLUMNS,
                [tiebreaker],
            )
        )
    return deduped_df.select("document.*")


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``low < high`` of the distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= 8:
        raise ValueError(f"max_distance must be from 0 to 8, not {max_distance}.")
    pair_dfs, blocks = [], max_distance + KEY_BLOCKS
    while True:
        key_masks, *diff_masks = _build_table_masks(blocks, max_distance)
        entries = fingerprints.select(
            "fingerprint", posexplode(key_masks).alias("table", "mask")
        ).select(
            "fingerprint",
            "table",
            col("fingerprint").bitwiseAND(col("mask")).alias("key"),
        )
        is_oversized = col("count") > max(CROWDED_BUCKET, 2**max_distance)
        buckets = measure(
            entries.groupBy("table", "key").count().where("count > 1"),
            crowded=count_if(is_oversized),
        )
        members = materialize(entries.join(buckets.frame, ["table", "key"]))
        pair_dfs.append(
            _find_verified_pairs(members.where(~is_oversized), diff_masks, max_distance)
        )
        if not buckets.figures["crowded"]:
            return reduce(DataFrame.union, pair_dfs).distinct()
        fingerprints = materialize(
            members.where(is_oversized).select("fingerprint").distinct()
        )
        blocks = min(2 * blocks, BITS)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, the columns of ``find_near_duplicate_groups``, and ``root``.

    ``root`` is the smallest fingerprint in the row's connected component.
    """
    fingerprints = with_fingerprints(
        docs.select(*document_key(), "doc_id", "text"), shingle_words
    ).drop("text")
    fingerprint_groups = SaltedGroups(
        materialize(fingerprints), ["fingerprint"], DOC_KEY_COLUMNS
    )
    distinct_fingerprints = materialize(
        fingerprint_groups.agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        materialize(find_near_duplicate_pairs(distinct_fingerprints, max_distance))
    )
    nodes = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("root", coalesce("root", "fingerprint")).withColumnRenamed(
        "salts", "row_salts"
    )
    components = SaltedGroups(nodes, ["root"], ["fingerprint"]).with_totals(
        F.min("first_id").alias("component_id")
    )
    return fingerprint_groups.join(components.withColumnRenamed("row_salts", "salts"))


def _find_verified_pairs(
    members: DataFrame, diff_masks: list[Column], max_distance: int
) -> DataFrame:
    low_df, high_df = (
        members.select("table", "key", col("fingerprint").alias(side))
        for side in ("low", "high")
    )
    diff_bits = col("low").bitwiseXOR(col("high"))
    is_match = (col("low") < col("high")) & (bit_count(diff_bits) <= max_distance)
    for masks in diff_masks:
        is_match &= diff_bits.bitwiseAND(masks[col("table")]) != 0
    return low_df.join(high_df, ["table", "key"]).where(is_match).select("low", "high")


def _build_table_masks(blocks: int, n_excluded: int) -> list[Column]:
    """Build per-table mask arrays: one for the key bits, then one per excluded block for where a pair must differ.

    A pair that differs in fewer than ``n_excluded`` blocks matches in several tables. Only the table whose extra
    excluded blocks are the lowest emits it, so an excluded block must differ unless all lower blocks are excluded too.
    """
    full_mask = 2**BITS - 1
    bounds = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    tables = [
        [full_mask - sum(block_masks[block] for block in excluded)]
        + [
            full_mask if block == index else block_masks[block]
            for index, block in enumerate(excluded)
        ]
        for excluded in combinations(range(blocks), n_excluded)
    ]
    return [
        long_array(masks)
        for masks in np.array(tables, np.uint64).view(np.int64).T.tolist()
    ]


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    bit_counts = n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(bit_counts > n_shingles // 2).view("<i8")[0]


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield the shingles of each chunk of a text, carrying over the trailing words of the previous chunk."""
    words, n_words = [], 0
    for chunk_start, chunk_end in pairwise(arrays.find_chunk_boundaries(text, rb"\s")):
        chunk_words = text[chunk_start:chunk_end].lower().split()
        words, n_words = words[
            max(len(words) + 1 - shingle_words, 0) :
        ] + chunk_words, n_words + len(chunk_words)
        length = shingle_words if chunk_end < len(text) else min(shingle_words, n_words)
        yield zip(*(words[start:] for start in range(length)))

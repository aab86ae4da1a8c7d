"""Exact term counts by language and source, computed in two passes without shuffling document text.

The first pass finds the terms that meet a minimum document frequency in each language. They are hash-partitioned into
shards of bounded size, and a minimal perfect hash is built for each shard. The second pass looks up every term in the
broadcast shards and increments a dense array of counters, so only slots and counts are shuffled afterwards.

The broadcast size is capped. If the vocabulary exceeds the cap, only the *common* terms are broadcast: those with the
highest document frequency, which account for nearly all occurrences. The remaining *rare* terms are aggregated by term
and mapped to their slots with a join.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    floor,
    inline,
    log2,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tomekin.llm import arrays, perfect_hash, tasks
from tomekin.llm.perfect_hash import PerfectHash, hash_strings
from tomekin.llm.words import LETTER_RUNS, Words
from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import materialize

SHARD_BYTES = 2**20
MAX_BROADCAST_BYTES = 32 * 2**20
# Pre-aggregate counts in groups of this many tasks, so no single task receives all rows of a skewed source.
TASKS_PER_SUM = 512

# Perfect hash overhead in bytes: per term (excluding the term itself) and per shard (excluding its terms).
_TERM_BYTES, _SHARD_OVERHEAD = 5, 1024
_COUNTS = "slots array<int>, counts array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary sharded within each language.

    ``shards`` contains ``lang, shard, common_shards, n_terms`` and the perfect hash columns. The first
    ``common_shards`` shards of each language hold its common terms.
    """

    shards: DataFrame
    has_rare_terms: bool


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Compute ``lang, term, n_docs`` from non-null ``lang, text`` rows, tokenized with ``words.LETTER_RUNS``."""
    partial_counts = tasks.map_batches(
        texts.select("lang", "text"),
        _count_documents,
        "lang string, term string, n long",
    )
    return partial_counts.groupBy("lang", "term").agg(F.sum("n").alias("n_docs"))


def build_vocabulary(texts: DataFrame, min_docs: int) -> Vocabulary:
    """Build a vocabulary of the terms that occur in at least ``min_docs`` documents of the same ``lang``."""
    vocab_terms = document_frequencies(texts).where(col("n_docs") >= min_docs)
    vocab_terms = materialize(
        vocab_terms.select("lang", "term", floor(4 * log2("n_docs")).alias("level"))
    )
    size_bytes = (
        F.sum(octet_length("term") + _TERM_BYTES)
        + octet_length("lang")
        + _SHARD_OVERHEAD
    )
    sizes = materialize(
        vocab_terms.groupBy("lang", "level").agg(size_bytes.alias("size"))
    )
    max_rare_level = _max_rare_level(sizes)
    is_common = col("level") > max_rare_level

    def count_shards(terms: Column) -> Column:
        return ceil(F.sum(when(terms, col("size")).otherwise(0)) / SHARD_BYTES).cast(
            "int"
        )

    shard_counts = sizes.groupBy("lang").agg(
        count_shards(is_common).alias("common_shards"),
        count_shards(~is_common).alias("rare_shards"),
    )
    n_common_shards = col("common_shards")
    term_hash = xxhash64("term")
    shard_id = (
        when(is_common, pmod(term_hash, n_common_shards))
        .otherwise(n_common_shards + pmod(term_hash, "rare_shards"))
        .cast("int")
    )
    sharded_terms = lookup_join(vocab_terms, shard_counts, "lang").select(
        "lang", shard_id.alias("shard"), "common_shards", "term"
    )
    shards = tasks.map_groups(
        sharded_terms,
        ["lang", "shard", "common_shards"],
        _build_shard,
        f"n_terms long, {perfect_hash.SCHEMA}",
    )
    return Vocabulary(materialize(shards), max_rare_level >= 0)


def count_terms_by_slot(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the vocabulary terms in ``text`` by language and source.

    Returns ``lang, source, shard, total, slots, counts`` for each shard with at least one occurrence in the group.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _collect_common_shards(vocabulary)
    )
    partial_counts = tasks.map_batches(
        texts.select("lang", "source", "text").sortWithinPartitions("lang", "source"),
        partial(
            _count_slots, common=common_broadcast, with_rare=vocabulary.has_rare_terms
        ),
        f"lang string, source string, task long, shard int, {_COUNTS}, terms array<string>",
    )
    if vocabulary.has_rare_terms:
        partial_counts = materialize(partial_counts)
        rare_counts = _with_rare_slots(
            partial_counts.where("shard is null"), vocabulary
        )
        partial_counts = partial_counts.where("shard is not null").unionByName(
            rare_counts, allowMissingColumns=True
        )
    keys = ["lang", "source", "shard"]
    return sum_counts(
        sum_counts(
            partial_counts.withColumn("part", floor(col("task") / TASKS_PER_SUM)),
            [*keys, "part"],
        ),
        keys,
    )


def sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to ``total, slots, counts`` by ``keys``. A group must not span multiple shards."""
    return tasks.map_groups(
        counts.select(*keys, "slots", "counts"), keys, _add, f"total long, {_COUNTS}"
    )


class _TermCounters:
    """Dense counters for the common terms of one language, reused across consecutive sources."""

    def __init__(self, lang: str, shards: list[PerfectHash]):
        self._lang, self._shards = lang, shards
        self._shard_starts = arrays.lengths_to_offsets(
            np.array([len(shard.keys) for shard in shards])
        )
        self._counts = np.zeros(self._shard_starts[-1], np.int64)
        self._source, self._touched = None, []

    def slots(self, terms: pa.StringArray) -> np.ndarray:
        """Return the counter index of each term, or -1 if the term is not found."""
        slots = np.full(len(terms), -1)
        hashes = hash_strings(terms)
        shard_ids = hashes % max(len(self._shards), 1)
        for shard_id, shard in enumerate(self._shards):
            term_indices = np.flatnonzero(shard_ids == shard_id)
            local_slots = shard.slots(terms.take(term_indices), hashes[term_indices])
            slots[term_indices] = np.where(
                local_slots < 0, -1, local_slots + self._shard_starts[shard_id]
            )
        return slots

    def add(self, source: str, slots: np.ndarray) -> tasks.Batches:
        """Count occurrences for ``source``, first flushing the previous counts if the source has changed."""
        if source != self._source:
            yield from self.drain()
            self._source = source
        self._touched.append(slots[self._counts[slots] == 0])
        np.add.at(self._counts, slots, 1)

    def drain(self) -> tasks.Batches:
        """Yield the accumulated counts, one row per shard, and reset the counters."""
        if self._touched:
            touched_slots, self._touched = np.sort(np.concatenate(self._touched)), []
            slots = touched_slots[arrays.find_run_boundaries(touched_slots)[:-1]]
            shard_ids = (
                np.searchsorted(self._shard_starts, slots, "right").astype(np.int32) - 1
            )
            boundaries = arrays.find_run_boundaries(shard_ids)
            local_slots = arrays.list_array(
                (slots - self._shard_starts[shard_ids]).astype(np.int32), boundaries
            )
            counts, self._counts[slots] = (
                arrays.list_array(self._counts[slots], boundaries),
                0,
            )
            yield _make_counts_batch(
                self._lang,
                self._source,
                counts,
                shard=shard_ids[boundaries[:-1]],
                slots=local_slots,
            )


def _count_documents(batches: tasks.Batches) -> tasks.Batches:
    for batch in _split_by_language(batches):
        words = Words.of(batch["text"], LETTER_RUNS)
        lang = pa.repeat(batch["lang"][0], len(words.distinct))
        yield pa.record_batch(
            {"lang": lang, "term": words.distinct, "n": np.bincount(words.tally().ids)}
        )


def _count_slots(
    batches: tasks.Batches, common: Broadcast, with_rare: bool
) -> tasks.Batches:
    for lang, lang_batches in groupby(
        _split_by_language(batches), lambda batch: batch["lang"][0].as_py()
    ):
        counters = _TermCounters(lang, common.value.get(lang, []))
        for batch in lang_batches:
            words = Words.of(batch["text"], LETTER_RUNS)
            slot_by_term_id = counters.slots(words.distinct)
            for start, end in pairwise(
                arrays.find_run_boundaries(
                    batch["source"].to_numpy(zero_copy_only=False)
                )
            ):
                source = batch["source"][start].as_py()
                term_ids = words.ids[words.offsets[start] : words.offsets[end]]
                slots = slot_by_term_id[term_ids]
                yield from counters.add(source, slots[slots >= 0])
                if with_rare:
                    rare_ids, counts = np.unique(
                        term_ids[slots < 0], return_counts=True
                    )
                    terms = arrays.singleton_list_array(words.distinct.take(rare_ids))
                    yield _make_counts_batch(
                        lang, source, arrays.singleton_list_array(counts), terms=terms
                    )
        yield from counters.drain()


def _split_by_language(batches: tasks.Batches) -> tasks.Batches:
    """Split batches into single-language slices, preserving row order if the input is sorted by language."""
    for batch in tasks.slice_by_bytes(batches):
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(lang_ids, kind="stable")
        yield from (
            batch.take(order[start:end])
            for start, end in pairwise(arrays.find_run_boundaries(lang_ids[order]))
        )


def _make_counts_batch(
    lang: str, source: str, counts: pa.ListArray, **overrides: pa.Array | np.ndarray
) -> pa.RecordBatch:
    group_values = {
        "lang": lang,
        "source": source,
        "task": TaskContext.get().partitionId(),
    }
    column_types = {
        "shard": pa.int32(),
        "slots": pa.list_(pa.int32()),
        "counts": counts.type,
        "terms": pa.list_(pa.string()),
    }
    columns = {
        name: pa.repeat(value, len(counts)) for name, value in group_values.items()
    }
    columns |= {
        name: pa.nulls(len(counts), dtype) for name, dtype in column_types.items()
    }
    return pa.record_batch(columns | overrides | {"counts": counts})


def _max_rare_level(sizes: DataFrame) -> int:
    """Return the highest frequency level that does not fit in the broadcast, or -1 if all terms fit.

    Collecting to the driver is safe because there are at most 252 levels.
    """
    remaining_bytes = MAX_BROADCAST_BYTES
    for level, size_bytes in sorted(
        sizes.groupBy("level").sum("size").collect(), reverse=True
    ):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return level
    return -1


def _collect_common_shards(vocabulary: Vocabulary) -> dict[str, list[PerfectHash]]:
    shard_table = vocabulary.shards.where("shard < common_shards").toArrow()
    shards_by_lang = defaultdict(list)
    empty_shard = PerfectHash.build(pa.array([], pa.string()))
    for row_index, row in enumerate(
        shard_table.select(["lang", "shard", "common_shards"]).to_pylist()
    ):
        shards_by_lang[row["lang"]] = (
            shards_by_lang[row["lang"]] or [empty_shard] * row["common_shards"]
        )
        shards_by_lang[row["lang"]][row["shard"]] = PerfectHash.from_row(
            shard_table, row_index
        )
    return dict(shards_by_lang)


def _with_rare_slots(rare_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    exploded = rare_counts.select(
        "lang", "source", inline(arrays_zip(col("terms").alias("term"), "counts"))
    )
    term_totals = exploded.groupBy("lang", "source", "term").agg(
        F.sum("counts").alias("n")
    )
    rare_shards = vocabulary.shards.where("shard >= common_shards")
    slot_lookup = rare_shards.select(
        "lang", "shard", posexplode("keys").alias("slot", "term")
    )
    counts_by_shard = (
        term_totals.join(slot_lookup, ["lang", "term"])
        .groupBy("lang", "source", "shard")
        .agg(collect_list(struct("slot", "n")).alias("entries"))
    )
    return counts_by_shard.selectExpr(
        "lang", "source", "shard", "entries.slot as slots", "entries.n as counts"
    )


def _build_shard(batches: tasks.Batches) -> Iterator[dict]:
    hash_table = PerfectHash.build(
        pa.concat_arrays([batch["term"] for batch in batches])
    )
    yield {"n_terms": [len(hash_table.keys)], **hash_table.as_columns()}


def _add(batches: tasks.Batches) -> Iterator[dict]:
    sums = np.zeros(0, np.int64)
    for batch in batches:
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        sums = np.pad(sums, (0, max(slots.max(initial=-1) + 1 - len(sums), 0)))
        np.add.at(sums, slots, counts)
    slots = np.flatnonzero(sums)
    yield {
        "total": [sums.sum()],
        "slots": arrays.singleton_list_array(slots.astype("i4")),
        "counts": arrays.singleton_list_array(sums[slots]),
    }

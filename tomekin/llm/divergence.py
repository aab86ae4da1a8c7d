"""Term distribution divergence between the sources of a corpus, and between each source and its language overall.

A *group* is the documents of one language and source. From the counts in ``term_counts``, a group or language assigns
each of the language's ``V`` terms the probability ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))`` in
fixed point, where ``N`` is its total count. A term with probabilities ``p`` and ``q`` adds ``floor((p - q)**2 / q)`` to
the chi-square divergence. All arithmetic is on integers, so the result does not depend on partitioning.

The divergence is a sum over terms, so each task processes a *tile*: one term shard for two bounded blocks of sources.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tomekin.llm import tasks, term_counts
from tomekin.llm.frames import sanitize_utf8
from tomekin.operators.joins import lookup_join
from tomekin.operators.ranking import ranked, top_k
from tomekin.sources import scratch
from tomekin.sources.scratch import materialize

SCALE = 10**9
BLOCK_SOURCES = 32

_TILE = ["lang", "shard", "low", "high"]


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    smoothing: int = 1,
    with_pairs: bool = True,
) -> DataFrame:
    """Return source divergences as ``lang, source, part, item, value, rank``, given ``text, lang, source`` rows.

    Terms are runs of ASCII letters, which are lowercased, and non-ASCII characters. Each language's vocabulary is the
    terms in at least ``min_docs`` of its documents. A group has two parts, ranked from 1 by descending value, then item:

    * 'pair': the group's divergence from every other source in its language, or 0 if the vocabulary is empty;
    * 'term': the ``top_terms`` terms that occur in the group, are more probable there than in the language, and
      contribute most to its divergence from the language.

    The 'pair' part is quadratic in the number of sources per language. For high-cardinality sources, such as the hosts
    of a crawl, disable ``with_pairs``: the cost becomes linear and the 'term' part is unchanged.

    A null text, language or source is treated as empty, and a group with no terms still gets its pairs. Every row
    counts as a document, including duplicates; ids and other columns are not read. Text of any length is counted in
    full. Empty input returns an empty DataFrame.
    """
    if min(min_docs, top_terms, smoothing) < 1:
        raise ValueError("min_docs, top_terms and smoothing must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(
        *(sanitize_utf8(name).alias(name) for name in ("lang", "source", "text"))
    )
    location = scratch.new_scratch_folder(spark, "divergences")
    with scratch.discarded_afterwards(spark):
        vocabulary = term_counts.build_vocabulary(texts, min_docs)
        counts = materialize(term_counts.count_terms_by_slot(texts, vocabulary))
        tiles = _tiles(
            materialize(_build_source_groups(texts, counts, vocabulary.shards)),
            counts,
            vocabulary.shards,
            with_pairs,
        )
        compute_tile = partial(
            _compute_divergences,
            top_terms=top_terms,
            smoothing=smoothing,
            with_pairs=with_pairs,
        )
        partial_sums = tasks.map_groups(
            tiles,
            _TILE,
            compute_tile,
            "source string, part string, item string, value long",
        )
        sums = partial_sums.groupBy("lang", "source", "part", "item").agg(
            F.sum("value").alias("value")
        )
        divergences = scratch.write_measured(sums, location).frame
    group_keys = ["lang", "source"]
    order = [desc("value"), "item"]
    pairs = ranked(divergences.where("part = 'pair'"), group_keys, order)
    return pairs.union(
        top_k(divergences.where("part = 'term'"), group_keys, order, top_terms)
    )


def compute_smoothed_probabilities(
    counts: np.ndarray, denominator: int, smoothing: int
) -> np.ndarray:
    """Return each count's scaled probability. Products can overflow int64, so the few unique counts use Python ints."""
    unique, inverse = np.unique(counts, return_inverse=True)
    return np.array(
        [1 + SCALE * (count + smoothing) // denominator for count in unique.tolist()],
        np.int64,
    )[inverse]


def _build_source_groups(
    texts: DataFrame, counts: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return ``lang, source, total, block`` plus per-language ``lang_total, n_blocks, n_kept`` (vocabulary size)."""
    partial_totals = texts.select("lang", "source", lit(0).alias("total")).union(
        counts.select("lang", "source", "total")
    )
    totals = materialize(
        partial_totals.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    )
    vocab_sizes = shards.groupBy("lang").agg(F.sum("n_terms").alias("n_kept"))
    languages = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        ceil(F.count("*") / BLOCK_SOURCES).alias("n_blocks"),
    )
    groups = lookup_join(
        totals,
        languages.join(vocab_sizes, "lang", "left").fillna({"n_kept": 0}),
        "lang",
    )
    return groups.withColumn("block", pmod(xxhash64("source"), "n_blocks"))


def _tiles(
    groups: DataFrame, counts: DataFrame, shards: DataFrame, with_pairs: bool
) -> DataFrame:
    """Return a row for each group in each of its tiles. Diagonal tiles also get a language row, with a null source."""
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    languages = groups.select(
        "lang", col("lang_total").alias("total"), "n_kept", "n_blocks"
    ).distinct()
    empty_shards = languages.where("n_kept = 0").selectExpr(
        "lang", "0 as shard", "0L as n_terms"
    )
    group_shards = lookup_join(
        shards.select(empty_shards.columns).union(empty_shards), groups, "lang"
    )
    group_rows = group_shards.join(
        counts.drop("total").hint("merge"), ["lang", "source", "shard"], "left"
    )
    group_rows = group_rows.withColumn(
        "partner", all_blocks if with_pairs else col("block")
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    totals = term_counts.sum_counts(counts, ["lang", "shard"]).drop("total")
    totals_with_terms = totals.join(
        shards.select("lang", "shard", "n_terms", "keys").hint("merge"),
        ["lang", "shard"],
    )
    lang_rows = lookup_join(
        totals_with_terms, languages, "lang", costly=True
    ).withColumn("low", all_blocks)
    return group_rows.unionByName(
        lang_rows.withColumn("high", col("low")), allowMissingColumns=True
    )


def _compute_divergences(
    batches: tasks.Batches, top_terms: int, smoothing: int, with_pairs: bool
) -> Iterator[dict]:
    rows = pa.Table.from_batches(list(batches))
    groups = rows.filter(rows["source"].is_valid())
    language = rows.filter(rows["source"].is_null())
    sources = groups["source"].combine_chunks()
    blocks = groups["block"].to_numpy()
    group_probs = _dense_probabilities(groups, smoothing)
    lang_probs = _dense_probabilities(language, smoothing)
    is_diagonal = rows["low"][0] == rows["high"][0]

    def build_result(
        group: int, part: str, items: pa.Array, values: np.ndarray
    ) -> dict:
        labels = {
            "source": pa.repeat(sources[group], len(items)),
            "part": pa.repeat(part, len(items)),
        }
        return labels | {"item": items, "value": values}

    for group, p in enumerate(group_probs):
        if with_pairs:
            other_groups = np.flatnonzero(
                np.arange(len(blocks)) != group
                if is_diagonal
                else blocks != blocks[group]
            )
            sums = np.array(
                [
                    _divergence_terms(p, group_probs[other]).sum()
                    for other in other_groups
                ],
                np.int64,
            )
            yield build_result(group, "pair", sources.take(other_groups), sums)
        if lang_probs and groups["slots"][group].is_valid:
            q = lang_probs[0]
            slots = groups["slots"][group].values.to_numpy()
            slots = slots[p[slots] > q[slots]]
            terms, values = language["keys"][0].values.take(slots), _divergence_terms(
                p[slots], q[slots]
            )
            order = [("value", "descending"), ("term", "ascending")]
            top_indices = pc.sort_indices(
                pa.record_batch({"term": terms, "value": values}), order
            )[:top_terms]
            yield build_result(
                group, "term", terms.take(top_indices), values[top_indices.to_numpy()]
            )


def _divergence_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return chi-square terms. They and their sum fit int64, as inputs are <= ``SCALE + 1`` and total about ``SCALE``."""
    return (p - q) ** 2 // q


def _dense_probabilities(rows: pa.Table, smoothing: int) -> list[np.ndarray]:
    """Return a dense vector of scaled probabilities for each row, covering every slot in its shard."""
    dense = []
    row_stats = rows.select(["total", "n_kept", "n_terms"]).to_pylist()
    for stats, slots, counts in zip(row_stats, rows["slots"], rows["counts"]):
        denominator = max(stats["total"] + smoothing * stats["n_kept"], 1)
        dense.append(np.full(stats["n_terms"], 1 + SCALE * smoothing // denominator))
        if slots.is_valid:
            dense[-1][slots.values.to_numpy()] = compute_smoothed_probabilities(
                counts.values.to_numpy(), denominator, smoothing
            )
    return dense

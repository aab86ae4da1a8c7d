"""Prefix doubling with discarding: find the suffixes in a corpus that share their first ``length`` bytes with another.

Every byte has a global position. The rank of a position at a given depth is the smallest position whose suffix starts
with the same ``depth`` bytes. The ranks of ``p`` and ``p + offset`` together identify ``depth + offset`` bytes, so
sorting these pairs and reranking doubles the depth. A position with a unique rank stays unique and is discarded.

Within a repeated passage, consecutive positions have consecutive ranks. Rows are therefore run-length encoded, each
covering ``n`` positions, so an iteration shuffles a few rows per passage instead of one per byte.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    substring,
    xxhash64,
)

from tomekin.llm import arrays, minimizers, tasks
from tomekin.llm.skew import SaltedGroups
from tomekin.operators.joins import lookup_join
from tomekin.sources.scratch import materialize, measure

# Prefix length in bytes for the initial ranks. Much shorter strings repeat by chance and do not form runs.
FIRST_DEPTH = 50
# Skew threshold in chunks, above which a bucket is ranked across tasks, and how many occurrences count as one chunk.
CROWDED_BUCKET, OCCURRENCES_PER_PIECE = 10_000, 50
# Runs of rank pairs are split at multiples of this rank, which bounds the number of distinct runs that can overlap.
CELL = 256
# Approximate number of positions a task ranks at a time.
SLICE_POSITIONS = 2**17
_PARTITION_POSITIONS = 2**40

# Run schema: the position of its text, whether that text has duplicates, the run's start position, and its length.
_RUN = "origin long, copied boolean, start long, n long"
# Chunks are deduplicated per batch: ``leader`` is the smallest start position and ``several`` flags duplicates.
_PIECE = f"bucket long, piece binary, n long, leader long, several boolean, occurrences array<struct<{_RUN}>>"


def place(texts: DataFrame) -> DataFrame:
    """Add ``origin``, the global start position of each binary ``text``, and materialize. Leaves gaps between texts."""

    def assign_origins(batches: tasks.Batches) -> tasks.Batches:
        next_origin = TaskContext.get().partitionId() * _PARTITION_POSITIONS
        for batch in batches:
            origins = (
                next_origin
                + arrays.flatten_bytes(batch["text"])[1]
                + np.arange(batch.num_rows + 1)
            )
            next_origin = origins[-1]
            yield batch.append_column("origin", pa.array(origins[:-1]))

    return materialize(
        tasks.map_batches(texts, assign_origins, _extend_schema(texts, "origin long"))
    )


def find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return ``origin, start, end`` for each text's maximal spans covered by repeated ``length``-byte substrings.

    ``texts`` must come from ``place`` and hold texts of bounded size. A text flagged as ``copied`` counts twice.
    """
    depth = min(FIRST_DEPTH, length)
    ranks = _compute_initial_ranks(texts.select("origin", "copied", "text"), depth)
    while depth < length:
        offset = min(depth, length - depth)
        pairs = _map_in_text_order(
            ranks,
            partial(_build_rank_pairs, offset=offset),
            f"{_RUN}, first long, second long",
        )
        ranks = _rerank(materialize(pairs))
        depth += offset
    return _map_in_text_order(
        ranks,
        partial(_merge_covered_spans, length=length),
        "origin long, start long, end long",
    )


def _compute_initial_ranks(texts: DataFrame, depth: int) -> DataFrame:
    """Rank positions by their raw bytes. Texts are split into overlapping chunks so equal prefixes share a bucket."""
    chunks = tasks.map_batches(texts, partial(_split_into_chunks, depth=depth), _PIECE)
    bucket_loads = chunks.groupBy("bucket").agg(
        F.sum(1 + size("occurrences") / OCCURRENCES_PER_PIECE).alias("load")
    )
    skewed_buckets = measure(
        bucket_loads.where(col("load") > CROWDED_BUCKET).select("bucket")
    )
    unskewed_chunks = (
        lookup_join(chunks, skewed_buckets, "bucket", "left_anti")
        if skewed_buckets.rows
        else chunks
    )
    segments = _rank_buckets(
        unskewed_chunks, partial(_factorize_prefixes, depth=depth), ["occurrences"]
    )
    if skewed_buckets.rows:
        skewed_segments = _rank_skewed_buckets(
            materialize(lookup_join(chunks, skewed_buckets, "bucket", "left_semi")),
            depth,
        )
        segments = segments.union(skewed_segments.select(segments.columns))
    return _as_runs(segments.select("*", inline("occurrences")))


def _rank_skewed_buckets(chunks: DataFrame, depth: int) -> DataFrame:
    """Deduplicate chunks and rank them position by position, so that no single task processes a whole bucket."""
    chunk_groups = SaltedGroups(chunks, ["piece"], ["leader"])
    offset = explode(sequence(lit(0), F.length("piece") - depth))
    positions = _select_representatives(chunk_groups, "leader", "several").withColumn(
        "offset", offset
    )
    positions = positions.withColumn(
        "prefix", substring("piece", col("offset") + 1, depth)
    )
    ranked = SaltedGroups(positions, ["prefix"], ["leader"]).with_totals(
        F.min(col("leader") + col("offset")).alias("rank"),
        (F.max("several") | (count("*") > 1)).alias("shared"),
    )
    island_id = col("offset") - row_number().over(
        Window.partitionBy("piece").orderBy("offset")
    )
    segments = (
        ranked.where("shared")
        .withColumns({"stretch": island_id, "shift": col("rank") - col("offset")})
        .groupBy("piece", "salts", "stretch", "shift")
        .agg(
            F.min("offset").alias("offset"),
            count("*").alias("length"),
            F.min("rank").alias("rank"),
        )
    )
    return chunk_groups.join(segments)


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank runs of rank pairs, bucketed by rank difference and the first rank's cell, which equal pairs must share."""
    pair_groups = SaltedGroups(pairs, ["first", "second", "n"], ["start"])
    bucket = xxhash64(col("second") - col("first"), col("first") - col("first") % CELL)
    distinct_runs = _select_representatives(pair_groups, "start", "copied").withColumn(
        "bucket", bucket
    )
    return _as_runs(
        pair_groups.join(
            _rank_buckets(
                distinct_runs, _factorize_pairs, ["first", "second", "n", "salts"]
            )
        )
    )


def _select_representatives(
    groups: SaltedGroups, start: str, several: str
) -> DataFrame:
    return groups.agg(
        F.min(start).alias("leader"),
        (F.max(several) | (count("*") > 1)).alias("several"),
    )


def _rank_buckets(
    runs: DataFrame, number: Callable[..., np.ndarray], kept: list[str]
) -> DataFrame:
    """Return the ``kept`` columns and ``offset, length, rank`` for each run's segments of non-unique positions.

    ``number`` factorizes the positions of a batch into small integer codes, which are equal for equal prefixes.
    """

    def rank_batches(batches: tasks.Batches) -> tasks.Batches:
        slices = (
            part
            for batch in batches
            for part in tasks.slice_by_weight(
                batch, batch["n"].to_numpy(), SLICE_POSITIONS
            )
        )
        for batch in tasks.align_batches_to_groups(slices, "bucket"):
            run, offset = arrays.expand(batch["n"].to_numpy())
            ranks = _ranks(batch, run, offset, number(batch, run, offset))
            shift = np.where(ranks < 0, np.iinfo(np.int64).min, ranks - offset)
            start_idx = np.flatnonzero((offset == 0) | (shift != np.roll(shift, 1)))
            is_repeated = ranks[start_idx] >= 0
            start_idx, lengths = (
                start_idx[is_repeated],
                np.diff(start_idx, append=len(run))[is_repeated],
            )
            columns = {name: batch[name].take(run[start_idx]) for name in kept}
            yield pa.record_batch(
                columns
                | {
                    "offset": offset[start_idx],
                    "length": lengths,
                    "rank": ranks[start_idx],
                }
            )

    schema = _extend_schema(runs.select(kept), "offset long, length long, rank long")
    return tasks.map_batches(
        runs.repartition("bucket").sortWithinPartitions("bucket"), rank_batches, schema
    )


def _ranks(
    batch: pa.RecordBatch, run: np.ndarray, offset: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """For each position, return the smallest position with the same code, or -1 if the code is unique."""
    weights = 1 + batch["several"].to_numpy(zero_copy_only=False)
    occurrences = np.bincount(codes, weights[run])
    min_positions = np.full(len(occurrences), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, codes, batch["leader"].to_numpy()[run] + offset)
    return np.where(occurrences > 1, min_positions, -1)[codes]


def _factorize_prefixes(
    batch: pa.RecordBatch, run: np.ndarray, offset: np.ndarray, depth: int
) -> np.ndarray:
    encoded_chunks = batch["piece"].dictionary_encode()
    data, starts = arrays.flatten_bytes(encoded_chunks.dictionary)
    counts = np.diff(starts) - depth + 1
    chunk_idx, chunk_offset = arrays.expand(counts)
    codes = arrays.factorize_rows(
        sliding_window_view(data, depth)[starts[chunk_idx] + chunk_offset]
    )
    return codes[
        arrays.lengths_to_offsets(counts)[encoded_chunks.indices.to_numpy()][run]
        + offset
    ]


def _factorize_pairs(
    batch: pa.RecordBatch, run: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    first = batch["first"].to_numpy()
    second = batch["second"].to_numpy()
    cell_codes = arrays.factorize_rows(
        np.column_stack([second - first, first // CELL])
    ).astype(np.int64)
    return (cell_codes * CELL + first % CELL)[run] + offset


def _split_into_chunks(batches: tasks.Batches, depth: int) -> tasks.Batches:
    for batch in tasks.slice_by_bytes(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        text_idx, start, n, bucket = minimizers.group_windows(
            data, offsets, depth, core=max(1, depth // 3)
        )
        content, chunk_starts = data.tobytes(), offsets[text_idx] + start
        chunks = [
            content[begin:end]
            for begin, end in zip(
                chunk_starts.tolist(), (chunk_starts + n + depth - 1).tolist()
            )
        ]
        encoded_chunks = pa.array(chunks, pa.binary()).dictionary_encode()
        start += batch["origin"].to_numpy()[text_idx]
        order = np.lexsort((start, encoded_chunks.indices))
        group_offsets = arrays.lengths_to_offsets(np.bincount(encoded_chunks.indices))
        runs = pa.record_batch(
            _run_columns(batch, text_idx[order], start[order], n[order])
        ).to_struct_array()
        first_idx = order[group_offsets[:-1]]
        yield pa.record_batch(
            {
                "bucket": bucket[first_idx],
                "piece": encoded_chunks.dictionary,
                "n": n[first_idx],
                "leader": start[first_idx],
                "several": (np.diff(group_offsets) > 1)
                | batch["copied"].to_numpy(zero_copy_only=False)[text_idx[first_idx]],
                "occurrences": arrays.list_array(runs, group_offsets),
            }
        )


def _build_rank_pairs(batch: pa.RecordBatch, offset: int) -> dict:
    """Return runs of the positions ``p`` that have a rank at both ``p`` (``first``) and ``p + offset`` (``second``)."""
    start, n, rank = (batch[name].to_numpy() for name in ("start", "n", "rank"))
    start_idx = np.flatnonzero(
        np.append(True, (np.diff(start) != n[:-1]) | (np.diff(rank) != n[:-1]))
    )
    start, end, shift = (
        start[start_idx],
        start[start_idx] + np.add.reduceat(n, start_idx),
        (rank - start)[start_idx],
    )

    boundaries = np.unique_counts(
        np.concatenate([start, end, start - offset, end - offset])
    ).values
    low, high = boundaries[:-1], boundaries[1:]
    first_run, second_run = (
        np.searchsorted(start, low + step, "right") - 1 for step in (0, offset)
    )
    has_both_ranks = (
        (first_run >= 0) & (low < end[first_run]) & (low + offset < end[second_run])
    )
    low, high, first_run, second_run = (
        low[has_both_ranks],
        high[has_both_ranks],
        first_run[has_both_ranks],
        second_run[has_both_ranks],
    )

    cell_start = low - (low + shift[first_run]) % CELL
    run, cell = arrays.expand((high - 1 - cell_start) // CELL + 1)
    cell_start = cell_start[run] + cell * CELL
    first_run = first_run[run]
    second_run = second_run[run]
    low, high = np.maximum(low[run], cell_start), np.minimum(
        high[run], cell_start + CELL
    )
    pairs = {
        "first": low + shift[first_run],
        "second": low + offset + shift[second_run],
    }
    return _run_columns(batch, start_idx[first_run], low, high - low) | pairs


def _merge_covered_spans(batch: pa.RecordBatch, length: int) -> dict:
    origin, start, n = (batch[name].to_numpy() for name in ("origin", "start", "n"))
    start_idx, ends = arrays.merge_spans(start, start + n - 1 + length)
    return {
        "origin": origin[start_idx],
        "start": (start - origin)[start_idx],
        "end": ends - origin[start_idx],
    }


def _map_in_text_order(
    runs: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def apply_step(batches: tasks.Batches) -> tasks.Batches:
        return (
            pa.record_batch(step(batch))
            for batch in tasks.align_batches_to_groups(batches, "origin")
        )

    return tasks.map_batches(
        runs.repartition("origin").sortWithinPartitions("start"), apply_step, schema
    )


def _as_runs(segments: DataFrame) -> DataFrame:
    start = col("start") + col("offset")
    return segments.select(
        "origin", "copied", start.alias("start"), col("length").alias("n"), "rank"
    )


def _run_columns(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, n: np.ndarray
) -> dict:
    return {
        "origin": batch["origin"].take(rows),
        "copied": batch["copied"].take(rows),
        "start": start,
        "n": n,
    }


def _extend_schema(frame: DataFrame, extra_fields: str) -> str:
    return ", ".join(
        [*(f"{name} {dtype}" for name, dtype in frame.dtypes), extra_fields]
    )

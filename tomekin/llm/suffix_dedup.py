"""Remove long duplicate substrings from a corpus by ranking its suffixes with prefix doubling.

Most of a corpus is unique, and a cheap prefilter rules it out: a window cannot repeat if the minimizer core it shares
with adjacent windows occurs only once. The remaining candidate regions go to ``prefix_doubling``, which alone
determines what is removed. Hash collisions in the prefilter only add candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    sha2,
    struct,
    unhex,
    when,
)

from tomekin.llm import arrays, minimizers, prefix_doubling, tasks
from tomekin.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    document_key,
    text_bytes,
    with_struct_fields,
)
from tomekin.llm.skew import SaltedGroups
from tomekin.sources import scratch
from tomekin.sources.scratch import materialize, shuffle_files_dropped

# Maximum windows per region. Longer regions are split so that a huge document is ranked across many tasks.
REGION_WINDOWS = 2**16
# Some writing systems have no spaces between words, so a span counts as at least one word per this many bytes.
BYTES_PER_WORD = 8

_REMOVAL_SCHEMA = "removed_spans array<struct<start: long, end: long>>, n_removed long, kept_bytes binary, kept_text string"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, min_words: int = 0
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Substrings never cross documents. A
    merged span is retained if it has fewer than ``min_words`` words, counting partial words at its edges. Adds:

    * ``n_bytes`` and ``n_removed``;
    * ``removed_spans``: the merged spans that were removed, in order, as half-open byte ranges ``[start, end)``;
    * ``kept_bytes``: the exact remaining bytes; and ``kept_text``: those bytes decoded, dropping partial characters.

    Each row is a separate document regardless of its id, so duplicate rows match each other and all lose their text.
    A null text is treated as empty, and its ``kept_text`` is null. Very long texts are prefiltered in chunks and ranked
    across many tasks. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}.")
    spark = docs.sparkSession
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    spans_path = scratch.new_scratch_folder(spark, "spans")
    with shuffle_files_dropped(spark), scratch.discarded_afterwards(spark):
        spans = scratch.write_measured(
            _find_spans_to_remove(texts, min_bytes), spans_path
        )
    spans_col = col("removed_spans")
    text_col = when(spans_col.isNotNull(), text_bytes())
    result_col = tasks.map_texts(
        spark,
        partial(_remove_spans, min_words=min_words),
        _REMOVAL_SCHEMA,
        text_col,
        spans=spans_col,
    )
    return with_struct_fields(join_results(docs, spans), result_col).withColumns(
        {
            "kept_bytes": coalesce("kept_bytes", text_bytes()),
            "kept_text": coalesce("kept_text", "text"),
            "n_bytes": F.length(text_bytes()).cast("long"),
        }
    )


def _find_spans_to_remove(texts: DataFrame, length: int) -> DataFrame:
    """Return unsorted, overlapping ``removed_spans`` per document key. Regions are deduplicated before ranking."""
    regions = _find_candidate_regions(texts.where(F.length("text") >= length), length)
    regions = materialize(regions.withColumn("digest", unhex(sha2("text", 256))))
    digest_groups = SaltedGroups(regions, ["digest"], [*DOC_KEY_COLUMNS, "at"])
    distinct_regions = prefix_doubling.place(
        digest_groups.agg(first("text").alias("text"), (count("*") > 1).alias("copied"))
    )
    spans = prefix_doubling.find_repeated_spans(distinct_regions, length)
    spans = digest_groups.join(
        spans.join(distinct_regions.select("origin", "digest", "salts"), "origin")
    )
    span = struct(
        *((col("at") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return spans.groupBy(DOC_KEY_COLUMNS).agg(collect_set(span).alias("removed_spans"))


def _find_candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS, at, text`` for the regions covering all windows whose core occurs more than once."""
    schema = "id_hash long, text_hash long, start long, n long, core long, times long"
    window_groups = tasks.map_batches(
        texts, partial(_group_by_minimizer, length=length), schema
    )
    # For a core that occurs once, min() returns its only location, which avoids joining the counts back.
    core_counts = window_groups.groupBy("core").agg(
        F.sum("times").alias("count"),
        *(F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "start", "n")),
    )
    unique_ranges = (
        core_counts.where("count = 1")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(collect_list(struct("start", "n")).alias("unique"))
    )
    annotated_texts = texts.join(materialize(unique_ranges), DOC_KEY_COLUMNS, "left")
    schema = "id_hash long, text_hash long, at long, text binary"
    return tasks.map_batches(
        annotated_texts, partial(_extract_non_unique_regions, length=length), schema
    )


def _group_by_minimizer(batches: tasks.Batches, length: int) -> tasks.Batches:
    """Group windows by minimizer, collapsing adjacent groups with the same core into one row.

    In a run of a short repeating byte pattern, every window has its own anchor and would otherwise get its own row.
    """
    for batch in tasks.slice_by_bytes(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        for chunk_start in range(0, len(data), arrays.PIECE_BYTES):
            chunk = data[chunk_start : chunk_start + arrays.PIECE_BYTES + length - 1]
            window_groups = minimizers.group_windows(
                chunk, offsets - chunk_start, length, core=(length + 1) // 2
            )
            run_bounds = arrays.find_run_boundaries(window_groups.core)
            row_idx, start, n, core = (
                column[run_bounds[:-1]] for column in window_groups
            )
            keys = {name: batch[name].take(row_idx) for name in DOC_KEY_COLUMNS}
            yield pa.record_batch(
                keys
                | {"start": start, "n": n, "core": core, "times": np.diff(run_bounds)}
            )


def _extract_non_unique_regions(batches: tasks.Batches, length: int) -> tasks.Batches:
    for batch in tasks.slice_by_bytes(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        unique_ranges = batch["unique"].flatten()
        doc_offsets = np.repeat(
            offsets[:-1], batch["unique"].value_lengths().fill_null(0)
        )
        starts = doc_offsets + unique_ranges.field("start").to_numpy()
        low = np.sort(
            np.concatenate([offsets[:-1], starts + unique_ranges.field("n").to_numpy()])
        )
        high = np.sort(np.concatenate([starts, offsets[1:] - length + 1]))
        gap_idx, chunk_idx = arrays.expand(
            (high - low + REGION_WINDOWS - 1) // REGION_WINDOWS
        )
        low = low[gap_idx] + chunk_idx * REGION_WINDOWS
        ends = np.minimum(high[gap_idx], low + REGION_WINDOWS) + length - 1
        row_idx = np.searchsorted(offsets, low, "right") - 1
        regions = pa.array(
            [data[start:end].tobytes() for start, end in zip(low, ends)], pa.binary()
        )
        keys = {name: batch[name].take(row_idx) for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(keys | {"at": low - offsets[row_idx], "text": regions})


def _remove_spans(batch: pa.RecordBatch, min_words: int = 0) -> dict:
    """Remove the spans from each text and return the fields of ``_REMOVAL_SCHEMA``.

    ``kept_bytes`` and ``kept_text`` are null for unchanged texts. Texts without spans are not sent to the UDF.
    """
    removed_spans, fragments = [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        merged = (
            [
                span
                for span in _merge_overlapping_spans(spans)
                if _has_min_words(text, *span, min_words)
            ]
            if spans
            else []
        )
        bounds = [0, *(bound for span in merged for bound in span), None]
        removed_spans.append(merged)
        fragments.append(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            if merged
            else None
        )
    texts = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in fragments
    ]
    return {
        "removed_spans": pa.array(
            removed_spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        "kept_bytes": pa.array(
            [parts and b"".join(parts) for parts in fragments], pa.binary()
        ),
        "kept_text": pa.array(texts, pa.string()),
    }


def _merge_overlapping_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    starts, ends = np.array(sorted((span["start"], span["end"]) for span in spans)).T
    first_in_group, ends = arrays.merge_spans(starts, ends)
    return zip(starts[first_in_group].tolist(), ends.tolist())


def _has_min_words(text: bytes, start: int, end: int, min_words: int) -> bool:
    return (
        end - start >= min_words * BYTES_PER_WORD
        or len(text[start:end].split()) >= min_words
    )

"""Exact token counts, with large documents distributed across the cluster as overlapping chunks.

Each chunk is encoded with offsets. Tokens near a chunk's edges may differ from those of the full text, but tokens
between two stable boundaries (see ``segments``) always match. Adjacent chunks are merged at the first stable boundary
in their overlap that appears in both encodings. If there is none, the document is rechunked with a larger overlap.
"""

from bisect import bisect_left
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    map_keys,
    octet_length,
    when,
)

from tomekin.llm import segments, tasks
from tomekin.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    document_key,
    sanitize_utf8,
    with_struct_fields,
)
from tomekin.sources.scratch import Measured, measure

OVERLAP_GROWTH_FACTOR = 8

_CHUNK_SCHEMA = "id_hash long, text_hash long, start long, is_last boolean"
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the ``tokenizers`` count for the full text with no special tokens added.

    Texts of up to ``chunk_chars`` bytes are counted whole, without a shuffle. Longer texts are split every
    ``chunk_chars`` characters; only a span with no stable boundary has to fit in a single task.

    Null text is treated as empty. Every row gets a count, including duplicate rows and rows with duplicate or null ids.
    Empty input returns an empty DataFrame.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError(f"The overlap must be from 1 to chunk_chars, not {overlap}.")
    definition = segments.read_definition(docs.sparkSession, tokenizer_file)
    docs = docs.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    is_large = col("n_bytes") > chunk_chars

    def count_unchunked(batch: pa.RecordBatch) -> dict:
        return {
            "n_tokens": segments.library_encoder(definition.value).count(batch["text"])
        }

    small_doc_counts = tasks.map_texts(
        docs.sparkSession, count_unchunked, "n_tokens long", sanitize_utf8()
    )
    large_docs = docs.where(is_large)
    texts = large_docs.select(*document_key(), sanitize_utf8().alias("text"))
    large_doc_counts = _count_in_chunks(texts, definition, chunk_chars, overlap)
    return with_struct_fields(docs.where(~is_large), small_doc_counts).union(
        join_results(large_docs, large_doc_counts)
    )


def _count_in_chunks(
    texts: DataFrame, definition: Broadcast, step: int, overlap: int
) -> Measured:
    """Return ``DOC_KEY_COLUMNS`` and ``n_tokens``, retrying unaligned documents with a larger overlap.

    The loop always terminates because each text eventually fits in a single chunk.
    """
    results, pending = [], texts
    while True:
        chunks = tasks.map_batches(
            pending,
            partial(_split_into_chunks, step=step, overlap=overlap),
            f"{_CHUNK_SCHEMA}, text string",
        )
        encode = partial(
            _encode_chunks, definition=definition, step=step, overlap=overlap
        )
        schema = f"{_CHUNK_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
        totals = _merge_chunk_counts(
            tasks.map_batches(chunks.distinct(), encode, schema)
        )
        totals = measure(totals, unaligned=count_if(col("n_tokens").isNull()))
        results.append(totals.frame.where("n_tokens is not null"))
        if not totals.figures["unaligned"]:
            return (
                measure(reduce(DataFrame.union, results))
                if len(results) > 1
                else totals
            )
        pending = texts.join(
            totals.frame.where("n_tokens is null"), DOC_KEY_COLUMNS, "left_semi"
        )
        overlap *= OVERLAP_GROWTH_FACTOR
        step = max(step, 2 * overlap)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each document's token count, or null if two adjacent chunks share no stable boundary.

    Each chunk contributes its tokens before the shared boundary, minus the next chunk's tokens before that boundary.
    """
    chunks = chunks.withColumn(
        "next_head",
        lead("head").over(Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start")),
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    contribution = when(col("is_last"), col("n_tokens")).otherwise(
        col("tail")[boundary] - col("next_head")[boundary]
    )
    total = when(count("share") == count("*"), F.sum("share"))
    return (
        chunks.withColumn("share", contribution)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(total.alias("n_tokens"))
    )


def _split_into_chunks(
    batches: tasks.Batches, step: int, overlap: int
) -> tasks.Batches:
    for batch in tasks.slice_by_bytes(batches):
        chunks = [
            (
                row_index,
                start,
                start + step + overlap >= len(text),
                text[start : start + step + overlap],
            )
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(1, len(text) - overlap), step)
        ]
        row_indices, starts, is_last, texts = map(list, zip(*chunks))
        keys = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(
            keys | {"start": starts, "is_last": is_last, "text": texts}
        )


def _encode_chunks(
    batches: tasks.Batches, definition: Broadcast, step: int, overlap: int
) -> tasks.Batches:
    for batch in tasks.slice_by_bytes(batches):
        tokenizer = segments.library_tokenizer(definition.value)
        counts, heads, tails = [], [], []
        for text in batch["text"].to_pylist():
            offsets = tokenizer.encode(text, add_special_tokens=False).offsets
            counts.append(len(offsets))
            heads.append(_find_stable_boundaries(text, offsets, 0, overlap))
            tails.append(_find_stable_boundaries(text, offsets, step, overlap))
        result_columns = {
            "n_tokens": counts,
            "head": pa.array(heads, _BOUNDARIES_TYPE),
            "tail": pa.array(tails, _BOUNDARIES_TYPE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*DOC_KEY_COLUMNS, "start", "is_last")}
            | result_columns
        )


def _find_stable_boundaries(
    text: str, offsets: list[tuple[int, int]], start: int, length: int
) -> list[tuple[int, int]]:
    """Find the stable boundaries in an overlap that no token spans.

    Returns (position in the overlap, number of preceding tokens in the chunk) pairs.
    """
    utf8_bytes = np.frombuffer(text[start : start + length].encode(), np.uint8)
    is_char_start = utf8_bytes & 0xC0 != 0x80
    positions = np.flatnonzero(
        segments.find_stable_boundaries(utf8_bytes)[:-1][is_char_start]
    ).tolist()
    candidates = [(pos, bisect_left(offsets, (start + pos,))) for pos in positions]
    return [
        (pos, n_before)
        for pos, n_before in candidates
        if not n_before or offsets[n_before - 1][1] <= start + pos
    ]

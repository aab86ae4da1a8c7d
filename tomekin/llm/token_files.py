"""Read and write a corpus as a single stream of token ids in range-coded files.

An output folder contains consecutive ``part-<n>.tokens`` files and a Parquet ``_manifest`` that lists them. The
manifest is written last, so a folder without one is incomplete. Each file is a sequence of frames. A frame consists of
a header, the ids and lengths of one or more complete documents, and their tokens as ``range_coder`` blocks.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tomekin.llm import arrays, files, range_coder, segments, tasks
from tomekin.llm.frames import sanitize_utf8
from tomekin.llm.range_coder import CorruptDataError
from tomekin.sources import storage

# Flush a frame once it reaches this many ids, leaving headroom for the last slice to fit in one set of coder lanes.
IDS_PER_FRAME = range_coder.BLOCK_IDS * range_coder.LANES * 13 // 16

# Fields: magic bytes (format name and version), document count, CRC-32 of the entries, total block size in bytes.
_FRAME_HEADER = struct.Struct("<4sIIQ")
_MAGIC = b"TOK1"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "part int, file_name string, n_docs long, n_tokens long, n_bytes long"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Encode each text with the ``tokenizers`` library, append ``end_id``, and write in ascending ``doc_id`` order.

    Returns the manifest: ``part, file_name, n_docs, n_tokens, n_bytes``. ``folder`` must be new. Every row is written,
    including duplicates. Null ids sort first, and ties are broken by text hash. Null text is treated as empty and
    produces only ``end_id``. Very long texts are encoded in segments but stored whole. Other columns are not stored.
    Empty input produces an empty manifest.
    """
    if end_id < 0:
        raise ValueError(f"end_id must not be negative, as {end_id} is.")
    spark = docs.sparkSession
    definition = segments.read_definition(spark, tokenizer_file)
    write = partial(
        _write_part,
        folder=files.create_output_dir(spark, folder),
        definition=definition,
        end_id=end_id,
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_utf8().alias("text"),
        xxhash64("text").alias("tie"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    tasks.map_batches(sorted_texts, write, _MANIFEST_SCHEMA).write.parquet(
        storage.join(folder, "_manifest", "files")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a completed output folder."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.join(folder, "_manifest", "files")
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for each document; ``start`` is its offset in the token stream.

    If ``packed`` is true, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers instead of an
    array. The read fails if a file is corrupt or truncated.
    """
    manifest = read_manifest(spark, folder)
    # An unpartitioned window is safe here because the manifest has only one row per writer task.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts = manifest.withColumn("start", start).repartition(max(1, manifest.count()))
    read = partial(
        _read_parts, folder=storage.qualify_path(spark, folder), packed=packed
    )
    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {segments.id_type(packed)}"
    )
    return tasks.map_batches(parts, read, schema)


def _write_part(
    batches: tasks.Batches, folder: str, definition: Broadcast, end_id: int
) -> tasks.Batches:
    frames = _frames(batches, definition, end_id)
    if not (frame := next(frames, None)):
        return
    partition_id = TaskContext.get().partitionId()
    n_docs = 0
    n_tokens = 0
    file_name = f"part-{partition_id:06d}.tokens"
    with files.create(folder, file_name) as stream:
        while frame:
            entries, blocks = frame
            stream.write(
                _FRAME_HEADER.pack(
                    _MAGIC, len(entries), zlib.crc32(entries.tobytes()), len(blocks)
                )
            )
            stream.write(entries.tobytes() + blocks)
            n_docs, n_tokens = n_docs + len(entries), n_tokens + int(
                entries["n_tokens"].sum()
            )
            frame = next(frames, None)
        file_stats = {
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
            "n_bytes": [stream.tell()],
        }
    yield pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "file_name": [file_name]}
        | file_stats
    )


def _frames(
    batches: tasks.Batches, definition: Broadcast, end_id: int
) -> Iterator[tuple[np.ndarray, bytes]]:
    entry_buffer, id_buffer = [], []

    def flush_frame() -> tuple[np.ndarray, bytes]:
        frame_entries = np.concatenate(entry_buffer)
        frame_token_ids = np.concatenate(id_buffer)
        entry_buffer.clear()
        id_buffer.clear()
        arrays.release_memory_if_large(frame_token_ids.nbytes)
        return frame_entries, range_coder.compress(frame_token_ids)

    for batch in tasks.slice_by_bytes(batches):
        token_ids, offsets = segments.library_encoder(definition.value).encode(
            batch["text"]
        )
        id_buffer.append(np.insert(token_ids, offsets[1:], end_id))
        del token_ids
        fields = [
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
            np.diff(offsets) + 1,
        ]
        entry_buffer.append(np.rec.fromarrays(fields, _ENTRY_DTYPE))
        if sum(map(len, id_buffer)) >= IDS_PER_FRAME:
            yield flush_frame()
    if entry_buffer:
        yield flush_frame()


def _read_parts(batches: tasks.Batches, folder: str, packed: bool) -> tasks.Batches:
    for part in (part for batch in batches for part in batch.to_pylist()):
        start = part["start"]
        for entries, token_ids in _read_frames(storage.join(folder, part["file_name"])):
            offsets = arrays.lengths_to_offsets(entries["n_tokens"])
            columns = {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": segments.id_column(token_ids, offsets, packed),
            }
            yield from tasks.slice_by_weight(
                pa.record_batch(columns), columns["n_tokens"] * 4, tasks.SLICE_BYTES
            )
            start += len(token_ids)
        if start != part["start"] + part["n_tokens"]:
            raise CorruptDataError(
                f"{part['file_name']} does not hold as many ids as the manifest says."
            )


def _read_frames(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with files.open_stream(uri) as stream:
        while header := stream.read(_FRAME_HEADER.size):
            if len(header) < _FRAME_HEADER.size or not header.startswith(_MAGIC):
                raise CorruptDataError(
                    f"{uri} is not a token file, or a frame's header is damaged."
                )
            _, n_docs, checksum, block_bytes = _FRAME_HEADER.unpack(header)
            entries = stream.read(n_docs * _ENTRY_DTYPE.itemsize)
            if zlib.crc32(entries) != checksum:
                raise CorruptDataError(
                    f"A list of documents in {uri} does not match its checksum."
                )
            yield np.frombuffer(entries, _ENTRY_DTYPE), range_coder.decompress(
                stream.read(block_bytes)
            )

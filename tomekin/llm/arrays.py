"""Helpers for ragged data stored as a flat NumPy array with offsets, including conversion to and from Arrow."""

import re

import numpy as np
import pyarrow as pa

from tomekin.operators.blocks import release_memory

# Processing a text uses many times its size in memory, so texts longer than this are processed in chunks.
PIECE_BYTES = 2**20
# A slice only reaches this size when it holds a single very long text.
LONG_TEXT_BYTES = 2**23


def release_memory_if_large(n_bytes: int) -> None:
    """Release freed memory after processing a very long text, so it does not add to the next step's peak usage."""
    if n_bytes > LONG_TEXT_BYTES:
        release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_chunk_boundaries(data: bytes | np.ndarray, pattern: bytes) -> list[int]:
    """Return the offsets that split ``data`` into chunks of about ``PIECE_BYTES``, only where ``pattern`` matches."""
    offsets = [0]
    while len(data) > offsets[-1] + PIECE_BYTES and (
        match := re.compile(pattern).search(data, offsets[-1] + PIECE_BYTES)
    ):
        offsets.append(match.start())
    return [*offsets, len(data)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent. Return each merged group's first span index and end offset."""
    running_max_end = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(
        np.concatenate([[True], starts[1:] > running_max_end[:-1]])
    )
    return first_indices, np.maximum.reduceat(ends, first_indices)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the buffer of ``data`` as an Arrow binary array split at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def singleton_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array that holds ``values`` as its only list."""
    return list_array(values, np.array([0, len(values)]))


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix. Two rows get the same integer code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()

"""Group sliding windows of text by minimizer, so that identical windows get the same group key at any position.

A window's anchor is the leftmost position whose following bytes have the lowest hash, and its core (the minimizer) is
the bytes starting there. Both depend only on the window's content, and adjacent windows usually share them.
"""

from typing import NamedTuple

import numpy as np
import xxhash

# Number of windows per chunk when finding anchors, chosen to keep the working set in the CPU cache.
STEP = 2**15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**32 - 1)


class WindowGroups(NamedTuple):
    """Runs of consecutive windows sharing an anchor: text index, start offset in the text, window count, core hash."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    core: np.ndarray


def group_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int, core: int
) -> WindowGroups:
    """Group all ``window_size``-byte windows by their ``core``-byte minimizer. Texts may extend beyond ``data``."""
    starts, anchors = _find_anchor_changes(data, window_size, core)
    text_idx = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data) - window_size + 1)[1:],
        offsets[text_idx + 1] - window_size + 1,
    )
    starts = np.maximum(starts, offsets[text_idx])
    in_bounds = starts < ends
    view = memoryview(data)
    core_hashes = [
        xxhash.xxh3_64_intdigest(view[anchor : anchor + core])
        for anchor in anchors[in_bounds].tolist()
    ]
    return WindowGroups(
        text_idx[in_bounds],
        (starts - offsets[text_idx])[in_bounds],
        (ends - starts)[in_bounds],
        np.array(core_hashes, "u8").view("i8"),
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, core: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the anchor changes, and the new anchors, treating ``data`` as a single text."""
    n_candidates = window_size - core + 1
    n_windows = len(data) - window_size + 1
    ngrams = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    core_mask = np.uint64(256 ** min(core, 8) - 1)
    positions = np.arange(STEP + n_candidates, dtype=np.uint64)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_anchor = -1
    for chunk_start in range(0, n_windows, STEP):
        codes = (
            ngrams[chunk_start : min(chunk_start + STEP, n_windows) + n_candidates - 1]
            & core_mask
        )
        minima = _sliding_minimum(
            codes * _MULTIPLIER & ~_PLACE | positions[: len(codes)], n_candidates
        )
        changes = np.flatnonzero(
            np.append(
                chunk_start + int(minima[0] & _PLACE) != prev_anchor,
                minima[1:] != minima[:-1],
            )
        )
        starts.append(chunk_start + changes)
        anchors.append(chunk_start + (minima[changes] & _PLACE).astype(np.int64))
        prev_anchor = chunk_start + int(minima[-1] & _PLACE)
    return np.concatenate(starts), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values

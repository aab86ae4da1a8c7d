"""An adaptive, context-mixing range coder for token ids.

Ids are encoded in independent blocks, each with a fresh model and its own checksum. This isolates corruption and lets
NumPy vectorize across thousands of blocks, one per lane. Only integer arithmetic is used.

A block contains a header, its delta-encoded alphabet of distinct ids (one byte each, with 255 escaping to a 32-bit
delta), and 32-bit digits that encode each id's index in the alphabet. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tomekin.llm import arrays

BLOCK_IDS = 4096
LANES = 2048

# Counts of ids, distinct ids, 32-bit deltas and digits, followed by the CRC-32 of the ids as uint32.
_HEADER = struct.Struct("<HHHHI")
_WIDE_GAP = 255
# Probabilities are scaled by 2**24. The range has at most 62 bits and is renormalized by one digit below 30 bits.
_PRECISION, _LOW_BITS, _DIGIT_BITS = 24, 30, 32
_TOTAL = 1 << _PRECISION
_MOST_FOR_GUESSES = np.int32(_TOTAL - _TOTAL // 32)
_ADAPTATION_SHIFT = 5
_PAIR_SLOTS, _PAIR_MULTIPLIER = 1024, 613
_RECOUNTS = (32, 128, 384, 1024, 2048)


class CorruptDataError(ValueError):
    """Raised when stored ids are truncated or fail checksum validation."""


class _Block(NamedTuple):
    n_ids: int
    checksum: int
    alphabet: np.ndarray
    digits: np.ndarray


class _ContextMixer:
    """Per-lane model of the next symbol's probability as a weighted sum of three predictions.

    The order-1 and order-2 models predict the symbol that last followed the current one- or two-symbol context. The
    order-0 model uses add-one smoothed counts, refreshed at increasing intervals. Each context prediction is weighted
    by its recent accuracy, and order 0 gets the remaining probability mass.
    """

    def __init__(self, alphabet_sizes: np.ndarray, symbols: np.ndarray):
        n_lanes = len(alphabet_sizes)
        offsets = arrays.lengths_to_offsets(alphabet_sizes)
        self._sizes = alphabet_sizes.astype(np.int32)
        self._history = symbols
        self._counted = 0
        self._rows = offsets[:-1]
        self._pair_rows = np.arange(n_lanes) * _PAIR_SLOTS
        # Store each symbol's state contiguously, since memory access dominates the runtime.
        self._table = np.zeros((offsets[-1], 4), np.int16)
        self._counts, self._below, self._after_one, _ = self._table.T
        self._counts += 1
        self._after_two = np.zeros(n_lanes * _PAIR_SLOTS, np.int16)
        self._weights, self._guesses = np.zeros((2, 2, n_lanes), np.int32)
        self._slot1, self._slot2, self._previous = (
            self._rows,
            self._pair_rows,
            np.zeros(n_lanes, np.int16),
        )
        self._recount(0)

    def predict(self, step: int) -> None:
        """Compute the symbol distribution for ``step``."""
        if step in _RECOUNTS:
            self._recount(step)
        self._guesses[1] = self._after_two.take(self._slot2)
        # Probability mass per count: the mass left for order 0, divided by the total count and rounded down.
        self._unit = (
            _TOTAL - self._weights[0] - self._weights[1] >> 12
        ) * self._reciprocal >> 6

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``, by order-0 lookup after removing context weights."""
        if self._by_count is None:
            self._by_count = np.repeat(self._symbols, self._counts)
            self._by_count_rows = arrays.lengths_to_offsets(self._total)[:-1]
        (pred1, pred2), (weight1, weight2) = self._guesses, self._weights
        start1, start2 = (
            self._table.take(self._rows + self._guesses, axis=0)[..., 1] * self._unit
        )
        start2 += weight1 * (pred1 <= pred2)
        points = np.maximum(np.minimum(points, start2), points - weight2)
        points = np.maximum(np.minimum(points, start1), points - weight1)
        return self._by_count.take(
            self._by_count_rows + np.minimum(points // self._unit, self._total - 1)
        )

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbols and return their pre-update interval starts and widths."""
        slot = self._rows + symbols
        preds = self._guesses
        weights = self._weights
        self._after_one[self._slot1] = self._after_two[self._slot2] = symbols
        count, cum_count, successor = (
            self._table.take(slot, axis=0).T[:3].astype(np.int32, order="C")
        )
        # Branchless bitmasks: all ones where the condition holds, zero otherwise.
        diff = preds - symbols.astype(np.int32)
        is_lower = diff >> 31
        is_match = np.abs(diff) - 1 >> 31
        lower = weights & is_lower
        matched = weights & is_match
        start = cum_count * self._unit + lower[0] + lower[1]
        width = count * self._unit + matched[0] + matched[1]

        is_match[0] &= ~is_match[1]
        weights += (is_match & _MOST_FOR_GUESSES) - weights >> _ADAPTATION_SHIFT
        self._slot2 = self._pair_rows + (
            self._previous * _PAIR_MULTIPLIER + symbols & _PAIR_SLOTS - 1
        )
        preds[0], self._slot1, self._previous = successor, slot, symbols
        return start, width

    @cached_property
    def _symbols(self) -> np.ndarray:
        return arrays.expand(self._sizes)[1].astype(np.int16)

    def _recount(self, step: int) -> None:
        for start in range(0, len(self._rows), 64):
            rows = self._rows[start : start + 64]
            counts = np.bincount(
                (
                    self._history[self._counted : step, start : start + 64]
                    + (rows - rows[0])
                ).ravel()
            )
            self._counts[rows[0] : rows[0] + len(counts)] += counts
        self._counted, self._total, self._by_count = step, self._sizes + step, None
        # The int16 prefix sums can overflow, but differences within a lane remain correct.
        prefix_sums = np.cumsum(self._counts, dtype=np.int16) - self._counts
        self._below[:] = prefix_sums - np.repeat(prefix_sums[self._rows], self._sizes)
        self._reciprocal = (1 << 18) // self._total


def compress(ids: np.ndarray) -> bytes:
    """Compress ``ids`` (vocabulary indices) into concatenated blocks."""
    blocks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    return b"".join(
        part
        for start in range(0, len(blocks), LANES)
        for part in _encode(blocks[start : start + LANES])
    )


def decompress(data: bytes) -> np.ndarray:
    """Decompress complete blocks into token ids. Raises ``CorruptDataError`` if a block is corrupt."""
    blocks = list(_parse_blocks(data))
    ids = [
        part
        for start in range(0, len(blocks), LANES)
        for part in _decode(blocks[start : start + LANES])
    ]
    return np.concatenate([np.empty(0, np.int32), *ids])


def _encode(blocks: Sequence[np.ndarray]) -> Iterator[bytes]:
    """Encode one block per lane. Shorter blocks are padded with symbol 0, which costs a few bytes."""
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.int16)
    alphabets = []
    id_to_symbol = np.zeros(max(ids.max() for ids in blocks) + 1, np.int16)
    for lane, ids in enumerate(blocks):
        ids, present = ids.astype(np.intp), np.zeros(len(id_to_symbol), bool)
        present[ids] = True
        alphabets.append(np.flatnonzero(present))
        id_to_symbol[alphabets[-1]] = np.arange(len(alphabets[-1]))
        symbols[lane, : len(ids)] = id_to_symbol.take(ids)
    encoded = _encode_symbols(
        _transpose(symbols), np.array([len(alphabet) for alphabet in alphabets])
    )
    for ids, alphabet, digits in zip(blocks, alphabets, encoded):
        deltas = alphabet.astype("<u4")
        deltas[1:] -= deltas[:-1]
        wide = deltas[deltas >= _WIDE_GAP]
        yield _HEADER.pack(
            len(ids),
            len(alphabet),
            len(wide),
            len(digits),
            zlib.crc32(ids.astype("<u4")),
        )
        yield np.minimum(deltas, _WIDE_GAP).astype(
            "u1"
        ).tobytes() + wide.tobytes() + digits.astype("<u4").tobytes()


def _encode_symbols(
    symbols: np.ndarray, alphabet_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    n_steps, n_lanes = symbols.shape
    model = _ContextMixer(alphabet_sizes, symbols)
    low, range_size = np.zeros(n_lanes, np.int64), np.full(
        n_lanes, 1 << _LOW_BITS + _DIGIT_BITS
    )
    # One column of digits per lane. Carries are stored in a 33rd bit and propagated at the end.
    digits, write_pos = np.zeros(
        (n_steps * _PRECISION // _DIGIT_BITS + 3) * n_lanes, np.int64
    ), np.arange(n_lanes)

    def emit_digit(lane_idx: np.ndarray) -> None:
        lows = low[lane_idx]
        positions = write_pos[lane_idx]
        digits[positions], write_pos[lane_idx] = lows >> _LOW_BITS, positions + n_lanes
        low[lane_idx] = (lows & (1 << _LOW_BITS) - 1) << _DIGIT_BITS

    for step in range(n_steps):
        model.predict(step)
        start, width = model.learn(symbols[step])
        range_size >>= _PRECISION
        low += range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _LOW_BITS).nonzero()
        emit_digit(renorm_lanes)
        range_size[renorm_lanes] <<= _DIGIT_BITS
    for _ in range(2):
        emit_digit(np.arange(n_lanes))

    digit_counts = write_pos // n_lanes
    digits = digits.reshape(-1, n_lanes)[: digit_counts.max()]
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _DIGIT_BITS
    return (
        column[:count]
        for column, count in zip(_transpose(digits.astype(np.uint32)), digit_counts)
    )


def _decode(blocks: Sequence[_Block]) -> Iterator[np.ndarray]:
    symbols = np.zeros((max(block.n_ids for block in blocks), len(blocks)), np.int16)
    model = _ContextMixer(np.array([len(block.alphabet) for block in blocks]), symbols)
    digits = np.concatenate([block.digits for block in blocks])
    read_pos = arrays.lengths_to_offsets([len(block.digits) for block in blocks])[:-1]
    # The range is two bits narrower than two digits, so each word shifted in spans two adjacent digits.
    spare_bits = _DIGIT_BITS - _LOW_BITS
    code_offset = (
        digits[read_pos].astype(np.int64) << _LOW_BITS
        | digits[read_pos + 1] >> spare_bits
    )
    input_words = (digits[:-1] & (1 << spare_bits) - 1) << _LOW_BITS | digits[
        1:
    ] >> spare_bits
    range_size = np.full(len(blocks), 1 << _LOW_BITS + _DIGIT_BITS)
    for step in range(len(symbols)):
        model.predict(step)
        range_size >>= _PRECISION
        symbols[step] = model.symbols_at(
            (code_offset // range_size).astype(np.int32) & _TOTAL - 1
        )
        start, width = model.learn(symbols[step])
        code_offset -= range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _LOW_BITS).nonzero()
        read_pos[renorm_lanes] = positions = read_pos[renorm_lanes] + 1
        code_offset[renorm_lanes] = code_offset[
            renorm_lanes
        ] << _DIGIT_BITS | input_words.take(positions, mode="clip")
        range_size[renorm_lanes] <<= _DIGIT_BITS
    for block, lane_symbols in zip(blocks, _transpose(symbols)):
        ids = block.alphabet.take(lane_symbols[: block.n_ids])
        if zlib.crc32(ids.astype("<u4")) != block.checksum:
            raise CorruptDataError("The ids of a block do not match its checksum.")
        yield ids


def _parse_blocks(data: bytes) -> Iterator[_Block]:
    offset = 0
    while offset < len(data):
        header = data[offset : offset + _HEADER.size].ljust(_HEADER.size, b"\0")
        n_ids, n_distinct, n_wide, n_digits, checksum = _HEADER.unpack(header)
        body_offset = offset + _HEADER.size
        offset = offset + _HEADER.size + n_distinct + 4 * (n_wide + n_digits)
        if (
            offset > len(data)
            or not 0 < n_distinct <= n_ids <= BLOCK_IDS
            or n_digits < 2
        ):
            raise CorruptDataError("A block is cut off, or its header is damaged.")
        deltas = np.frombuffer(data, "u1", n_distinct, body_offset).astype(np.int32)
        words = np.frombuffer(data, "<u4", n_wide + n_digits, body_offset + n_distinct)
        is_wide = deltas == _WIDE_GAP
        if np.count_nonzero(is_wide) != n_wide:
            raise CorruptDataError("The list of a block's ids is damaged.")
        deltas[is_wide] = words[:n_wide]
        yield _Block(n_ids, checksum, deltas.cumsum(dtype=np.int32), words[n_wide:])


def _transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose. Copying in chunks of rows is several times faster due to cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result

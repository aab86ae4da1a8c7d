"""Split text at stable boundaries, which do not affect tokenization, and cache the token ids of each segment.

The supported tokenizers pre-tokenize with a regex that has no lookbehind, and whose matches never contain

* whitespace after a non-whitespace character, or
* punctuation after a letter.

A match therefore always ends at these positions, regardless of context. BPE merges stay within a match, NFC and
lowercasing never cross either kind of boundary, and ``read_definition`` checks that no special token contains one.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tomekin.llm import arrays, tasks

# By default the segment cache has 2**21 slots of 32 bytes, and is reset once it exceeds KNOWN_IDS token ids.
SLOT_BITS, KNOWN_IDS = 21, 2**24
# Words longer than this are BPE-encoded in overlapping windows.
LONG_WORD = 2**16
# A cache key holds the segment's bytes, with its length in the last byte. Longer segments are rare and not cached.
_KEY_BYTES = 24
_KEY_MASKS = np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8), -1).view(
    np.uint64
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Normalizer and pre-tokenizer configs, as written in the tokenizer file, that preserve stable boundaries.
_STABLE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_STABLE_SPLITS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Latin, Greek and Cyrillic letters that remain letters when lowercased. NFC never composes two of them.
_LETTERS = [char for char in map(chr, range(0x530)) if char.lower().isalpha()]
_WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
# Two characters have a boundary between them if the first's _CLOSES mask overlaps the second's _OPENS mask. One- and
# two-byte characters are looked up by code point; longer ones are looked up conservatively by their last byte.
_OPENS = np.zeros(256, np.uint8)
_CLOSES = np.ones(0x800, np.uint8)
_LAST_BYTE_CLOSES = np.ones(256, np.uint8)
_OPENS[list(b" \t\n\r")], _OPENS[list(b'.,;:!?"#$%&*()')] = 1, 2
(
    _CLOSES[[ord(char) for char in _LETTERS]],
    _CLOSES[[ord(char) for char in _WHITE_SPACE if ord(char) < 0x800]],
) = (3, 0)
(
    _LAST_BYTE_CLOSES[:128],
    _LAST_BYTE_CLOSES[[char.encode()[-1] for char in _WHITE_SPACE]],
) = (_CLOSES[:128], 0)
_BEFORE_WHITE_SPACE = rb"(?<=[^%b])[ \t\n\r]" % bytes(
    np.flatnonzero(_LAST_BYTE_CLOSES == 0).tolist()
)


def find_stable_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the stable boundaries between bytes, for every offset into UTF-8 ``data`` including its end."""
    content = data.tobytes()
    close_masks = np.frombuffer(
        bytearray(content).translate(_LAST_BYTE_CLOSES), np.uint8
    )
    lead_idx = np.flatnonzero(data >> 5 == 0b110)
    close_masks[lead_idx + 1] = _CLOSES[
        (data[lead_idx].astype(np.intp) & 0x1F) << 6 | data[lead_idx + 1] & 0x3F
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        close_masks[:-1] & np.frombuffer(content.translate(_OPENS), np.uint8)[1:]
    )
    return is_boundary


def merge_in_windows(
    word: str, merge: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Encode a very long word in windows. ``merge`` returns a window's token ids and their lengths in symbols.

    A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair. Each window
    therefore starts at a token well inside the previous window, and must reproduce that token first. On a mismatch,
    encoding restarts with twice the window size.
    """
    window_size = LONG_WORD
    start = 0
    chunks = []
    expected_id = None
    while True:
        ids, lengths = merge(word[start : start + window_size])
        n_accepted = len(ids) * 7 // 8
        is_aligned = not chunks or ids[0] == expected_id
        if is_aligned and start + window_size >= len(word):
            return np.concatenate([*chunks, ids])
        if is_aligned and n_accepted:
            chunks.append(ids[:n_accepted])
            start = start + int(lengths[:n_accepted].sum())
            expected_id = ids[n_accepted]
        else:
            window_size = 2 * window_size
            start = 0
            chunks = []


def read_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast a byte-level BPE tokenizer's JSON file, which only needs to exist on the driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    steps = _flatten_steps(config["normalizer"], "normalizers") + _flatten_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    if not (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and all(
            _matches_any_config(step, _STABLE_STEPS + _STABLE_SPLITS) for step in steps
        )
        and any(_matches_any_config(step, _STABLE_SPLITS) for step in steps)
        and all(map(_is_segment_safe_token, config["added_tokens"]))
    ):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE tokenizer whose word boundaries are known."
        )
    return spark.sparkContext.broadcast(definition)


class WordSplitter:
    """Normalizes and pre-tokenizes a segment into the words that the tokenizer's model expects.

    Most segments are whitespace followed by letters, and form a single word. The mapping for those characters is
    precomputed, which is several times faster than calling the ``tokenizers`` library for every segment.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        spaces = {
            char: words[0][:-1]
            for char in " \t\n\r"
            if len(words := self._ask(f"{char}a")) == 1
        }
        letters = {
            char: words[0][1:-1]
            for char in _LETTERS
            if len(words := self._ask(f"a{char}a")) == 1
        }
        self._images = str.maketrans(spaces | letters)
        self._is_plain = re.compile(
            f"[{''.join(spaces)}]?[{''.join(letters)}]+"
        ).fullmatch

    def split(self, segment: str) -> list[str | int]:
        """Return the segment's words in order, with special tokens replaced by their ids."""
        if self._is_plain(segment):
            return [segment.translate(self._images)]
        words = []
        for part in self._special.split(segment):
            words += (
                [self._special_ids[part]]
                if part in self._special_ids
                else self._ask(part)
            )
        return words

    def _ask(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(text))]


class SegmentEncoder:
    """Encodes texts by splitting them at stable boundaries and caching each segment's token ids.

    The cache is direct-mapped: a segment hashes to one slot, which stores the key of the last segment written there and
    the location of its ids. ``encode_new`` receives only deduplicated cache misses, and returns flat ids and offsets.
    """

    def __init__(
        self,
        encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        slot_bits: int | None = None,
        max_cached_ids: int | None = None,
    ):
        self._encode_new = encode_new
        self._slot_bits = slot_bits or SLOT_BITS
        self._known_ids = max_cached_ids or KNOWN_IDS
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Long texts are encoded in chunks."""
        data, offsets = arrays.flatten_bytes(texts)
        bounds = np.sort(
            np.append(offsets, arrays.find_chunk_boundaries(data, _BEFORE_WHITE_SPACE))
        )
        chunks = pa.record_batch({"text": arrays.binary_array(data, bounds)})
        limit = (
            arrays.PIECE_BYTES
            if len(data) > arrays.LONG_TEXT_BYTES
            else tasks.SLICE_BYTES
        )
        ids, counts = zip(
            *(
                self._encode_at_once(batch["text"])
                for batch in tasks.slice_by_bytes([chunks], limit=limit)
            )
        )
        arrays.release_memory_if_large(len(data))
        return (
            np.concatenate(ids),
            arrays.lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(bounds, offsets)
            ],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        _, counts, first_segments = self._look_up(texts)
        return np.diff(arrays.lengths_to_offsets(counts)[first_segments])

    def _encode_at_once(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, counts, first_segments = self._look_up(texts)
        offsets = arrays.lengths_to_offsets(counts)
        indices = np.repeat(starts - offsets[:-1], counts)
        indices += np.arange(len(indices))
        return self._ids.take(indices), np.diff(offsets[first_segments])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's offset in the id buffer, its token count, and each text's first segment index."""
        if self._n_ids > self._known_ids:
            self._forget()
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = find_stable_boundaries(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        keys = _keys(data, bounds)
        slots = _slots(keys, self._slot_bits)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (entries[:, 2] != keys[:, 2])
        )

        uncached = arrays.binary_array(data, bounds).take(misses).dictionary_encode()
        entries[misses, :3] = keys[misses]
        entries[misses, 3] = self._add(uncached.dictionary.view(pa.string()))[
            uncached.indices
        ]
        cacheable = misses[bounds[misses + 1] - bounds[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]
        return *entries.view(np.int32)[:, 6:].T, np.searchsorted(bounds, offsets)

    def _add(self, segments: pa.StringArray) -> np.ndarray:
        """Encode segments into the id buffer and return each one's offset and token count, packed into 64 bits."""
        ids, offsets = self._encode_new(
            segments.to_numpy(zero_copy_only=False).tolist()
        )
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = ids
        return (
            np.column_stack([start + offsets[:-1], np.diff(offsets)])
            .astype(np.int32)
            .view(np.uint64)
            .ravel()
        )

    def _forget(self) -> None:
        self._slots = np.zeros((2**self._slot_bits, 4), np.uint64)
        self._ids, self._n_ids = np.zeros(self._known_ids, np.int32), 0


@cache
def library_tokenizer(definition: str) -> Tokenizer:
    """Load a ``Tokenizer`` without truncation or padding. It defaults to one thread, since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def library_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder backed by the ``tokenizers`` library. It does not add special tokens."""
    tokenizer = library_tokenizer(definition)
    split = WordSplitter(tokenizer).split
    tokenize = tokenizer.model.tokenize

    def encode_window(window: str) -> tuple[np.ndarray, np.ndarray]:
        return tuple(
            np.array(
                [(token.id, len(token.value)) for token in tokenize(window)], np.int32
            ).T
        )

    def encode_segments(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("i"), [0]
        for segment in segments:
            for word in split(segment):
                if isinstance(word, int):
                    ids.append(word)
                elif len(word) <= LONG_WORD:
                    ids.fromlist([token.id for token in tokenize(word)])
                else:
                    ids.frombytes(merge_in_windows(word, encode_window).tobytes())
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    return SegmentEncoder(encode_segments)


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return token ids as a list array or, if ``packed``, as a binary array of little-endian uint32 values."""
    return (
        arrays.binary_array(ids.astype("<u4"), offsets)
        if packed
        else arrays.list_array(ids, offsets)
    )


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of the array built by ``id_column``."""
    return "binary" if packed else "array<int>"


def _keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = (
        np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[bounds[:-1]]
        .view(np.uint64)
        .reshape(-1, 3)
    )
    lengths = np.minimum(np.diff(bounds), _KEY_BYTES)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _slots(keys: np.ndarray, slot_bits: int) -> np.ndarray:
    hashes = (
        (keys[:, 2] * _MULTIPLIER + keys[:, 1]) * _MULTIPLIER + keys[:, 0]
    ) * _MULTIPLIER
    return ((hashes ^ hashes >> 32) * _MULTIPLIER >> 64 - slot_bits).view(np.int64)


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return [] if step is None else step.get(children_key, [step])


def _matches_any_config(step: dict, configs: tuple[dict, ...]) -> bool:
    step = {"use_regex": True} | step
    return any(
        all(step.get(name) == value for name, value in config.items())
        for config in configs
    )


def _is_segment_safe_token(token: dict) -> bool:
    """Check that a special token matches within one segment and is not a plain word, as those skip the token search."""
    is_context_dependent = any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    has_boundary = find_stable_boundaries(
        np.frombuffer(token["content"].encode(), np.uint8)
    ).any()
    return not (
        is_context_dependent or has_boundary or token["content"].strip().isalpha()
    )

"""Tokenize batches of texts into dictionary-encoded words."""

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tomekin.llm import arrays


class SplitRule(NamedTuple):
    """A tokenization rule: translate each byte through ``table``, then split on ``separator``."""

    table: bytes
    separator: bytes = b" "


_BYTES = bytes(range(256))
WHITESPACE_DELIMITED = SplitRule(re.sub(rb"\s", b" ", _BYTES))
# Tokens are runs of ASCII letters (lowercased) and non-ASCII characters.
LETTER_RUNS = SplitRule(re.sub(rb"[^a-z\x80-\xff]", b" ", _BYTES.lower()))
LINES = SplitRule(_BYTES, b"\n")


class TermFrequencies(NamedTuple):
    """Occurrence counts for each distinct (text index, word id) pair, ordered by text."""

    text: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


class Words(NamedTuple):
    """Tokenized texts: ``ids`` index the ``distinct`` vocabulary in token order, and ``offsets`` delimit the texts."""

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array, rule: SplitRule = WHITESPACE_DELIMITED) -> "Words":
        """Tokenize an array of non-null texts. Long texts are processed in chunks."""
        data, text_offsets = arrays.flatten_bytes(texts)
        mapped = np.frombuffer(data.tobytes().translate(rule.table), np.uint8)
        chunks, offsets = [], 0
        for start, end in pairwise(
            arrays.find_chunk_boundaries(mapped, rule.separator)
        ):
            words, word_offsets = _split(
                mapped[start:end],
                ord(rule.separator),
                text_offsets.clip(start, end) - start,
            )
            chunks.append(words)
            offsets += word_offsets
        del mapped
        arrays.release_memory_if_large(len(data))
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        del chunks, words
        arrays.release_memory_if_large(len(data))
        return cls(
            encoded.indices.to_numpy(), offsets, encoded.dictionary.view(pa.string())
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def tally(self) -> TermFrequencies:
        """Compute the term frequencies of each text."""
        keys = np.repeat(np.arange(len(self.offsets) - 1) << 32, np.diff(self.offsets))
        keys |= self.ids
        keys.sort()
        boundaries = arrays.find_run_boundaries(keys)
        keys = keys[boundaries[:-1]]
        return TermFrequencies(keys >> 32, keys & 0xFFFFFFFF, np.diff(boundaries))


def _split(
    chunk: np.ndarray, separator: int, text_offsets: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words in a chunk and the number of words preceding each text offset."""
    in_word = chunk != separator
    is_start = np.append(True, ~in_word)
    is_start[text_offsets] = True
    is_start[:-1] &= in_word
    offsets = np.searchsorted(np.flatnonzero(is_start[:-1]), text_offsets)
    starts = np.flatnonzero(is_start[:-1][in_word])
    del is_start
    word_bytes = chunk[in_word]
    return arrays.binary_array(word_bytes, np.append(starts, len(word_bytes))), offsets

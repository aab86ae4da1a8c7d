"""Byte-pair encoding and decoding that matches the ``tokenizers`` library, with merges vectorized in NumPy.

The symbols of many words are stored in one flat array. In each iteration, every word merges its lowest-ranked pair, and
newly formed pairs are looked up by binary search over the sorted pair keys. A word is done once no merge rule applies.
A word much longer than any token merges several pairs per iteration: those whose rank is a local minimum.
Only the normalizer and the pre-tokenization pattern come from the library, as they depend on its Unicode tables.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit
from tokenizers import Tokenizer

from tomekin.llm import arrays, segments, tasks
from tomekin.llm.frames import sanitize_utf8, with_struct_fields

# Batched merging is cheap, so each worker's segment cache is limited to 32 MB.
SLOT_BITS, KNOWN_IDS = 19, 2**22

_NO_MERGE = np.iinfo(np.int32).max
# A byte-level vocabulary maps these bytes to the same code points, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)


def encode(
    docs: DataFrame, tokenizer_file: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` columns, without adding special tokens, truncating or padding.

    With ``packed``, the ids are a binary value of little-endian uint32s instead of an array. With ``decoded``, the
    same pass also adds the output of ``decode``. Rows are encoded independently with no shuffle, so document ids and
    duplicates have no effect. Null text is treated as empty and yields no tokens. Text of any length is fully encoded,
    in chunks. Empty input returns an empty DataFrame.
    """
    definition = _read_definition(docs.sparkSession, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        model = _load_model(definition.value)
        ids, offsets = model.encoder.encode(batch["text"])
        columns = {
            "n_tokens": np.diff(offsets),
            "token_ids": segments.id_column(ids, offsets, packed),
        }
        return columns | {"decoded": model.decode(ids, offsets)} if decoded else columns

    schema = (
        f"n_tokens long, token_ids {segments.id_type(packed)}"
        + ", decoded string" * decoded
    )
    return with_struct_fields(
        docs, tasks.map_texts(docs.sparkSession, encode_batch, schema, sanitize_utf8())
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    definition = _read_definition(encoded_df.sparkSession, tokenizer_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        model, texts = _load_model(definition.value), []
        for chunk in tasks.slice_by_weight(
            batch, batch["ids"].value_lengths().to_numpy(), tasks.SLICE_BYTES // 4
        ):
            offsets = arrays.lengths_to_offsets(chunk["ids"].value_lengths().to_numpy())
            texts.append(
                model.decode(chunk["ids"].flatten().fill_null(-1).to_numpy(), offsets)
            )
        return {"decoded": pa.concat_arrays(texts)}

    ids = coalesce("token_ids", array())
    decoded = tasks.map_texts(
        encoded_df.sparkSession, decode_batch, "decoded string", lit(""), ids=ids
    )
    return with_struct_fields(encoded_df, decoded)


class MergeTable:
    """BPE merge rules in rank order, each given as the ids of its left, right and merged tokens."""

    def __init__(self, merges: np.ndarray):
        left, right, self._products = merges.astype(np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.lexsort((-np.arange(len(keys)), keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        # Merging all occurrences of a pair in one iteration is safe only if no merge can create a higher-priority pair.
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._products, np.arange(len(keys)))
        self._all_at_once = bool(
            (
                np.maximum(creation_ranks[left], creation_ranks[right])
                < np.arange(len(keys))
            ).all()
        )
        token_lengths = [1] * len(creation_ranks)
        for left_id, right_id, merged_id in (
            merges.reshape(-1, 3).tolist() if self._all_at_once else ()
        ):
            token_lengths[merged_id] = max(
                token_lengths[merged_id],
                token_lengths[left_id] + token_lengths[right_id],
            )
        self._longest_token = max(token_lengths)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to non-empty words of the given ``lengths``. Return the tokens in order and their word ids."""
        symbols = symbols.astype(np.int32)
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))
        tokens = [symbols[:0]]
        token_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            tokens.append(symbols[~is_active])
            token_word_ids.append(word_ids[~is_active])

            if self._all_at_once:
                merge_positions = self._certain_pairs(ranks, word_ids)
            else:
                positions = np.flatnonzero(is_active & (ranks == min_ranks))
                merge_positions = positions[
                    np.diff(word_ids[positions], prepend=-1) != 0
                ]
            symbols[merge_positions] = self._products[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._rank_pairs(
                symbols, word_ids, stale_positions
            )
        token_word_ids = np.concatenate(token_word_ids)
        order = np.argsort(token_word_ids, kind="stable")
        return np.concatenate(tokens)[order], token_word_ids[order]

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        indices = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[indices] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (positions < next_pos)
        )
        return np.where(is_merge, self._ranks[indices], _NO_MERGE)

    def _certain_pairs(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions that are safe to merge: pairs with no lower rank within a token's length in their word.

        Any token that consumed one of their symbols first would have to grow from such a lower-ranked pair. For
        overlapping pairs, as in ``aaa``, alternate pairs are merged from the left once the first one is safe.
        """
        is_block_start = np.append(True, word_ids[1:] != word_ids[:-1])
        is_block_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, starts)
        same_word = np.diff(word_ids[starts]) == 0
        prev_min = np.append(_NO_MERGE, np.where(same_word, block_min[:-1], _NO_MERGE))
        next_min = np.append(np.where(same_word, block_min[1:], _NO_MERGE), _NO_MERGE)
        local_min = np.repeat(
            np.minimum.reduce([prev_min, block_min, next_min]),
            np.diff(starts, append=len(word_ids)),
        )

        positions = np.flatnonzero((ranks == local_min) & (ranks != _NO_MERGE))
        run_start = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        return positions[
            ((positions - run_start) % 2 == 0)
            & (ranks[run_start - 1] != ranks[positions])
        ]


class _BpeModel:
    """An array-backed BPE model built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64))
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(_CHAR_TO_BYTE) + 1), np.int32
        )
        for code in _CHAR_TO_BYTE:
            self._inner_ids[code], self._final_ids[code] = (
                vocabulary[chr(code)],
                vocabulary[chr(code) + suffix],
            )

        self._split = segments.WordSplitter(Tokenizer.from_str(definition)).split
        self.encoder = segments.SegmentEncoder(
            self._encode_segments, SLOT_BITS, KNOWN_IDS
        )

        self._joins_bytes = config["decoder"] is not None
        tokens = {token_id: token for token, token_id in vocabulary.items()}
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 2)
            ]
        )
        self._lengths = np.array(
            [len(tokens.get(i, "")) for i in range(max(tokens) + 1)], np.int32
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join tokens with spaces or, with a byte-level decoder, concatenate their bytes and replace invalid UTF-8."""
        unknown_id = len(self._spellings) - 1
        arrays.release_memory_if_large(ids.nbytes)
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        arrays.release_memory_if_large(ids.nbytes)
        if token_bytes.null_count:
            offsets = arrays.lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        texts = pc.binary_join(
            arrays.list_array(token_bytes, offsets), b"" if self._joins_bytes else b" "
        )
        if self._joins_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        return texts.view(pa.string())

    def _encode_segments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments. Special tokens and very long words get a one-symbol placeholder, replaced after merging."""
        words, word_offsets = [], [0]
        for text in texts:
            words += self._split(text)
            word_offsets.append(len(words))
        replacements = {
            position: (
                [word]
                if isinstance(word, int)
                else segments.merge_in_windows(word, self._merge_window)
            )
            for position, word in enumerate(words)
            if isinstance(word, int) or len(word) > segments.LONG_WORD
        }
        for position in replacements:
            words[position] = "!"
        tokens, word_ids = self._merge_words(words)
        counts = np.bincount(word_ids, minlength=len(words))
        prefix, *placeholder_chunks = np.split(
            tokens, np.searchsorted(word_ids, list(replacements))
        )
        parts = [
            part
            for ids, chunk in zip(replacements.values(), placeholder_chunks)
            for part in (ids, chunk[1:])
        ]
        counts[list(replacements)] = [len(ids) for ids in replacements.values()]
        return (
            np.concatenate([prefix, *parts], dtype=np.int32),
            arrays.lengths_to_offsets(counts)[word_offsets],
        )

    def _merge_window(self, window: str) -> tuple[np.ndarray, np.ndarray]:
        tokens, _ = self._merge_words([window])
        return tokens, self._lengths[tokens]

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        last_positions = np.cumsum(lengths) - 1
        symbols = self._inner_ids[code_points]
        symbols[last_positions] = self._final_ids[code_points[last_positions]]
        return self._merges.apply(symbols, lengths)


@tasks.kept_while_used
def _load_model(definition: str) -> _BpeModel:
    return _BpeModel(definition)


def _token_to_bytes(token: str) -> bytes:
    byte_values = [_CHAR_TO_BYTE.get(ord(character)) for character in token]
    return token.encode() if None in byte_values else bytes(byte_values)


def _read_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    definition = segments.read_definition(spark, tokenizer_file)
    config = json.loads(definition.value)
    if config["model"].get("continuing_subword_prefix") or config["model"].get(
        "ignore_merges"
    ):
        raise ValueError(
            f"{tokenizer_file} marks word continuations or skips merges, which is not supported."
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"{tokenizer_file} has a decoder that is not byte-level.")
    return definition

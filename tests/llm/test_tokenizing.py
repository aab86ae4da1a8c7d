"""Tests for encoding, decoding and token counting against the ``tokenizers`` library run on unsplit texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_DOCS, EDGE_CASE_TEXTS, collect, frame, prose
from tests.llm.plain import BYTE_BPE, WORD_BPE, encode_text, library
from tests.support.compare import assert_rows
from tomekin.llm import bpe, segments
from tomekin.llm.queries import resolve_tokenizer_path
from tomekin.llm.token_counts import count_tokens

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\u00a0\u3000\u0085.,!'sAa1é\u0301Σ漢😀",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)
parametrize_tokenizers = pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])


@cache
def encoder_for(name: str) -> segments.SegmentEncoder:
    return segments.library_encoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    )


@parametrize_tokenizers
def test_encode_and_decode_match_library(spark, name):
    docs = [
        *EDGE_CASE_DOCS,
        (30, prose(30, 30_000).replace(" ", "").replace(".", "")),
        (31, "a" * 50_001),
    ]
    encoded_df = bpe.encode(
        frame(spark, docs).withColumn("Token_Ids", lit("old")),
        resolve_tokenizer_path(name),
    )
    actual = collect(
        bpe.decode(encoded_df, resolve_tokenizer_path(name)),
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded",
    )
    expected = [(doc_id, encode_text(text, name)) for doc_id, text in docs]
    assert_rows(
        actual,
        [
            (n, len(ids), ids, library(name).decode(ids, skip_special_tokens=False))
            for n, ids in expected
        ],
    )


@parametrize_tokenizers
def test_decode_handles_invalid_token_sequences(spark, name):
    rows = [[], [127], [158, 224, 64], [64, 10**6, None, -5, 65], None]
    encoded_df = spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, token_ids array<int>"
    )
    positive_ids = [
        [token for token in row or [] if token and token > 0] for row in rows
    ]
    expected = enumerate(
        library(name).decode_batch(positive_ids, skip_special_tokens=False)
    )
    assert_rows(
        bpe.decode(encoded_df, resolve_tokenizer_path(name)).select(
            "doc_id", "decoded"
        ),
        expected,
    )


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(edge_case_texts)
def test_splitting_at_stable_boundaries_preserves_tokens(name, text):
    data = text.encode()
    boundaries = [
        0,
        *np.flatnonzero(segments.find_stable_boundaries(np.frombuffer(data, np.uint8))),
        len(data),
    ]
    parts = [
        encode_text(data[start:end].decode(), name)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert sum(parts, []) == encode_text(text, name)
    assert encoder_for(name).encode(pa.array([text]))[0].tolist() == encode_text(
        text, name
    )


@parametrize_tokenizers
def test_unicode_characters_within_words_match_library(name):
    text = "".join(
        f" A{char}\n{char}b {char}.! a{char}  " for char in map(chr, range(0x3100))
    )
    assert encoder_for(name).encode(pa.array([text]))[0].tolist() == encode_text(
        text, name
    )


def test_encoder_output_is_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(segments, "SLOT_BITS", 6)
    monkeypatch.setattr(segments, "KNOWN_IDS", 1500)
    encoder = segments.library_encoder.__wrapped__(
        Path(resolve_tokenizer_path(BYTE_BPE)).read_text("utf-8")
    )
    for seed in range(12):
        texts = [
            prose(seed, 200),
            "",
            EDGE_CASE_TEXTS[seed] or "",
            prose(seed // 2, 50),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_text(text, BYTE_BPE) for text in texts
        ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=8, unique=True),
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=6),
)
def test_batched_merges_match_sequential_merges(pairs, words):
    def apply_merges(word: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], 3 + rank, *word[pos + 2 :]]
        return word

    table = bpe.MergeTable(
        np.array([(*pair, 3 + rank) for rank, pair in enumerate(pairs)], np.int64)
    )
    tokens, word_ids = table.apply(
        np.array(sum(words, []), np.int32),
        np.array([len(word) for word in words], np.int64),
    )
    assert [tokens[word_ids == i].tolist() for i in range(len(words))] == [
        apply_merges(word) for word in words
    ]


@pytest.mark.parametrize("seed", range(60))
def test_long_word_merges_match_rank_order_merging(seed):
    rng, pairs = np.random.default_rng(seed), []
    while len(pairs) < 2 + seed % 7:
        if (pair := tuple(rng.integers(3 + len(pairs), size=2).tolist())) not in pairs:
            pairs.append(pair)
    words = [
        np.repeat(rng.integers(3, size=runs), rng.choice([1, 1, 1, 2, 3, 41], runs))
        for runs in (1, 300, 2, 90)
    ]
    expected = ["".join(map(chr, word)) for word in words]
    for rank, (left, right) in enumerate(pairs):
        expected = [
            word.replace(chr(left) + chr(right), chr(3 + rank)) for word in expected
        ]

    table = bpe.MergeTable(
        np.array([(*pair, 3 + rank) for rank, pair in enumerate(pairs)])
    )
    tokens, word_ids = table.apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert [
        "".join(map(chr, tokens[word_ids == i])) for i in range(len(words))
    ] == expected


@pytest.mark.parametrize(
    "name, chunk_chars, overlap",
    [(BYTE_BPE, 16_384, 128), (BYTE_BPE, 24, 6), (WORD_BPE, 40, 20)],
)
def test_chunked_token_counts_match_full_text_counts(spark, name, chunk_chars, overlap):
    # These documents have no stable boundary within the chunk overlap, so the overlap must be widened.
    unaligned = [
        (40, "ab" * (chunk_chars + overlap)),
        (41, "x" + " " * (chunk_chars + 3 * overlap) + prose(41, 3000)),
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *unaligned,
        (42, " ".join(filter(None, EDGE_CASE_TEXTS)) * 50),
    ]
    df = frame(spark, docs).withColumn("n_tokens", lit("old"))
    counts_df = count_tokens(df, resolve_tokenizer_path(name), chunk_chars, overlap)
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(text, name)))
        for doc_id, text in docs
    ]
    assert_rows(collect(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        {"pre_tokenizer": None},
    ],
)
def test_rejects_tokenizer_without_known_boundaries(spark, tmp_path, change):
    tokenizer_path = tmp_path / "other.json"
    tokenizer_path.write_text(
        json.dumps(
            json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text()) | change
        )
    )
    with pytest.raises(ValueError, match="boundaries"):
        count_tokens(frame(spark, []), str(tokenizer_path))

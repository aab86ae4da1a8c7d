"""Tests for the range coder and token files: lossless round trips, compression ratio and corruption detection."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_DOCS, frame, prose
from tests.llm.plain import WORD_BPE, encode_text
from tests.support.compare import assert_rows
from tomekin.llm import range_coder
from tomekin.llm.queries import resolve_tokenizer_path
from tomekin.llm.range_coder import BLOCK_IDS, CorruptDataError, compress, decompress
from tomekin.llm.token_files import read_token_files, write_token_files


def bits_per_id(ids: np.ndarray) -> float:
    data = compress(ids)
    np.testing.assert_array_equal(decompress(data), ids)
    return 8 * len(data) / len(ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 200_000), max_size=200))
def test_arbitrary_ids_round_trip(ids):
    assert decompress(compress(np.array(ids, np.int32))).tolist() == ids


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert (
        bits_per_id(rng.choice(200, BLOCK_IDS, p=[0.45, 0.45, *[0.1 / 198] * 198]))
        < 3.5
    )
    assert bits_per_id(np.resize(rng.permutation(64), BLOCK_IDS)) < 1
    # Every ID is followed by every other ID, so predicting the next one requires an order-2 context.
    all_pairs = [
        token
        for first in range(8)
        for second in range(first, 8)
        for token in sorted({first, second})
    ]
    assert bits_per_id(np.resize(all_pairs, BLOCK_IDS)) < 1
    assert bits_per_id(rng.integers(0, 50_000, BLOCK_IDS + 1)) < 22


def test_blocks_are_coded_independently(monkeypatch):
    ids = np.array(encode_text(prose(1, 6000), WORD_BPE)[: 2 * BLOCK_IDS + 100])
    blocks = [
        compress(ids[start : start + BLOCK_IDS])
        for start in range(0, len(ids), BLOCK_IDS)
    ]
    assert compress(ids).startswith(blocks[0] + blocks[1])
    monkeypatch.setattr(range_coder, "LANES", 2)
    np.testing.assert_array_equal(
        decompress(blocks[2] + blocks[0] + blocks[1]), np.roll(ids, 100)
    )


def test_corrupt_block_never_decodes_to_wrong_ids():
    ids = encode_text(prose(2, 30), WORD_BPE)
    data, n_detected = compress(np.array(ids)), 0
    for pos in range(len(data)):
        try:
            assert (
                decompress(
                    data[:pos] + bytes([data[pos] ^ 0x10]) + data[pos + 1 :]
                ).tolist()
                == ids
            )
        except CorruptDataError:
            n_detected += 1
    assert n_detected >= len(data) - 8
    with pytest.raises(CorruptDataError):
        decompress(data[:-1])


def test_token_files_round_trip_in_order_and_detect_corruption(spark, output):
    manifest = write_token_files(
        frame(spark, EDGE_CASE_DOCS), output, resolve_tokenizer_path(WORD_BPE), end_id=1
    ).collect()
    rows = sorted(read_token_files(spark, output).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*encode_text(text, WORD_BPE), 1]) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows([(row.doc_id, row.token_ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(n for n, _ in EDGE_CASE_DOCS if n is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    assert len(manifest) > 1 and sum(entry.n_docs for entry in manifest) == len(
        EDGE_CASE_DOCS
    )

    Path(output, manifest[0].file_name).write_bytes(b"")
    with pytest.raises(PythonException, match="as many ids as the manifest"):
        read_token_files(spark, output).collect()

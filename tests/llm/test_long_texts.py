"""Tests for very long texts: chunking does not affect results and keeps workers within their memory limit."""

import random
import re
import subprocess
import sys
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect, frame, prose
from tests.support.compare import assert_rows
from tomekin.llm import arrays, bpe, segments, simhash, text_statistics
from tomekin.llm.queries import resolve_tokenizer_path
from tomekin.llm.suffix_dedup import remove_repeated_substrings
from tomekin.llm.words import LETTER_RUNS, LINES, Words

WORKER_MB = 400
STEPS = [
    "suffix screen",
    "quality",
    "fingerprint",
    "round trip",
    "token file",
    "terms",
    "language",
    "200 languages",
]
TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    prose(1, 300),
    "\n".join([prose(2, 40), prose(3, 7), prose(2, 40), prose(3, 7)]),
    "a b " * 100,
    "a" * 500,
    " " * 100 + "far" + " " * 100 + "apart" + " " * 100,
    "".join(random.Random(0).choices("etaoinshré", k=3000)),
    prose(4, 400).replace(" ", "").replace(".", ""),
    "",
]


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(arrays, "PIECE_BYTES", 7)
    monkeypatch.setattr(text_statistics, "PHRASES_AT_A_TIME", 11)
    monkeypatch.setattr(segments, "LONG_WORD", 4)


@pytest.mark.usefixtures("tiny_pieces")
def test_terms_statistics_and_fingerprints_are_independent_of_chunk_size():
    terms = Words.of(pa.array(TEXTS), LETTER_RUNS)
    actual = [
        terms.distinct.take(terms.ids[start:end]).to_pylist()
        for start, end in pairwise(terms.offsets)
    ]
    assert actual == [plain.terms(text) for text in TEXTS]

    words = Words.of(pa.array(TEXTS))
    stats = text_statistics.compute_statistics(pa.array(TEXTS), words, words.tally())
    assert list(zip(*stats.values())) == [
        plain.base_statistics(text)[:-1] for text in TEXTS
    ]
    fingerprints = [
        int(simhash._fingerprint(text.encode(), 3)) % 2**64 for text in TEXTS
    ]
    assert fingerprints == list(map(plain.fingerprint, TEXTS))


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("name", [plain.BYTE_BPE, plain.WORD_BPE])
def test_tokens_are_independent_of_chunk_and_window_size(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    for encoder in (
        bpe._BpeModel(tokenizer_json).encoder,
        segments.library_encoder.__wrapped__(tokenizer_json),
    ):
        ids, offsets = encoder.encode(pa.array(TEXTS))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            plain.encode_text(t, name) for t in TEXTS
        ]


def test_long_periodic_runs_are_removed_exactly(spark):
    head, tail = prose(1, 100), prose(2, 100)
    docs = [(1, head + "\t" * 3_000_000 + tail), (2, "xyz" * 500_000), (3, "\t" * 399)]
    expected = [(1, 3_000_000, head + tail), (2, 1_500_000, ""), (3, 0, "\t" * 399)]
    assert_rows(
        collect(
            remove_repeated_substrings(frame(spark, docs)),
            "doc_id",
            "n_removed",
            "kept_text",
        ),
        expected,
    )


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak from /proc")
@pytest.mark.parametrize("kind", ["prose", "one letter"])
def test_20_mb_text_stays_within_worker_memory_limit(tmp_path, kind):
    page = prose(0, 20_000)
    pages = (
        re.sub("ka|ru", f"{chr(97 + i % 26)}o{chr(97 + i // 26)}", page)
        for i in range(200)
    )
    (tmp_path / "text").write_text(
        " ".join(pages)[:20_000_000] if kind == "prose" else "a" * 20_000_000
    )

    def measure_peak_mb(step: str) -> int:
        command = [
            sys.executable,
            "-m",
            "tests.llm.long_text_work",
            step,
            tmp_path / "text",
        ]
        return int(subprocess.check_output(command, cwd=Path(__file__).parents[2]))

    with ThreadPoolExecutor(4) as pool:
        peak_mb_by_step = dict(zip(STEPS, pool.map(measure_peak_mb, STEPS)))
    assert max(peak_mb_by_step.values()) <= WORKER_MB, peak_mb_by_step


def test_splitting_a_long_line_has_bounded_memory_overhead():
    line = "a" * 10_000_000
    texts = pa.array([f"b\n{line}\nb"])
    tracemalloc.start()
    lines = Words.of(texts, LINES)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * len(line)
    assert lines.distinct.take(lines.ids).to_pylist() == ["b", line, "b"]

"""Script that runs one worker step on a 20 MB text and prints its peak memory usage in MB."""

import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tests.llm.plain import WORD_BPE
from tomekin.llm import (
    bpe,
    language_id,
    quality,
    simhash,
    suffix_dedup,
    term_counts,
    token_files,
)
from tomekin.llm.queries import resolve_tokenizer_path


def run_step(step: str, text: pa.StringArray) -> None:
    columns = {
        "doc_id": [1],
        "id_hash": [1],
        "text_hash": [1],
        "lang": ["xx"],
        "weight": [1.0],
        "words": [None],
    }
    batch = pa.record_batch({"text": text, **columns})
    read_tokenizer_json = partial(
        Path(resolve_tokenizer_path(WORD_BPE)).read_text, encoding="utf-8"
    )
    match step:
        case "suffix screen":
            assert (
                sum(
                    output_batch.num_rows
                    for output_batch in suffix_dedup._group_by_minimizer([batch], 400)
                )
                < 10**6
            )
        case "quality":
            pooled_stats = {
                "char_shares": [0.1] * 10,
                "word_shares": [0.1],
                "words": ["the"],
                "ranks": [0],
            }
            list(quality._sum_frequencies([batch], quality.QualityRules()))
            quality._score_batch(batch, quality.QualityRules(), pooled_stats)
        case "fingerprint":
            simhash._fingerprint(text.cast(pa.binary())[0].as_py(), 3)
        case "round trip":
            model = bpe._load_model(read_tokenizer_json())
            model.decode(*model.encoder.encode(text))
        case "token file":
            list(
                token_files._frames(
                    [batch], SimpleNamespace(value=read_tokenizer_json()), 1
                )
            )
        case "terms":
            list(term_counts._count_documents([batch]))
        case "language":
            model = language_id.LanguageModel(
                list("abcd"), np.zeros((2**18, 4), np.float32)
            )
            language_id._predict(batch, SimpleNamespace(value=model), 8.0)
        case "200 languages":
            model = language_id.LanguageModel(
                list(map(str, range(200))), np.zeros((2**15, 200), np.float32)
            )
            language_id._predict(batch, SimpleNamespace(value=model), 8.0)


if __name__ == "__main__":
    run_step(sys.argv[1], pa.array([Path(sys.argv[2]).read_text()]))
    print(
        int(Path("/proc/self/status").read_text().partition("VmHWM:")[2].split()[0])
        // 1024
    )

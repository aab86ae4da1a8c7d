"""Test language identification on synthetic languages, mixtures and held-out data, and against exhaustive search."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS_WITH_LANG_SCHEMA,
    EDGE_CASE_DOCS,
    collect,
    frame,
    read,
)
from tests.support.compare import collect_sorted_rows
from tomekin.llm import language_id, queries
from tomekin.llm.language_id import (
    Evidence,
    LanguageModel,
    fit_languages,
    identify_languages,
    select_mixtures,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa".split(),
    "bb": "sch ung ei ber tz ka".split(),
    "cc": "до ра жи ус ме".split(),
}


def make_sentence(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
            for _ in range(n_words)
        )
        + ". "
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a third of the rows are duplicates of one mislabeled text."""
    rows = [
        (seed, make_sentence(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(100, 300)
    ]
    rows += [(1, make_sentence("aa", 8), "bb")] * 300 + [
        (2, None, "aa"),
        (3, "1 2 3", "wordless"),
        (4, "qqq", None),
    ]
    return fit_languages(frame(spark, rows, DOCUMENTS_WITH_LANG_SCHEMA))


def test_identifies_languages_and_shares_in_mixed_texts(spark, model):
    mixtures = [
        {"aa": 8},
        {"bb": 50},
        {"cc": 70, "aa": 30},
        {"bb": 50, "aa": 30, "cc": 20},
    ]
    mixtures.append({"aa": 100_000, "cc": 300_000})
    texts = [
        "".join(make_sentence(lang, n) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    texts += [
        make_sentence("cc", 30).upper(),
        make_sentence("aa", 99) + make_sentence("cc", 1),
    ]
    predictions_df = identify_languages(frame(spark, list(enumerate(texts))), model)
    rows = sorted(
        collect(predictions_df, "doc_id", "lang_pred", "score", "lang_shares")
    )
    for (_, predicted, score, shares), mixture in zip(
        rows, [*mixtures, {"cc": 1}, {"aa": 1}], strict=True
    ):
        expected = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert {share["lang"]: share["share"] for share in shares} == pytest.approx(
            expected, abs=0.03
        )
        assert predicted == shares[0]["lang"] == max(mixture, key=mixture.get)
        assert score == pytest.approx(expected[predicted], abs=0.03)


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    docs = [*EDGE_CASE_DOCS, (30, "12 + 3 = 15 😀 ½ …"), (31, "字")]
    predictions_df = identify_languages(
        frame(spark, docs).withColumn("Score", lit("old")), model
    )
    rows = collect(predictions_df, "text", "lang_pred", "score")
    assert model.languages == list(SYLLABLES) and len(rows) == len(docs)
    for text, predicted, score in rows:
        if any(map(str.isalpha, text or "")):
            assert predicted in SYLLABLES and 0 < score <= 1
        else:
            assert (predicted, score) == ("und", 0)
    assert [score < 0.5 for text, _, score in rows if text == "字"] == [True]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = frame(spark, [(1, "some words", None)], DOCUMENTS_WITH_LANG_SCHEMA)
    assert collect(
        identify_languages(docs_df, fit_languages(docs_df)), "lang_pred", "score"
    ) == [("und", 0)]


def test_reloaded_model_streaming_predictions_match_batch(spark, model, tmp_path):
    model_path, input_path, output_path = (
        str(tmp_path / name) for name in ("model", "arrivals", "judged")
    )
    model.save(spark, model_path)
    loaded_model = LanguageModel.load(spark, model_path)
    assert loaded_model.languages == model.languages and np.array_equal(
        loaded_model.log_likelihoods, model.log_likelihoods
    )

    docs_df = frame(
        spark, [(1, make_sentence("bb", 40) + make_sentence("cc", 60)), (2, None)]
    ).select("doc_id", "text")
    docs_df.write.parquet(input_path)
    stream_writer = identify_languages(
        spark.readStream.schema(docs_df.schema).parquet(input_path), loaded_model
    ).writeStream
    stream_writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        identify_languages(docs_df, model)
    )


def test_load_accepts_empty_model_and_rejects_oversized_model(
    spark, model, tmp_path, monkeypatch
):
    LanguageModel([], np.zeros((1024, 0), np.float32)).save(
        spark, str(tmp_path / "empty")
    )
    model.save(spark, str(tmp_path / "large"))
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 2**20)
    assert LanguageModel.load(spark, str(tmp_path / "empty")).languages == []
    with pytest.raises(ValueError, match="has over"):
        LanguageModel.load(spark, str(tmp_path / "large"))


def test_likelihoods_are_independent_of_chunk_size(model, monkeypatch):
    words = pa.array(
        (make_sentence("aa", 20) + make_sentence("cc", 20) + "ka" * 50).split()
    )
    expected = model.likelihoods(words)
    monkeypatch.setattr(language_id, "CELLS_AT_A_TIME", 1)
    np.testing.assert_allclose(model.likelihoods(words), expected, rtol=1e-6)


@pytest.mark.parametrize("cells", [2**17, 100], ids=["at once", "in portions"])
def test_greedy_selection_matches_exhaustive_search(monkeypatch, cells):
    monkeypatch.setattr(language_id, "CELLS_AT_A_TIME", cells)
    rng = np.random.default_rng(0)
    doc_likelihoods = []
    for _ in range(40):
        word_langs = rng.choice(4, size=rng.integers(1, 80), p=rng.dirichlet([0.4] * 4))
        doc_likelihoods.append(
            np.where(
                np.arange(4)[:, None] == word_langs,
                1,
                rng.uniform(0.001, 0.01, (4, len(word_langs))),
            )
        )
    lengths = np.array([likelihoods.shape[1] for likelihoods in doc_likelihoods])
    evidence = Evidence(
        np.hstack(doc_likelihoods),
        np.arange(lengths.sum()),
        np.ones(lengths.sum()),
        lengths,
    )
    shares, _ = select_mixtures(evidence, penalty=8)
    for actual_shares, likelihoods in zip(shares.T, doc_likelihoods):
        subsets = [
            list(subset)
            for size in range(1, 5)
            for subset in combinations(range(4), size)
        ]
        fits = [(*plain.fit_mixture(likelihoods[subset]), subset) for subset in subsets]
        best_shares, _, best_subset = max(
            fits,
            key=lambda fit: fit[1]
            - len(fit[2]) * (8 + np.log(likelihoods.shape[1]) / 2),
        )
        assert np.flatnonzero(actual_shares).tolist() == best_subset and actual_shares[
            best_subset
        ] == pytest.approx(best_shares, abs=1e-3)


@pytest.mark.parametrize(
    "cells",
    [2**17, 600, 1],
    ids=["side by side", "in kept portions", "fetched for each step"],
)
def test_fit_with_many_languages_is_independent_of_other_documents(monkeypatch, cells):
    monkeypatch.setattr(language_id, "CELLS_AT_A_TIME", cells)
    rng = np.random.default_rng(0)
    lengths = np.array([1, 5, 6, 7, 49, 64, 65, 5])
    likelihoods = rng.uniform(0.001, 1, (30, 90)).astype(np.float16)
    lang_mask = rng.random((30, len(lengths))) < 0.5
    word_ids = rng.integers(90, size=lengths.sum())
    counts = rng.integers(1, 9, size=lengths.sum()).astype(float)
    evidence = Evidence(likelihoods, word_ids, counts, lengths)
    (shares, mixture_log_likelihoods), single_lang_log_likelihoods = (
        evidence.fit(lang_mask),
        evidence.alone(),
    )
    for doc_index, positions in enumerate(
        np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1])
    ):
        token_likelihoods = likelihoods[
            :, np.repeat(word_ids[positions], counts[positions].astype(int))
        ].astype(float)
        expected = lang_mask[:, doc_index] / lang_mask[:, doc_index].sum()
        for _ in range(language_id.EM_STEPS):
            joint = expected[:, None] * token_likelihoods
            expected = (joint / joint.sum(axis=0)).mean(axis=1)
        assert shares[:, doc_index] == pytest.approx(expected)
        assert mixture_log_likelihoods[doc_index] == pytest.approx(
            np.log(expected @ token_likelihoods).sum()
        )
        assert single_lang_log_likelihoods[:, doc_index] == pytest.approx(
            np.log(token_likelihoods).sum(axis=1)
        )


def test_held_out_accuracy_is_at_least_95_percent(spark, larger_tables):
    labels = {
        doc_id: lang
        for doc_id, _, lang in read(
            larger_tables, "documents", DOCUMENTS_WITH_LANG_SCHEMA
        )
    }
    predictions = (
        queries.document_languages(spark, larger_tables).where("held_out").collect()
    )
    assert (
        len(predictions) > 300
        and np.mean([row.lang_pred == labels[row.doc_id] for row in predictions])
        >= 0.95
    )

"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over the byte n-grams of words, which gives every word a likelihood in every
language. A document is a mixture of languages with unknown shares, estimated by expectation-maximisation (EM). Adding a
language always improves the fit slightly, so one is selected only if it raises the log-likelihood by more than a
penalty (after Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnotnull, lit, when

from tomekin.llm import arrays, tasks
from tomekin.llm.frames import sanitize_utf8, with_struct_fields
from tomekin.llm.term_counts import document_frequencies
from tomekin.llm.words import LETTER_RUNS, Words
from tomekin.sources.scratch import measure

UNDETERMINED = "und"
# Maximum n-gram length in bytes. N-grams are hashed into 2**18 buckets, or fewer if the model would be too large.
LONGEST_GRAM = 4
BUCKET_BITS, FEWEST_BUCKET_BITS = 18, 10
MAX_MODEL_BYTES = 32 * 2**20
# Smoothing weight of the mean distribution over all languages, so that an unseen n-gram favours no language.
SHARED_WEIGHT = 0.01
# Floor on a word's likelihood relative to its most likely language, since any word may be a name or a loanword.
LEAST_LIKELIHOOD = 1e-3
EM_STEPS = 12
# Approximate number of likelihoods a task processes per chunk, regardless of the number of languages and words.
CELLS_AT_A_TIME = 2**17
# A document's likelihoods are cached across EM steps if they fit in this many chunks (32 MB).
KEPT_PORTIONS = 32

_GRAMS_AT_A_TIME = 2**16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREDICTION = "lang_pred string, score double, lang_shares array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and a matrix of log-likelihoods indexed by (n-gram bucket, language)."""

    languages: list[str]
    log_likelihoods: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load a model written by ``save``. A model over ``MAX_MODEL_BYTES`` is rejected before it is collected."""
        model_df = spark.read.parquet(location).select("lang", "log_likelihoods")
        if (
            4 * (model_df.agg(F.sum(array_size("log_likelihoods"))).first()[0] or 0)
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"The model at {location} has over {MAX_MODEL_BYTES} bytes."
            )
        table = model_df.toArrow().sort_by("lang")
        values = pc.list_flatten(table["log_likelihoods"]).to_numpy()
        by_language = values.reshape(
            table.num_rows, len(values) // max(table.num_rows, 1)
        )
        return cls(table["lang"].to_pylist(), np.ascontiguousarray(by_language.T))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write a new Parquet table with one row per language, so batch and streaming jobs can skip refitting."""
        n_buckets, n_languages = self.log_likelihoods.shape
        by_language = arrays.list_array(
            self.log_likelihoods.T.ravel(), np.arange(n_languages + 1) * n_buckets
        )
        table = pa.table(
            {
                "lang": pa.array(self.languages, pa.string()),
                "log_likelihoods": by_language,
            }
        )
        spark.createDataFrame(table).write.parquet(location)

    def likelihoods(self, words: pa.StringArray) -> np.ndarray:
        """Return likelihoods indexed by (language, word), relative to each word's most likely language.

        Every byte starts an n-gram of each length, so log-likelihoods are divided by the number of lengths. This is the
        largest array for a long text, so it uses float16, which gives three digits down to ``LEAST_LIKELIHOOD``.
        """
        result = np.empty((len(self.languages), len(words)), np.float16, order="F")
        for chunk in _portions(len(words), len(self.languages)):
            log_liks = np.zeros((len(words[chunk]), len(self.languages)))
            for word_idx, buckets in iter_hashed_ngrams(
                words[chunk], len(self.log_likelihoods), chunk.stop - chunk.start
            ):
                starts = arrays.find_run_boundaries(word_idx)[:-1]
                log_liks[word_idx[starts]] += np.add.reduceat(
                    self.log_likelihoods.take(buckets, axis=0), starts, dtype=float
                )
            log_liks = np.ascontiguousarray(log_liks.T) / LONGEST_GRAM
            result[:, chunk] = np.maximum(
                np.exp(log_liks - log_liks.max(axis=0)), LEAST_LIKELIHOOD
            )
        return result


class Evidence(NamedTuple):
    """Each document's distinct ``words`` and their ``counts``, flattened, with ``lengths`` entries per document.

    ``likelihoods`` is indexed by (language, word) and stores each word once, however many documents contain it.
    """

    likelihoods: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def only(self, documents: np.ndarray) -> "Evidence":
        """Filter to the documents selected by a boolean mask."""
        word_mask = np.repeat(documents, self.lengths)
        return Evidence(
            self.likelihoods,
            self.words[word_mask],
            self.counts[word_mask],
            self.lengths[documents],
        )

    def alone(self) -> np.ndarray:
        """Return the monolingual log-likelihoods, indexed by (language, document)."""
        log_liks = np.empty((len(self.lengths), len(self.likelihoods)))
        for doc_idx, panel in self._panels():
            log_liks[doc_idx] = sum(
                (counts @ np.log(likelihoods))[:, 0] for counts, likelihoods in panel
            )
        return log_liks.T

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit mixtures over ``language_mask``. Return the shares by (language, document) and the log-likelihoods."""
        shares = (language_mask / language_mask.sum(axis=0)).T.copy()
        log_liks = np.empty(len(self.lengths))
        for doc_idx, panel in self._panels():
            shares[doc_idx], log_liks[doc_idx] = panel.fit(shares[doc_idx])
        return shares.T, log_liks

    def _panels(self) -> Iterator[tuple[np.ndarray, "_Panel"]]:
        """Batch documents by length, rounded up to two significant bits to limit both batch count and padding."""
        word_likelihoods = np.ascontiguousarray(self.likelihoods.T)
        starts = arrays.lengths_to_offsets(self.lengths)
        dropped_bits = np.maximum(np.frexp(self.lengths)[1] - 2, 0)
        widths = -(-self.lengths >> dropped_bits) << dropped_bits
        for width in np.unique(widths).tolist():
            same_width_idx, positions = np.flatnonzero(widths == width), np.arange(
                width
            )
            for doc_idx in (
                same_width_idx[chunk]
                for chunk in _portions(
                    len(same_width_idx), width * len(self.likelihoods)
                )
            ):
                is_word = positions < self.lengths[doc_idx, None]
                entry_idx = starts[doc_idx, None] + positions * is_word
                yield doc_idx, _Panel(
                    word_likelihoods,
                    self.words[entry_idx],
                    self.counts[entry_idx] * is_word,
                )


class _Panel:
    """A batch of documents, padded to the same length with zero-count words.

    Likelihoods are gathered once and cached, so each EM step is two matrix products. If a document is too long to
    cache, they are gathered again on every step, chunk by chunk.
    """

    def __init__(
        self, word_likelihoods: np.ndarray, words: np.ndarray, counts: np.ndarray
    ):
        self._by_word = word_likelihoods
        self._words = words
        self._counts = counts
        self._portions = list(_portions(words.shape[1], word_likelihoods.shape[1]))
        self._kept = (
            list(map(self._fetch, self._portions))
            if len(self._portions) <= KEPT_PORTIONS
            else []
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over chunks, each with a row of counts and a (word, language) likelihood matrix per document."""
        return iter(self._kept or map(self._fetch, self._portions))

    def fit(self, initial_shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the shares by (document, language) and each document's log-likelihood."""
        shares = initial_shares[:, None]
        for _ in range(EM_STEPS):
            shares = shares * sum(
                counts / _mixture_likelihoods(shares, likelihoods) @ likelihoods
                for counts, likelihoods in self
            )
            shares /= shares.sum(axis=2, keepdims=True)
        log_liks = sum(
            (counts * np.log(_mixture_likelihoods(shares, likelihoods))).sum(
                axis=(1, 2)
            )
            for counts, likelihoods in self
        )
        return shares[:, 0], log_liks

    def _fetch(self, chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        return self._counts[:, None, chunk], self._by_word.take(
            self._words[:, chunk], axis=0
        ).astype(float)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language model on all rows with a ``text`` and a non-null ``lang``.

    Each word is weighted by the integer square root of its document frequency in the language, so neither a long text
    nor many duplicates can dominate. Languages whose texts contain no words are omitted.
    """
    texts = docs.where(isnotnull("lang")).select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8().alias("text")
    )
    labels = measure(texts.select("lang").distinct())
    bits = min(
        BUCKET_BITS, (MAX_MODEL_BYTES // (4 * max(labels.rows, 1))).bit_length() - 1
    )
    if bits < FEWEST_BUCKET_BITS:
        raise ValueError(
            f"{labels.rows} languages do not fit a model of {MAX_MODEL_BYTES} bytes."
        )
    languages = sorted(lang for (lang,) in labels.frame.collect())

    count_ngrams = partial(_count_ngrams, languages=languages, n_buckets=2**bits)
    partial_counts = tasks.map_batches(
        document_frequencies(texts), count_ngrams, "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((2**bits, len(languages)), np.float32)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(axis=0, dtype=float).astype(np.float32)
    language_probs = counts.compress(totals > 0, axis=1) / totals[totals > 0]
    background_probs = (language_probs.sum(axis=1, keepdims=True) + 2.0**-bits) / (
        language_probs.shape[1] + 1
    )
    fitted_languages = [lang for lang, total in zip(languages, totals) if total]
    return LanguageModel(
        fitted_languages,
        np.log((1 - SHARED_WEIGHT) * language_probs + SHARED_WEIGHT * background_probs),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` columns, computed from ``text`` only.

    ``lang_shares`` lists the document's languages and their shares of its words, sorted by descending share with ties
    broken alphabetically. Each additional language must raise the log-likelihood by ``penalty`` plus half the log of
    the word count. ``lang_pred`` is the top language. ``score``, from 0 to 1, is its share times the probability of the
    selected set against each other language alone, so it is low for both mixed and ambiguous texts.

    A text that is null or has no letters gets 'und', a score of 0 and no shares, as do all texts if the model has no
    languages. Rows, including duplicates, are scored independently without a shuffle, so ``docs`` may be a streaming
    DataFrame. Texts are never truncated and are scored from the counts of their distinct words; each distinct word
    takes two bytes of worker memory per language. Empty input gives empty output.
    """
    spark = docs.sparkSession
    predict = partial(
        _predict, model=spark.sparkContext.broadcast(model), penalty=penalty
    )
    text = when(
        sanitize_utf8().rlike(r"\p{L}") & lit(bool(model.languages)), sanitize_utf8()
    ).otherwise("")
    return with_struct_fields(docs, tasks.map_texts(spark, predict, _PREDICTION, text))


def select_mixtures(
    evidence: Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages. Return the shares by (language, document) and each selection's probability.

    Greedy forward selection starts from the best single language and adds the one with the next largest share in the
    full mixture, as long as the gain exceeds the penalty. The full mixture's log-likelihood is an upper bound for any
    subset, which lets most documents skip fitting a candidate.
    """
    monolingual_log_liks = evidence.alone()
    penalties = (
        penalty
        + np.log(
            np.add.reduceat(
                evidence.counts, arrays.lengths_to_offsets(evidence.lengths)[:-1]
            )
        )
        / 2
    )
    full_shares, upper_bounds = evidence.fit(np.ones_like(monolingual_log_liks))
    selected = np.arange(len(monolingual_log_liks))[
        :, None
    ] == monolingual_log_liks.round(6).argmax(axis=0)
    shares = selected.astype(float)
    log_liks = monolingual_log_liks.max(axis=0)
    is_active = True
    while (
        is_active := is_active
        & (upper_bounds - log_liks > penalties)
        & ~selected.all(axis=0)
    ).any():
        doc_idx = np.flatnonzero(is_active)
        candidate = selected[:, doc_idx]
        candidate[
            np.where(candidate, -1, full_shares[:, doc_idx]).argmax(axis=0),
            np.arange(len(doc_idx)),
        ] = True
        candidate_shares, candidate_log_liks = evidence.only(is_active).fit(candidate)
        accepted = is_active[doc_idx] = (
            candidate_log_liks - log_liks[doc_idx] > penalties[doc_idx]
        )
        selected[:, is_active], shares[:, is_active], log_liks[is_active] = (
            candidate[:, accepted],
            candidate_shares[:, accepted],
            candidate_log_liks[accepted],
        )

    odds = np.exp(
        monolingual_log_liks - (log_liks - penalties * (selected.sum(axis=0) - 1))
    )
    odds[shares.round(6).argmax(axis=0), np.arange(len(log_liks))] = 0
    return shares, 1 / (1 + odds.sum(axis=0))


def iter_hashed_ngrams(
    words: pa.StringArray, n_buckets: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (word indices, hash buckets) for the n-grams of the lowercased, space-padded words."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    )
    for chunk_start in range(0, len(data), chunk_size):
        positions = np.arange(chunk_start, min(chunk_start + chunk_size, len(data)))
        word_idx = np.searchsorted(offsets, positions, "right") - 1
        ends = offsets[word_idx + 1]
        codes = np.zeros(len(positions), np.uint64)
        for byte_offset in range(LONGEST_GRAM):
            codes = codes << 8 | data.take(positions + byte_offset, mode="clip")
            in_bounds = positions + byte_offset < ends
            yield word_idx[in_bounds], (
                (codes[in_bounds] * _MULTIPLIER >> 32) * n_buckets >> 32
            ).view(np.int64)


def _portions(n_items: int, cells_per_item: int) -> Iterator[slice]:
    chunk_size = max(1, CELLS_AT_A_TIME // cells_per_item)
    return (slice(start, start + chunk_size) for start in range(0, n_items, chunk_size))


def _mixture_likelihoods(shares: np.ndarray, likelihoods: np.ndarray) -> np.ndarray:
    """Return one row per document with each word's likelihood under that document's mixture."""
    return shares @ likelihoods.swapaxes(1, 2)


def _count_ngrams(
    batches: tasks.Batches, languages: list[str], n_buckets: int
) -> tasks.Batches:
    counts = np.zeros(n_buckets * len(languages), np.int64)
    for batch in batches:
        language_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        weights = np.sqrt(batch["n_docs"].to_numpy()).astype(np.int64)
        for word_idx, buckets in iter_hashed_ngrams(
            batch["term"], n_buckets, _GRAMS_AT_A_TIME
        ):
            np.add.at(
                counts,
                buckets * len(languages) + language_idx[word_idx],
                weights[word_idx],
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _predict(batch: pa.RecordBatch, model: Broadcast, penalty: float) -> dict:
    words = Words.of(batch["text"], LETTER_RUNS)
    labels = pa.array([UNDETERMINED, *model.value.languages])
    word_counts = words.tally()
    lengths = np.bincount(word_counts.text, minlength=batch.num_rows)
    shares = np.zeros((batch.num_rows, len(labels)))
    confidences = np.zeros(batch.num_rows)
    if (has_words := lengths > 0).any():
        likelihoods = model.value.likelihoods(words.distinct)
        evidence = Evidence(
            likelihoods,
            word_counts.ids,
            word_counts.counts.astype(float),
            lengths[has_words],
        )
        selected_shares, confidences[has_words] = select_mixtures(evidence, penalty)
        shares[has_words, 1:] = selected_shares.T.round(6)

    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    entries = pa.StructArray.from_arrays(
        [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    return {
        "lang_pred": labels.take(order[:, 0].copy()),
        "score": (shares[:, 0] * confidences).round(6),
        "lang_shares": arrays.list_array(
            entries, arrays.lengths_to_offsets((shares > 0).sum(axis=1))
        ),
    }

"""Brute-force Python reference implementations of the operators. Documents are ``(doc_id, text, ...)`` tuples."""

import base64
import hashlib
import math
import re
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tomekin.llm.queries import resolve_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_text(text: str | None, name: str) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(docs: list[tuple], length: int) -> list[tuple]:
    """Remove repeated byte spans and return ``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` per document."""
    texts = [(text or "").encode() for _, text, *_ in docs]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, *_), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return rows


def build_warc_report(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each page."""
    ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_payload[(html or "").encode()].append(page_id)
    rows = []
    for payload, ids in ids_by_payload.items():
        original_id, *duplicate_ids = sorted(
            ids, key=lambda page_id: (page_id is not None, page_id), reverse=True
        )
        payload_fields = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        record_fields = (
            ("revisit", original_id)
            if len(payload) >= min_bytes
            else ("response", None)
        )
        rows += [
            (original_id, *payload_fields, "response", None),
            *((page_id, *payload_fields, *record_fields) for page_id in duplicate_ids),
        ]
    return rows


def parse_and_match_url(url: str | None, rules) -> tuple:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    _, separator, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if separator else ""
    host, path = ascii_lower(host), re.split("[?#]", rest[len(host) :])[0]
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def host_posteriors(
    hosts: set[str], outcomes: list[tuple[str, bool]], two_label_suffixes: set[str]
) -> dict[str, tuple]:
    """Return the ``(alpha, beta)`` parameters of each host's beta posterior."""

    def get_hierarchy(host: str) -> tuple[str, ...]:
        labels = host.split(".")
        suffix_length = 2 if ".".join(labels[-2:]) in two_label_suffixes else 1
        return (
            "crawl",
            ".".join(labels[-suffix_length:]),
            ".".join(labels[-suffix_length - 1 :]),
            host,
        )

    page_counts, bad_counts = Counter(), Counter()
    for host, is_bad in outcomes:
        for depth in range(1, 5):
            page_counts[get_hierarchy(host)[:depth]] += 1
            bad_counts[get_hierarchy(host)[:depth]] += is_bad

    def estimate_prior_strength(depth: int) -> float:
        excess_variance = max_excess = 0
        for node, n in page_counts.items():
            if len(node) == depth:
                parent_rate = bad_counts[node[:-1]] / page_counts[node[:-1]]
                sampling_variance = (
                    parent_rate * (1 - parent_rate) * (1 - n / page_counts[node[:-1]])
                )
                excess_variance = (
                    excess_variance
                    + n * (bad_counts[node] / n - parent_rate) ** 2
                    - sampling_variance
                )
                max_excess = max_excess + sampling_variance * (n - 1)
        return (
            10
            if not max_excess
            else (
                200
                if excess_variance <= 0
                else min(max(max_excess / excess_variance - 1, 1), 200)
            )
        )

    posteriors = {}
    for host in hosts:
        mean = (bad_counts["crawl",] + 1) / (page_counts["crawl",] + 2)
        for depth in (2, 3, 4):
            node, child = (
                get_hierarchy(host)[:depth],
                (*get_hierarchy(host), "no child")[: depth + 1],
            )
            weight = (
                estimate_prior_strength(depth) + page_counts[node] - page_counts[child]
            )
            mean = (
                estimate_prior_strength(depth) * mean
                + bad_counts[node]
                - bad_counts[child]
            ) / weight
        posteriors[host] = mean * weight, (1 - mean) * weight
    return posteriors


def evaluate_quality(docs: list[tuple]) -> list[tuple]:
    """Return ``(kept, char_distance, word_distance)`` for each ``(doc_id, text, lang)`` row."""

    def classify_char(char: str) -> str:
        category = unicodedata.category(char)
        char_class = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(
            category, category[0].replace("M", "L")
        )
        return "mark" if char in ".," else "break" if char in "\n\r" else char_class

    def to_distribution(items: list) -> Counter:
        return Counter({item: n / len(items) for item, n in Counter(items).items()})

    def tokenize_words(text: str | None) -> list[str]:
        trimmed = (word.strip(".,;:!?\"'()") for word in split_words(text))
        return ["".join(char.lower()[0] for char in word) for word in trimmed]

    def jensen_shannon_distance(p: Counter, q: Counter) -> float:
        pairs = [(p[item], q[item]) for item in p | q]
        return math.sqrt(
            sum(
                prob * math.log2(2 * prob / sum(pair)) / 2
                for pair in pairs
                for prob in pair
                if prob > 0
            )
        )

    n_docs = Counter()
    char_freqs = defaultdict(Counter)
    word_freqs = defaultdict(Counter)
    rank_freqs = defaultdict(Counter)
    for text, lang in {
        (text, lang) for _, text, lang in docs if not base_statistics(text)[-1]
    }:
        n_docs[lang] += 1
        char_freqs[lang].update(to_distribution(list(map(classify_char, text))))
        word_freqs[lang].update(to_distribution(tokenize_words(text)))
    ranks, entries = {}, []
    for lang, totals in word_freqs.items():
        top_words = sorted((-round(freq, 9), word) for word, freq in totals.items())[
            :32
        ]
        rank_freqs[lang].update(
            {rank: -neg_freq for rank, (neg_freq, _) in enumerate(top_words)}
        )
        ranks[lang] = {word: rank for rank, (_, word) in enumerate(top_words)}
        entries += [(*entry, rank) for rank, entry in enumerate(top_words)]
    ranks[None] = {word: rank for _, word, rank in sorted(entries, reverse=True)}

    def get_reference_distribution(freq_sums: dict, lang: str | None) -> Counter:
        pooled = Counter(
            {
                item: total / n_docs.total()
                for item, total in sum(freq_sums.values(), Counter()).items()
            }
        )
        smoothed = Counter(
            {
                item: total / (n_docs[lang] + 1)
                for item, total in (freq_sums[lang] + pooled).items()
            }
        )
        return pooled if lang is None else smoothed

    rows = []
    for _, text, lang in docs:
        char_classes = list(map(classify_char, text or ""))
        word_bins = list(map(ranks.get(lang, ranks[None]).get, tokenize_words(text)))
        rank_probs = get_reference_distribution(rank_freqs, lang)
        char_distance = (
            jensen_shannon_distance(
                to_distribution(char_classes),
                get_reference_distribution(char_freqs, lang),
            )
            if len(char_classes) >= 200
            else None
        )
        word_distance = (
            jensen_shannon_distance(
                to_distribution(word_bins),
                Counter({**rank_probs, None: 1 - rank_probs.total()}),
            )
            if len(word_bins) >= 50
            else None
        )
        is_char_outlier = char_distance and char_distance > math.sqrt(
            0.2**2 + 12 / len(char_classes)
        )
        is_word_outlier = word_distance and word_distance > math.sqrt(
            0.3**2 + 8 / len(word_bins)
        )
        rows.append(
            (
                not (base_statistics(text)[-1] or is_char_outlier or is_word_outlier),
                char_distance,
                word_distance,
            )
        )
    return rows


def base_statistics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def round_trip(text: str | None, name: str = WORD_BPE) -> tuple:
    """Encode and decode a text, returning ``(n_tokens, ids_sha256, decoded_sha256)``."""
    ids = encode_text(text, name)
    return (
        len(ids),
        sha256(pack_ids(ids)),
        sha256(library(name).decode(ids, skip_special_tokens=False).encode()),
    )


def token_stream(docs: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` for each document. Document ids must be unique."""
    rows, start = [], 0
    for doc_id, text, *_ in sorted(docs):
        ids = [*encode_text(text, WORD_BPE), 1]
        rows.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    return rows


def contamination(
    docs: list[tuple], benchmark_items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""

    def tokenize_words(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text, *_ in docs:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for start, end in (
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if words[start:end] in item_ids_by_ngram:
                hit_positions.update(range(start, end))
                matched_ids.update(item_ids_by_ngram[words[start:end]])
        rows.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge) -> list[set]:
    """Find connected components by comparing all pairs of nodes."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def near_duplicates(docs: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return ``doc_id``, the unsigned SimHash fingerprint and ``component_id`` for each document."""
    fingerprints = [fingerprint(text) for _, text, *_ in docs]
    rows = []
    for component in find_connected_components(
        range(len(docs)),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    ):
        component_id = min({docs[i][0] for i in component} - {None}, default=None)
        rows += [(docs[i][0], fingerprints[i], component_id) for i in component]
    return rows


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def source_audit(
    docs: list[tuple], min_docs: int = 3, top_terms: int = 200
) -> list[tuple]:
    """Compute ``(lang, source, part, item, value, rank)`` audit rows from ``(doc_id, text, lang, source)`` rows."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in docs:
        term_counts[lang or ""][source or ""].update(terms(text))
        doc_freqs[lang or ""].update(set(terms(text)))

    def compute_smoothed_probabilities(
        counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def compute_chi_square_terms(p: dict, q: dict) -> dict[str, int]:
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}

    rows = []
    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        q, source_probs = compute_smoothed_probabilities(
            sum(sources.values(), Counter()), vocabulary
        ), {s: compute_smoothed_probabilities(sources[s], vocabulary) for s in sources}
        for source, p in source_probs.items():
            divergences = {
                other: sum(compute_chi_square_terms(p, source_probs[other]).values())
                for other in sources
                if other != source
            }
            overrepresented = {
                term: score
                for term, score in compute_chi_square_terms(p, q).items()
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0])
                )[:limit]
                rows += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return rows


def k_means(
    vectors: list[tuple], dimensions: int = 64, k: int = 8, n_iterations: int = 10
) -> tuple[list[tuple], list[list]]:
    """Return ``(vec_id, cluster, distance)`` for each valid vector, along with the centroids."""
    valid_points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in vectors
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seed_candidates = sorted(
        (vec_id is None, sha256(f"3:{vec_id}".encode()), point)
        for vec_id, point in valid_points
    )
    centroids = [point for *_, point in seed_candidates[:k]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        points_by_cluster = defaultdict(list)
        for _, point in valid_points:
            points_by_cluster[find_nearest_centroid(point)[0]].append(point)
        for cluster, points in points_by_cluster.items():
            centroids[cluster] = [sum(column) // len(points) for column in zip(*points)]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in valid_points
    ], centroids


def fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a language-by-word likelihood matrix and return the mixture weights and their log-likelihood."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(200):
        weights = weights * (likelihoods / (weights @ likelihoods)).mean(axis=1)
    return weights, np.log(weights @ likelihoods).sum()

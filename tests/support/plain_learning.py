"""Per-book Python reference implementations of the stemming, splitting and ML jobs. Each takes a folder of tables."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

from tests.support.plain_catalog import acquire_corpus, listed
from tests.support.tables import read_rows


def _tokenize_books(folder) -> dict[int, list[str]]:
    return {
        book: re.findall("[a-z]+", (text or "").lower())
        for book, text, _ in read_rows(folder, "book_texts")
    }


def cosine(left: dict, right: dict) -> float | None:
    """Return the cosine similarity of two ``{word: weight}`` vectors, or None if either has zero norm."""
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        sum(left[word] * right[word] for word in left.keys() & right.keys())
        / norm_product
        if norm_product
        else None
    )


def _tfidf_cosines(counts: dict[int, dict], books: list[int]) -> dict[int, dict]:
    doc_freq = Counter(word for book in books for word in counts[book])
    weights = {
        b: {
            word: n * math.log10(len(books) / doc_freq[word])
            for word, n in counts[b].items()
        }
        for b in books
    }
    return {
        a: {b: 1.0 if a == b else cosine(weights[a], weights[b]) for b in books}
        for a in books
    }


def acquire_and_predict(folder):
    corpus = {
        book: (title, labels, text)
        for book, title, _, labels, _, text in acquire_corpus(folder)
    }
    book_tokens = {
        book: re.findall(r"\w+", corpus[book][2])
        for book in sorted(corpus)
        if corpus[book][2] is not None
    }
    stop_words = {line.strip() for (line,) in read_rows(folder, "stop_words")}
    corpus_counts = Counter(
        token.lower() for tokens in book_tokens.values() for token in tokens
    )
    vocabulary = {
        word
        for word, n in corpus_counts.items()
        if n >= 3 and re.fullmatch("[a-z]{3,}", word)
    } - stop_words
    counts = {
        book: Counter(word for word in map(str.lower, tokens) if word in vocabulary)
        for book, tokens in book_tokens.items()
    }
    cosines = {a: {b: cosine(counts[a], counts[b]) for b in counts} for a in counts}
    for book, subject, score, rank in _compute_neighbor_votes(
        cosines, {book: corpus[book][1] for book in counts}
    ):
        yield book, corpus[book][0], subject, score, rank, any(
            subject in label for label in corpus[book][1]
        )


def _compute_neighbor_votes(cosines: dict[int, dict], labels: dict[int, list[str]]):
    for book, sims in cosines.items():
        candidates = [
            other
            for other, sim in sims.items()
            if sim and other != book and other in labels
        ]
        scores = Counter()
        for neighbor in sorted(
            candidates, key=lambda candidate: -round(sims[candidate], 9)
        )[:10]:
            for subject in labels[neighbor]:
                scores[subject] += sims[neighbor] / 10
        ranking = sorted(
            scores, key=lambda subject: (-round(scores[subject], 9), subject)
        )
        yield from (
            (book, subject, scores[subject], rank)
            for rank, subject in enumerate(ranking, start=1)
        )


def label_sets(labels: list[tuple[int, str]]) -> dict[int, set[str]]:
    """Group label rows into a set of subjects per book."""
    book_labels = defaultdict(set)
    for book, subject in labels:
        book_labels[book].add(subject)
    return dict(book_labels)


def stratify(
    book_labels: dict[int, set[str]], weights: list[int]
) -> dict[int, tuple[int, str]]:
    """Run iterative stratification and return each book's fold and the subject that determined it."""
    folds = range(len(weights))

    def compute_quotas(total: int) -> list[Fraction]:
        return [round(Fraction(total * weight, sum(weights)), 2) for weight in weights]

    fold_quotas = compute_quotas(len(book_labels))
    subject_quotas = {
        subject: compute_quotas(n)
        for subject, n in Counter(
            s for labels in book_labels.values() for s in labels
        ).items()
    }
    assignments = {}
    while unassigned_counts := Counter(
        subject
        for book in book_labels.keys() - assignments.keys()
        for subject in book_labels[book]
    ):
        rarest = min(
            unassigned_counts, key=lambda subject: (unassigned_counts[subject], subject)
        )
        for book in sorted(
            book
            for book in book_labels.keys() - assignments.keys()
            if rarest in book_labels[book]
        ):
            fold = max(
                folds,
                key=lambda fold: (subject_quotas[rarest][fold], fold_quotas[fold]),
            )
            assignments[book] = fold, rarest
            for quotas in (
                fold_quotas,
                *(subject_quotas[subject] for subject in book_labels[book]),
            ):
                quotas[fold] -= 1
    return assignments


def stratified_folds(folder):
    return [
        (book, *assignment)
        for book, assignment in stratify(
            label_sets(read_rows(folder, "book_labels")), [1] * 10
        ).items()
    ]


def stratified_holdout_split(folder):
    assignments = stratify(label_sets(read_rows(folder, "book_labels")), [70, 15, 15])
    return [
        (book, ("train", "validation", "test")[fold])
        for book, (fold, _) in assignments.items()
    ]


def cross_validate(
    book_labels, subjects, sims, pool: str, k=10, smoothing=1, n_folds=10, by_id=False
):
    """Yield ``fold, n_books, hamming_loss, one_error, coverage`` for ML-kNN, using stratified folds by default."""
    folds = {
        book: book % n_folds if by_id else fold
        for book, (fold, _) in stratify(book_labels, [1] * n_folds).items()
    }
    ranked_neighbors = {
        book: sorted(sims[book], key=lambda other: (-sims[book][other], other))
        for book in book_labels
    }

    def count_neighbor_labels(book: int, candidates: set[int]) -> Counter:
        neighbors = [
            other
            for other in ranked_neighbors[book]
            if other in candidates and other != book
        ][:k]
        return Counter(
            subject for neighbor in neighbors for subject in book_labels[neighbor]
        )

    for fold in sorted(set(folds.values())):
        test_books = {book for book in book_labels if folds[book] == fold}
        train_books = book_labels.keys() - test_books
        frequencies = Counter()
        for book in train_books:
            counts = count_neighbor_labels(book, train_books)
            frequencies.update(
                (subject, subject in book_labels[book], counts[subject])
                for subject in subjects
            )
        scores = []
        for book in test_books:
            counts = count_neighbor_labels(
                book, test_books if pool == "test" else train_books
            )
            posteriors = {
                subject: _posterior(frequencies, subject, counts[subject], k, smoothing)
                for subject in subjects
            }
            ranking = sorted(
                subjects, key=lambda subject: (-posteriors[subject], subject)
            )
            errors = [
                (posteriors[subject] > 0.5) != (subject in book_labels[book])
                for subject in ranking
            ]
            scores.append(
                (fmean(errors), errors[0], max(map(ranking.index, book_labels[book])))
            )
        yield fold, len(test_books), *map(fmean, zip(*scores))


def _posterior(
    frequencies: Counter,
    subject: str,
    j: int,
    k: int,
    smoothing: float,
    decimals: int = 9,
) -> float:
    def compute_joint(has_label: bool) -> float:
        n_books = sum(frequencies[subject, has_label, count] for count in range(k + 1))
        return (
            (smoothing + n_books)
            * (smoothing + frequencies[subject, has_label, j])
            / (smoothing * (k + 1) + n_books)
        )

    return round(
        compute_joint(True) / (compute_joint(True) + compute_joint(False)), decimals
    )


def _average_fold_metrics(fold_metrics: list[tuple]) -> tuple:
    means = [
        fmean(row[i] for row in fold_metrics) if fold_metrics else None
        for i in (2, 3, 4)
    ]
    return sum(row[1] for row in fold_metrics), *means


def _run_cross_validation(labels, books, sims, pool: str, **settings) -> list[tuple]:
    book_labels = label_sets(labels)
    selected_labels = {book: book_labels[book] for book in books if book in book_labels}
    return list(
        cross_validate(
            selected_labels,
            sorted({subject for _, subject in labels}),
            sims,
            pool,
            **settings,
        )
    )


def _round_similarities(cosines: dict[int, dict]) -> dict[int, dict]:
    return {
        a: {b: round(sim or 0.0, 9) for b, sim in row.items()}
        for a, row in cosines.items()
    }


def _read_similarities(folder) -> dict[int, dict]:
    sims = defaultdict(dict)
    for a, b, sim, _ in read_rows(folder, "stored_similarities"):
        if sim is not None and math.isfinite(sim):
            sims[a][b] = sims[b][a] = max(sim, sims[a].get(b, sim))
    return sims


def mlknn_k_sweep(folder):
    labels = read_rows(folder, "book_labels")
    sims = _read_similarities(folder)
    return [
        (
            k,
            *_average_fold_metrics(
                _run_cross_validation(
                    labels, label_sets(labels), sims, "training", k=k, by_id=True
                )
            ),
        )
        for k in (3, 10, 20)
    ]


def mlknn_experiment(folder, pool: str = "test", **settings):
    labels = read_rows(folder, "book_labels")
    fold_metrics = _run_cross_validation(
        labels,
        listed(folder, label_sets(labels)),
        _read_similarities(folder),
        pool,
        **settings,
    )
    return fold_metrics and [*fold_metrics, (-1, *_average_fold_metrics(fold_metrics))]


def tfidf_mlknn_cross_validate(folder):
    counts = {
        book: dict(zip(index, data))
        for book, _, _, data, index, _ in read_rows(folder, "word_vectors")
    }
    books = listed(folder, counts)
    return _run_cross_validation(
        read_rows(folder, "book_labels"),
        books,
        _round_similarities(_tfidf_cosines(counts, books)),
        "training",
    )


def fold_balance(folder):
    book_labels = label_sets(read_rows(folder, "book_labels"))
    folds_by_method = {
        "stratified": {book: fold for book, fold, _ in stratified_folds(folder)}
    }
    folds_by_method["by_id"] = {book: book % 10 for book in book_labels}
    for method, folds in folds_by_method.items():
        counts = Counter(
            (subject, folds[book])
            for book in book_labels
            for subject in book_labels[book]
        )
        for subject in {subject for subject, _ in counts}:
            sizes = [counts[subject, fold] for fold in range(10)]
            yield method, subject, sum(sizes), min(sizes), max(sizes)

"""Generate a synthetic corpus of any size with no duplicate books."""

import numpy as np
import pyarrow as pa

_COMMON_WORDS, _TOPIC_WORDS = 5000, 200


def make_topic_vectors(
    n_books: int, n_tokens: int = 300, n_topics: int = 78, n_languages: int = 1
) -> pa.Table:
    """Generate sparse TF-IDF vectors. Half of a book's tokens are common words, and half come from its three topics.

    Words and topics follow Zipf's law. Books in different languages have disjoint vocabularies.
    """
    rng = np.random.default_rng(0)
    half_shape = (n_books, n_tokens // 2)

    def sample_zipf(n: int, shape: tuple[int, int]) -> np.ndarray:
        rank_weights = 1 / np.arange(1, n + 1)
        return rng.choice(n, shape, p=rank_weights / rank_weights.sum())

    topics = np.take_along_axis(
        sample_zipf(n_topics, (n_books, 3)), sample_zipf(3, half_shape), axis=1
    )
    tokens = np.hstack(
        [
            sample_zipf(_COMMON_WORDS, half_shape),
            _COMMON_WORDS
            + topics * _TOPIC_WORDS
            + sample_zipf(_TOPIC_WORDS, half_shape),
        ]
    )
    tokens = tokens * n_languages + rng.integers(n_languages, size=(n_books, 1))
    book_word_keys, counts = np.unique(
        np.arange(n_books)[:, None] << 32 | tokens, return_counts=True
    )
    words = (book_word_keys & 0xFFFFFFFF).astype(np.int32)
    offsets = np.searchsorted(book_word_keys >> 32, np.arange(n_books + 1))
    weights = counts * np.log10((n_books + 1) / np.bincount(words)[words])
    index, data = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for values in (words, weights)
    )
    return pa.table(
        {"book_id": np.arange(n_books), "vec_index": index, "vec_data": data}
    )

"""Upper bounds on cosine similarity, used to prune comparisons that cannot change an exact result.

Both bounds assume that vector entries are positive.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import SparkContext

from tomekin.operators.blocks import (
    DENSE_ADVANTAGE,
    Block,
    cosine_strips,
    densify,
    dot_strips,
    masked_cell_indices,
    compact_word_ids,
    strip_slices,
)
from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Deferred words may add at most this fraction of the threshold to the upper bound of an average pair.
PUT_OFF_SHARE = 0.4
MAX_PUT_OFF_WORDS = 1024

_TRIAL_BOOKS = 128
_PAIRS_AT_A_TIME = 1024


class SearchMetrics:
    """Accumulators that track the work done by a similarity search. Re-executed tasks are counted again.

    ``tiles`` counts pairs of sub-blocks, and ``pairs`` the book pairs in them. ``compared_pairs`` counts the pairs whose
    full cosine was computed, and ``skipped_tiles`` the tiles with no such pair. ``rows`` counts emitted neighbours.
    """

    def __init__(self, context: SparkContext):
        self.tiles, self.skipped_tiles, self.pairs, self.compared_pairs = (
            context.accumulator(0) for _ in range(4)
        )
        self.rows = context.accumulator(0)

    def add_tile(self, pairs: int, compared_pairs: int) -> None:
        """Record one tile and its pair counts."""
        self.tiles.add(1)
        self.skipped_tiles.add(int(not compared_pairs))
        self.pairs.add(int(pairs))
        self.compared_pairs.add(int(compared_pairs))


def cosine_upper_bounds(queries: Block, candidates: Block) -> np.ndarray:
    """Return an upper bound on each query's cosine similarity to any book in ``candidates``.

    The bound is the smaller of the query's dot product with the maximum candidate weight of each word, and the norm of
    the query restricted to the words that occur in ``candidates``.
    """
    query_words, candidate_words, n_words = compact_word_ids(
        queries.words, candidates.words
    )
    max_weights = np.zeros(n_words)
    np.maximum.at(max_weights, candidate_words, candidates.normalized().values)
    bounds = np.zeros(len(queries))
    for strip in strip_slices(len(queries)):
        entries = queries.entries_of(strip)
        n_books = len(bounds[strip])
        rows = queries.rows[entries] - strip.start
        entry_max = max_weights[query_words[entries]]
        weights = queries.values[entries] / queries.norms[strip][rows]
        dot_bounds = np.bincount(rows, weights * entry_max, n_books)
        bounds[strip] = np.minimum(
            dot_bounds,
            np.sqrt(np.bincount(rows, weights**2 * (entry_max > 0), n_books)),
        )
    return bounds


def candidate_block_pairs(
    left: Block,
    right: Block,
    thresholds: list[np.ndarray] | None,
    effort: SearchMetrics | None = None,
) -> Iterator[tuple[Block, Block, bool]]:
    """Yield a query block, its candidate block, and whether to also search in the reverse direction.

    Queries that cannot exceed their similarity threshold in the other block may be pruned.
    ``thresholds``, if known, holds one array for the books of ``left`` and one for those of ``right``.
    """
    pairs = _count_pairs(left, right)
    sides = [(left, right), (right, left)]
    masks = [
        cosine_upper_bounds(*side) > floor
        for side, floor in zip(sides, thresholds or ())
    ]
    compared_pairs = (
        min(pairs, masks[0].sum() * len(right) + masks[1].sum() * len(left))
        if masks
        else pairs
    )
    if effort:
        effort.add_tile(pairs, compared_pairs)
    if compared_pairs == pairs:
        yield left, right, left is not right
        return
    for (queries, candidates), mask in zip(sides, masks):
        if mask.any():
            yield Block(queries.table.filter(mask)), candidates, False


def cosines_above(
    left: Block, right: Block, floor: float, effort: SearchMetrics | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, column indices and cosines of the distinct pairs above ``floor``, one strip at a time.

    Only the pairs that survive ``_PartialSums`` pruning are compared in full. If a small sample shows that too many
    would survive, the cosines of all pairs are computed instead.
    """
    pairs = compared_pairs = _count_pairs(left, right)
    if _PartialSums(
        _sample_block(left, 0.25), _sample_block(right, 0.75), floor
    ).save_work():
        partial_sums = _PartialSums(left, right, floor)
        compared_pairs = 0
        for rows, columns, partial_sims in partial_sums.open_pairs():
            sims = partial_sims + partial_sums.remainders(rows, columns)
            compared_pairs = compared_pairs + len(rows)
            yield rows[sims > floor], columns[sims > floor], sims[sims > floor]
    else:
        for strip, sims in cosine_strips(left, right):
            rows, columns = masked_cell_indices(sims > floor, strip, left is right)
            yield rows + strip.start, columns, sims[rows, columns]
    if effort:
        effort.add_tile(pairs, compared_pairs)


class _PartialSums:
    """Partial cosines that *defer* the words requiring the most multiplications relative to their weight.

    Deferred words add at most the product of the two books' residual norms to a pair's cosine (based on Anastasiu
    and Karypis, "L2AP: Fast cosine similarity search with prefix L-2 norm bounds", 2014).
    """

    def __init__(self, left: Block, right: Block, floor: float):
        left_words, right_words, n_words = compact_word_ids(left.words, right.words)
        sides = [(left.normalized(), left_words), (right.normalized(), right_words)]
        columns, n_deferred = _select_deferred_words(
            sides, n_words, floor * PUT_OFF_SHARE
        )
        non_deferred = [
            block.with_entries(columns[words] < 0, words) for block, words in sides
        ]
        self._firsts = non_deferred
        self._is_square = left is right
        self._floor = floor
        self._left, self._right = (
            block.with_entries(columns[words] >= 0, columns[words])
            for block, words in sides
        )
        self._dense_right = densify(
            self._right, self._right.words, n_deferred, np.float64
        )
        self._lengths = np.bincount(self._left.rows, minlength=len(left))

    def open_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per strip, the rows, columns and partial sums of the pairs whose upper bound exceeds the threshold."""
        for strip, partial_sims in dot_strips(*self._firsts):
            is_candidate = (
                np.outer(self._left.norms[strip], self._right.norms) + partial_sims
                > self._floor
            )
            rows, columns = masked_cell_indices(is_candidate, strip, self._is_square)
            yield rows + strip.start, columns, partial_sims[rows, columns]

    def save_work(self) -> bool:
        """Return whether scoring candidate pairs individually is cheaper than a dense product of the deferred words."""
        n_products = sum(self._lengths[rows].sum() for rows, *_ in self.open_pairs())
        return n_products * DENSE_ADVANTAGE < len(self._left) * self._dense_right.size

    def remainders(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the contribution of the deferred words to the cosines of the given pairs."""
        sims = np.zeros(len(rows))
        offsets = np.cumsum(self._lengths) - self._lengths
        for start in range(0, len(rows), _PAIRS_AT_A_TIME):
            batch = slice(start, start + _PAIRS_AT_A_TIME)
            nnz = self._lengths[rows[batch]]
            pair = np.repeat(np.arange(len(nnz)), nnz)
            entries = np.arange(len(pair)) + np.repeat(
                offsets[rows[batch]] - (np.cumsum(nnz) - nnz), nnz
            )
            cells = np.repeat(
                columns[batch] * self._dense_right.shape[1], nnz
            ) + self._left.words.take(entries)
            sims[batch] += np.bincount(
                pair,
                self._left.values.take(entries) * self._dense_right.take(cells),
                len(nnz),
            )
        return sims


def _count_pairs(left: Block, right: Block) -> int:
    return len(left) * (len(left) - 1) // 2 if left is right else len(left) * len(right)


def _sample_block(block: Block, phase: float) -> Block:
    """Sample evenly spaced books. Vary ``phase`` to sample different books, since self-pairs are never pruned."""
    n_books = min(_TRIAL_BOOKS, (len(block) + 1) // 2)
    return Block(
        block.table.take(
            ((np.arange(n_books) + phase) * (len(block) // n_books)).astype(int)
        )
    )


def _select_deferred_words(
    sides: list[tuple[Block, np.ndarray]], n_words: int, budget: float
) -> tuple[np.ndarray, int]:
    """Return each word's index among the deferred words (-1 if not deferred), and the number of deferred words."""
    n_products = np.prod(
        [np.bincount(words, minlength=n_words) for _, words in sides], axis=0
    )
    mean_sq = np.mean(
        [
            np.bincount(words, block.values**2, n_words) / len(block)
            for block, words in sides
        ],
        axis=0,
    )
    shared_words = np.flatnonzero(n_products)
    ranked_words = shared_words[
        np.argsort(mean_sq[shared_words] / n_products[shared_words])[:MAX_PUT_OFF_WORDS]
    ]
    deferred_words = ranked_words[np.cumsum(mean_sq[ranked_words]) <= budget]
    columns = np.full(n_words, -1)
    columns[deferred_words] = np.arange(len(deferred_words))
    return columns, len(deferred_words)

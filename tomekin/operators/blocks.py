"""Per-task numerical kernels for comparing two blocks of sparse vectors. ``tiles`` assigns the blocks to tasks."""

import ctypes
import math
import platform
from collections.abc import Iterator
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate speedup of a multiply-add in a dense matrix product over a sparse scatter-add.
DENSE_ADVANTAGE = 200
# Limits on temporary array sizes: words per dense product, sparse products per batch, and rows per strip.
_DENSE_WORDS = 1024
_SCATTERED_PRODUCTS = 1 << 17
_STRIP_ROWS = 256
# One side's dense matrix of common words is cached across the other side's strips if it has at most this many cells.
_KEPT_CELLS = 1 << 22
# Approximate number of cells in the dense buffer used to look up word weights.
_LOOKUP_CELLS = 1 << 21
# Column groups per top-k slot. The group maxima are used to prune a row's candidates.
_GROUPS_PER_PLACE = 8
# Candidates are pruned once there are more than this many per top-k slot.
_SCORES_PER_PLACE = 3


class Block:
    """A batch of sparse vectors with their entries stored as flat arrays in coordinate (COO) format."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.ids = self.column("book_id")
        self.words = pc.list_flatten(self.table["vec_index"]).to_numpy()
        self.values = pc.list_flatten(self.table["vec_data"]).to_numpy()
        self.rows = np.repeat(
            np.arange(len(self)),
            pc.list_value_length(self.table["vec_index"]).to_numpy(),
        )
        self.norms = np.sqrt(
            np.bincount(self.rows, self.values.astype(float) ** 2, len(self))
        )

    def __len__(self) -> int:
        return self.table.num_rows

    def normalized(self) -> "Block":
        """Return a copy with L2-normalized vectors."""
        scaled = copy(self)
        scaled.values = self.values / self.norms[self.rows]
        return scaled

    def with_entries(self, kept: np.ndarray, words: np.ndarray) -> "Block":
        """Return a copy with only the entries selected by ``kept``, taking their word ids from ``words``."""
        filtered = copy(self)
        filtered.words, filtered.values, filtered.rows = (
            words[kept],
            self.values[kept],
            self.rows[kept],
        )
        filtered.norms = np.sqrt(
            np.bincount(filtered.rows, filtered.values**2, len(filtered))
        )
        return filtered

    def entries_of(self, strip: slice) -> slice:
        """Return the slice of the entry arrays for a range of rows."""
        return slice(*np.searchsorted(self.rows, [strip.start, strip.stop]))

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array with one value per book."""
        return self.table[name].to_numpy()

    def runs_of(self, name: str) -> Iterator[tuple[int, slice]]:
        """Yield each distinct value of a column with its row slice. The block must be sorted by that column."""
        values, starts = np.unique(self.column(name), return_index=True)
        return zip(values, map(slice, starts, [*starts[1:], len(self)]))


class TopKAccumulator:
    """Accumulate each row's top ``k`` rounded scores above its threshold from chunks of a score matrix.

    A row's chunks must be added in column order. Ties are broken by the lowest column index.
    """

    def __init__(self, thresholds: np.ndarray, k: int, decimals: int):
        self._floors = thresholds.copy()
        self._k = k
        self._scale = 10.0**decimals
        self._found = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        self._n_found = 0

    def add(self, scores: np.ndarray, row_offset: int, column_offset: int) -> None:
        """Add a chunk of scores. If many exceed the threshold, prune those below the ``k``-th best group maximum."""
        (n_rows, n_columns), k, n_groups = (
            scores.shape,
            self._k,
            self._k * _GROUPS_PER_PLACE,
        )
        thresholds = self._floors[row_offset : row_offset + n_rows]
        is_candidate = scores > thresholds[:, None]
        if (
            n_columns >= n_groups
            and np.count_nonzero(is_candidate) > _SCORES_PER_PLACE * k * n_rows
        ):
            maxima = (
                scores[:, : n_columns - n_columns % n_groups]
                .reshape(n_rows, -1, n_groups)
                .max(axis=1)
            )
            np.maximum(
                thresholds,
                np.partition(maxima, -k, axis=1)[:, -k] - 2 / self._scale,
                out=thresholds,
            )
            is_candidate = scores > thresholds[:, None]
        if is_candidate.flags.c_contiguous:
            rows, columns = np.divmod(np.flatnonzero(is_candidate), n_columns)
        else:
            columns, rows = np.divmod(np.flatnonzero(is_candidate.T), n_rows)
        self._found.append(
            (rows + row_offset, columns + column_offset, scores[rows, columns])
        )
        self._n_found += len(rows)
        if self._n_found > _SCORES_PER_PLACE * k * len(self._floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the current top-k rows, columns and scores, discarding other candidates and raising the thresholds."""
        rows, columns, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((-np.rint(scores * self._scale), rows))
        counts = np.bincount(rows)
        ranks = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        np.maximum.at(self._floors, rows[kth], scores[kth] - 2 / self._scale)
        self._found, self._n_found = [
            (rows[top_k], columns[top_k], scores[top_k])
        ], len(top_k)
        return self._found[0]


def split_into_blocks(table: pa.Table, max_books: int) -> list[Block]:
    """Split a table of vectors into evenly sized blocks of at most ``max_books``, preserving order."""
    return [Block(chunk) for chunk in split_table(table, max_books)]


def split_table(table: pa.Table, max_rows: int) -> list[pa.Table]:
    """Split a table into evenly sized chunks of at most ``max_rows``, preserving order."""
    boundaries = np.linspace(
        0, table.num_rows, math.ceil(table.num_rows / max_rows) + 1
    ).astype(int)
    return [table[start:end] for start, end in pairwise(boundaries)]


def both_orientations(
    left: Block, right: Block, dots: np.ndarray
) -> list[tuple[Block, Block, np.ndarray]]:
    """Return the blocks with their product matrix, plus the transposed view unless they are the same block."""
    return (
        [(left, right, dots)]
        if left is right
        else [(left, right, dots), (right, left, dots.T)]
    )


def dot_products(left: Block, right: Block) -> np.ndarray:
    """Compute the matrix of dot products. The result is exact for integer counts."""
    products = _DotProducts(left, right)
    dots = products.of_common_words()
    for strip in strip_slices(len(left)):
        products.add_rare_words(dots[strip], strip)
    return dots


def dot_strips(left: Block, right: Block) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each strip's row slice and dot products. The full matrix is built only if very many words are common."""
    products = _DotProducts(left, right)
    for strip, dots in zip(strip_slices(len(left)), products.strips_of_common_words()):
        products.add_rare_words(dots, strip)
        yield strip, dots


def cosines(left: Block, right: Block) -> np.ndarray:
    """Compute the cosine similarity matrix, with 0 for empty vectors."""
    return dot_products(*_normalize_blocks(left, right))


def cosine_strips(left: Block, right: Block) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each strip's row slice and cosine similarities."""
    return dot_strips(*_normalize_blocks(left, right))


def cosines_in_groups(
    block: Block, group: np.ndarray, is_new: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and cosine similarity of each pair of books in the same ``group`` that share a word.

    Assumes that books are sorted by group and that groups are small. Entries are sorted by (group, word), then each is
    multiplied by the entries at offsets 1, 2, 3, ... for as long as the key matches.

    If ``is_new`` is given and new books come first in each group, pairs without a new book are skipped.
    """
    _, group, group_sizes = np.unique(group, return_inverse=True, return_counts=True)
    keys = group[block.rows] << 32 | block.words
    order = np.argsort(keys, kind="stable")
    keys = np.append(keys[order], -1)
    rows = block.rows[order]
    values = block.normalized().values[order]
    width, step = group_sizes.max(), 1
    sums = np.zeros(len(block) * width)
    entries = np.flatnonzero(keys[:-1] == keys[1:])
    if is_new is not None:
        entries = entries[is_new[rows[entries]]]
    while len(entries):
        matches = entries + step
        np.add.at(
            sums,
            rows[entries] * (width - 1) + rows[matches],
            values[entries] * values[matches],
        )
        entries = entries[keys[matches] == keys[matches + 1]]
        step = step + 1
    cells = np.flatnonzero(sums)
    left_rows, row_offsets = np.divmod(cells, width)
    return left_rows, left_rows + row_offsets, sums[cells]


def cosines_of_pairs(
    block: Block, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of the given pairs of non-empty rows.

    Pairs must be sorted by ``left_rows``. The cost per pair is proportional to the entry count of its right row.
    """
    words, _, n_words = compact_word_ids(block.words, block.words[:0])
    starts = np.searchsorted(block.rows, np.arange(len(block) + 1))
    height = max(1, _LOOKUP_CELLS // n_words)
    right_nnz = np.diff(starts)[right_rows]
    dense = np.zeros(height * n_words)
    dots = np.empty(len(left_rows))
    batch_starts = np.flatnonzero(
        np.diff(
            left_rows // height + np.cumsum(right_nnz) // _SCATTERED_PRODUCTS,
            prepend=-1,
        )
    )
    for first, end in pairwise([*batch_starts, len(left_rows)]):
        left_entries = slice(starts[left_rows[first]], starts[left_rows[end - 1] + 1])
        nnz = right_nnz[first:end]
        cells = block.rows[left_entries] % height * n_words + words[left_entries]
        offsets = np.cumsum(nnz) - nnz
        dense[cells] = block.values[left_entries]
        right_entries = np.arange(offsets[-1] + nnz[-1]) + np.repeat(
            starts[right_rows[first:end]] - offsets, nnz
        )
        left_values = dense.take(
            np.repeat(left_rows[first:end] % height * n_words, nnz)
            + words.take(right_entries)
        )
        dots[first:end] = np.add.reduceat(
            left_values * block.values.take(right_entries), offsets
        )
        dense[cells] = 0
    return dots / (block.norms[left_rows] * block.norms[right_rows])


def top_weighted_words(block: Block, ranks: range) -> np.ndarray:
    """Return each non-empty vector's words at ``ranks`` by descending weight, wrapping around for short vectors."""
    sorted_words = block.words[np.lexsort((-block.values, block.rows))]
    lengths = np.bincount(block.rows)[:, None]
    return sorted_words[
        np.cumsum(lengths, axis=0) - lengths + np.array(ranks) % lengths
    ]


def strip_slices(n_rows: int) -> Iterator[slice]:
    """Yield row slices (strips) that keep temporary arrays and output batches small even if every cell is selected."""
    return (
        slice(start, start + _STRIP_ROWS) for start in range(0, n_rows, _STRIP_ROWS)
    )


def masked_cell_indices(
    mask: np.ndarray, strip: slice, is_self_join: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices selected by ``mask`` within a strip. A self-join returns each pair once."""
    return np.divmod(
        np.flatnonzero(np.triu(mask, strip.start + 1) if is_self_join else mask),
        mask.shape[1],
    )


def sample_weighted_words(block: Block, n_samples: int, seed: int) -> np.ndarray:
    """Sample ``n_samples`` words from each non-empty vector, with probability proportional to the cubed weight.

    All vectors use the same random number for a word, so similar vectors tend to sample the same words (Moulton and
    Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions", 2018).
    """
    unique_words, inverse = np.unique(
        block.words.astype(np.uint64), return_inverse=True
    )
    row_starts = np.searchsorted(block.rows, np.arange(len(block)))
    scales = (block.values.astype(float) ** -3).astype(np.float32)
    samples = np.empty((len(block), n_samples), np.int32)
    # Positive floats sort like their bit patterns, so the minimum (waiting time, word) pair is the minimum uint64.
    pairs = np.empty(len(inverse), [("word", "<i4"), ("wait", "<f4")])
    pairs["word"] = block.words
    for i, salt in enumerate(
        np.random.SeedSequence(seed).generate_state(n_samples, np.uint64)
    ):
        pairs["wait"] = (
            -np.log(_hash_to_uniform(unique_words + salt)).astype(np.float32)[inverse]
            * scales
        )
        samples[:, i] = np.minimum.reduceat(pairs.view("<u8"), row_starts) & 0xFFFFFFFF
    return samples


def compact_word_ids(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return both sides' word ids, re-encoded if the largest exceeds the entry count, and an exclusive upper bound."""
    if max(left.max(initial=0), right.max(initial=0)) > len(left) + len(right):
        encoded = (
            pa.array(np.concatenate([left, right]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        left, right = np.split(encoded, [len(left)])
    return left, right, int(max(left.max(initial=0), right.max(initial=0))) + 1


def densify(
    block: Block,
    columns: np.ndarray,
    width: int,
    dtype: np.dtype,
    strip: slice | None = None,
) -> np.ndarray:
    """Build a dense matrix from the entries whose column index, given by ``columns``, is in ``[0, width)``.

    If ``strip`` is given, both the matrix and ``columns`` cover only its rows.
    """
    first, end, _ = (strip or slice(None)).indices(len(block))
    entries = block.entries_of(slice(first, end))
    valid = np.flatnonzero((columns >= 0) & (columns < width))
    dense = np.zeros((end - first, width), dtype)
    dense.reshape(-1)[(block.rows[entries][valid] - first) * width + columns[valid]] = (
        block.values[entries][valid]
    )
    return dense


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks, and both allocators would otherwise retain peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _normalize_blocks(left: Block, right: Block) -> tuple[Block, Block]:
    normalized_left = left.normalized()
    return normalized_left, normalized_left if left is right else right.normalized()


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key to a uniform value in (0, 1) using the SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return ((keys >> 12) + 0.5) / 2**52


class _DotProducts:
    """Compute the dot products of two blocks as the sum of a dense and a sparse component.

    The few words with a high document frequency on both sides account for nearly all multiplications and use a dense
    matrix product. The long tail of rare words uses an inverted index, so only matching entries are multiplied.
    """

    def __init__(self, left: Block, right: Block):
        self._left, self._right = left, right
        self._left_words, self._right_words, n_words = compact_word_ids(
            left.words, right.words
        )
        left_freq, right_freq = (
            np.bincount(ids, minlength=n_words)
            for ids in (self._left_words, self._right_words)
        )
        is_common = left_freq * right_freq * DENSE_ADVANTAGE > len(left) * len(right)
        needs_int64 = (
            left.values.dtype.kind == "i"
            and left.norms.max() * right.norms.max() >= 2**53
        )
        self._dtype = np.int64 if needs_int64 else np.float64
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._n_common = int(is_common.sum())

        self._fans = np.where(is_common | (left_freq == 0), 0, right_freq)
        # Sorting (word, entry) packed into one integer is several times faster than an argsort by word.
        postings = np.flatnonzero((self._fans > 0)[self._right_words])
        postings |= np.left_shift(self._right_words[postings], 32, dtype=np.int64)
        postings.sort()
        postings &= 0xFFFFFFFF
        self._posted_rows = right.rows[postings]
        self._posted_values = right.values[postings].astype(self._dtype, copy=False)
        self._posting_starts = np.cumsum(self._fans) - self._fans

    def of_common_words(self) -> np.ndarray:
        """Compute the full matrix of the dense (common-word) component."""
        dots = np.zeros((len(self._left), len(self._right)), self._dtype)
        for first in range(0, self._n_common, _DENSE_WORDS):
            partial_sums = self._dense_strips(
                first, min(_DENSE_WORDS, self._n_common - first)
            )
            for strip in strip_slices(len(dots)):
                dots[strip] += next(partial_sums)
        return dots

    def strips_of_common_words(self) -> Iterator[np.ndarray]:
        """Yield the dense (common-word) component one strip at a time."""
        if self._n_common * len(self._right) <= _KEPT_CELLS:
            return self._dense_strips(0, self._n_common)
        dots = self.of_common_words()
        return (dots[strip] for strip in strip_slices(len(dots)))

    def add_rare_words(self, dots: np.ndarray, strip: slice) -> None:
        """Add the sparse (rare-word) component to a strip in place by probing the right block's inverted index."""
        entries = self._left.entries_of(strip)
        probes = entries.start + np.flatnonzero(self._fans[self._left_words[entries]])
        words = self._left_words[probes]
        values = self._left.values[probes].astype(self._dtype, copy=False)
        posting_sizes = self._fans[words]
        row_starts = (self._left.rows[probes] - strip.start) * len(self._right)
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(posting_sizes) // _SCATTERED_PRODUCTS, prepend=-1)
        )
        for batch in map(slice, batch_starts, [*batch_starts[1:], len(posting_sizes)]):
            sizes = posting_sizes[batch]
            cells = np.repeat(row_starts[batch], sizes)
            products = np.repeat(values[batch], sizes)
            matches = np.arange(len(cells)) + np.repeat(
                self._posting_starts[words[batch]] - np.cumsum(sizes) + sizes, sizes
            )
            cells += self._posted_rows.take(matches)
            products *= self._posted_values.take(matches)
            np.add.at(dots.reshape(-1), cells, products)

    def _dense_strips(self, first: int, width: int) -> Iterator[np.ndarray]:
        left, columns = self._left, self._columns - first
        dense_right = densify(
            self._right, columns[self._right_words], width, self._dtype
        ).T
        for strip in strip_slices(len(left)):
            strip_columns = columns[self._left_words[left.entries_of(strip)]]
            yield densify(left, strip_columns, width, self._dtype, strip) @ dense_right

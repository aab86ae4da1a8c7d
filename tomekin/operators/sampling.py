"""Deterministic random sampling of books.

Each book's random value is a hash of its id and the seed, so the same seed selects the same books regardless of
input partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from tomekin.sources.scratch import measure

# Maximum sampled ids to push down as a filter, which lets the scan skip row groups that contain none of them.
MAX_FILTER_IDS = 5000


def sample_approx(books: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a Bernoulli sample of the C distinct books, each included with probability ``min(1, size / C)``."""
    _check_size(size)
    return books.where(lot(seed) * books.agg(count("*")).scalar() < size)


def sample_exact(books: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the distinct books, or all if there are fewer. Only the ids are sorted."""
    _check_size(size)
    return fetch_sampled_books(
        books, books.select("book_id").orderBy(lot(seed), "book_id").limit(size)
    )


def fetch_sampled_books(books: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Filter ``books`` to the sampled ids. Small samples use predicate pushdown to avoid reading every text."""
    sample = measure(sampled_ids.select("book_id"))
    if not 0 < sample.rows <= MAX_FILTER_IDS:
        return books.join(sample.frame, "book_id", "left_semi")
    return books.where(
        f"book_id IN ({', '.join(str(row.book_id) for row in sample.frame.collect())})"
    )


def lot(seed: int) -> Column:
    """Hash ``book_id`` and ``seed`` to a pseudorandom value, uniform in [0, 1)."""
    return shiftrightunsigned(xxhash64("book_id", lit(seed)), 11) / float(2**53)


def _check_size(size: int) -> None:
    if size < 0:
        raise ValueError(f"A sample cannot have {size} books.")

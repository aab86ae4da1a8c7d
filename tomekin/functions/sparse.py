"""Column expressions for packed sparse vectors: ``struct<index, data>`` with strictly ascending indices."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    when,
)


def vector(index_col: str = "vec_index", data_col: str = "vec_data") -> Column:
    """Build a sparse vector from two parallel array columns."""
    return struct(col(index_col).alias("index"), col(data_col).alias("data"))


def contains(vec: Column, word_id: Column) -> Column:
    """Return whether the vector has an entry for ``word_id``."""
    return array_contains(vec["index"], word_id)


def value_at(vec: Column, word_id: Column, default: Column | None = None) -> Column:
    """Return the value for ``word_id``, falling back to ``default`` if given and to null otherwise."""
    value = get(vec["data"], (array_position(vec["index"], word_id) - 1).cast("int"))
    return value if default is None else coalesce(value, default)


def total(vec: Column, data_type: str = "bigint") -> Column:
    """Sum the vector's values using an accumulator of SQL type ``data_type``."""
    return aggregate(vec["data"], lit(0).cast(data_type), lambda acc, x: acc + x)


def sum_of_squares(vec: Column, data_type: str = "bigint") -> Column:
    """Compute the squared L2 norm using an accumulator of SQL type ``data_type``."""
    return aggregate(
        vec["data"], lit(0).cast(data_type), lambda acc, x: acc + x.cast(data_type) * x
    )


def norm(vec: Column) -> Column:
    """Compute the L2 (Euclidean) norm."""
    return sqrt(sum_of_squares(vec, "double"))


def intersect_entries(left: Column, right: Column) -> Column:
    """Return ``array<struct<word_id, left, right>>`` for the word ids present in both vectors, in ascending order."""

    def entry_if_matched(
        word_id: Column, left_value: Column, right_value: Column
    ) -> Column:
        entry = struct(
            word_id.alias("word_id"),
            left_value.alias("left"),
            right_value.alias("right"),
        )
        return when(left_value.isNotNull() & right_value.isNotNull(), entry)

    return sort_array(
        array_compact(
            map_values(map_zip_with(_as_map(left), _as_map(right), entry_if_matched))
        )
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    return aggregate(
        intersect_entries(left, right),
        lit(0.0),
        lambda acc, entry: acc + entry["left"].cast("double") * entry["right"],
    )


def merge(
    left: Column,
    right: Column,
    combine: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Return the union of two vectors, resolving shared word ids with ``combine``. By default ``right`` overwrites."""

    def merge_values(_: Column, old: Column, new: Column) -> Column:
        return coalesce(combine(old, new), new, old) if combine else coalesce(new, old)

    entries = sort_array(
        map_entries(map_zip_with(_as_map(left), _as_map(right), merge_values))
    )
    return struct(entries["key"].alias("index"), entries["value"].alias("data"))


def _as_map(vec: Column) -> Column:
    return map_from_arrays(vec["index"], vec["data"])

"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.tables import as_tuples, run_sql


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(as_tuples(df.toArrow()), key=_row_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates; floats may differ by ``tolerance``."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} should be {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    expected = run_sql(folder, query)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(
        df,
        as_tuples(expected),
        tolerance=1e-6 if "float" in df.schema.simpleString() else 1e-9,
    )


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors cannot reorder rows that differ elsewhere."""
    non_float_keys = [
        _value_sort_key(None if isinstance(value, float) else value) for value in row
    ]
    return non_float_keys + [_value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return 1, [_value_sort_key(element) for element in value]
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right

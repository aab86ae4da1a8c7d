"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it.

    Spark would otherwise re-evaluate it for every reference, and for every element inside a lambda.
    """
    return transform(array(value), func)[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal of SQL type ``data_type`` with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return array_literal(list(values), "array<bigint>")

"""Tests for the stemming pipeline stages, matrix chunking and dense matrix output."""

import json

import pytest
from tests.support.tables import timestamp_at_day
from tomekin.operators import matrix
from tomekin.operators.matrix import Chunking


@pytest.mark.parametrize(
    "options", [{}, {"limit": 10, "count": 2}, {"limit": 1}, {"count": 0}]
)
def test_chunking_requires_exactly_one_valid_option(options):
    with pytest.raises(ValueError):
        Chunking(**options)

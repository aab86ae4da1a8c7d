"""Test beta quantiles against cases where the distribution has a closed form."""

from itertools import product
from math import comb
from statistics import NormalDist

import numpy as np
import pytest

from tomekin.llm.beta import quantiles

pytestmark = pytest.mark.parametrize("share", [0.001, 0.05, 0.5, 0.99])


def test_integer_parameters_match_binomial_tails(share):
    cases = list(product([1, 2, 5, 40, 300], repeat=2))
    for (alpha, beta), x in zip(cases, quantiles(share, *np.array(cases, float).T)):
        n = alpha + beta - 1
        cdf = sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(alpha, n + 1))
        assert cdf == pytest.approx(share, abs=1e-3)


def test_unit_parameter_matches_power_distribution(share):
    shape_params = np.array([0.2, 0.7, 3.5, 1e4, 1e9])
    ones = np.ones(5)
    assert quantiles(share, shape_params, ones) ** shape_params == pytest.approx(
        share, abs=1e-3
    )
    assert 1 - (
        1 - quantiles(share, ones, shape_params)
    ) ** shape_params == pytest.approx(share, abs=1e-3)


def test_extreme_parameters_match_normal_and_degenerate_limits(share):
    normal_quantile, tiny_alpha_quantile, tiny_beta_quantile = quantiles(
        share, np.array([1e10, 1e-30, 5]), np.array([3e10, 5, 1e-30])
    )
    assert NormalDist(0.25, (0.25 * 0.75 / 4e10) ** 0.5).cdf(
        normal_quantile
    ) == pytest.approx(share, abs=1e-3)
    assert (tiny_alpha_quantile, tiny_beta_quantile) == (0, 1)

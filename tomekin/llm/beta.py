"""Quantiles (inverse CDF) of the beta distribution, for which Spark has no built-in function.

On the logit scale the density is smooth and unimodal for all parameter values. It is integrated numerically over a
grid that is fine near the mode and widens exponentially into the tails.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tomekin.llm import tasks

GRID_POINTS = 512
ROWS_PER_BATCH = 256


def quantile_column(
    spark: SparkSession, probability: float, alpha: Column, beta: Column
) -> Column:
    """Apply ``quantiles`` to two columns of positive doubles."""

    def compute_batch(batch: pa.RecordBatch) -> pa.Array:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for start in range(0, batch.num_rows, ROWS_PER_BATCH)
        )
        results = (
            quantiles(probability, chunk["alpha"].to_numpy(), chunk["beta"].to_numpy())
            for chunk in chunks
        )
        return pa.array(np.concatenate([np.empty(0), *results]))

    return tasks.map_rows(spark, compute_batch, "double", alpha=alpha, beta=beta)


def quantiles(probability: float, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Approximate the quantile at ``probability`` for each ``(alpha, beta)`` pair, to a tolerance of 0.001."""
    alpha, beta = alpha[:, None], beta[:, None]
    center = np.log((alpha + 1) / (beta + 1))
    scale = np.sqrt(1 / (alpha + 1) + 1 / (beta + 1))
    # The far tails decay as exp(-alpha t) and exp(-beta t) rather than as a Gaussian.
    left_extent, right_extent = (
        np.arcsinh(8 + 20 / (decay_rate * scale)) for decay_rate in (alpha, beta)
    )
    step = (left_extent + right_extent) / GRID_POINTS
    midpoints = step * (np.arange(GRID_POINTS) + 0.5) - left_extent
    logits = center + scale * np.sinh(midpoints)
    log_density = -alpha * np.logaddexp(0, -logits) - beta * np.logaddexp(0, logits)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        midpoints
    )

    cumulative_mass = masses.cumsum(axis=1)
    excess_mass = cumulative_mass - probability * cumulative_mass[:, -1:]
    bin_index = (excess_mass >= 0).argmax(axis=1, keepdims=True)
    position = (
        bin_index
        + 1
        - np.take_along_axis(excess_mass, bin_index, 1)
        / np.take_along_axis(masses, bin_index, 1)
    )
    return np.exp(
        -np.logaddexp(0, -center - scale * np.sinh(step * position - left_extent))
    ).ravel()

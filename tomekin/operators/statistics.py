"""Histograms, linear regression and outlier bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tomekin.operators.ranking import round_for_ranking


def build_option_grid(spark: SparkSession, **options: Sequence) -> DataFrame:
    """Return the Cartesian product of the option values, so that a report can include combinations with no data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in options.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.drop("id")


def histograms(df: DataFrame, series: Mapping[str, Column], bins: int) -> DataFrame:
    """Compute an equal-width histogram for each named column as ``series, bin, lo, hi, n``, including empty bins.

    The bins span the range of each series' non-null values, padded by 0.5 on both sides if all values are equal.
    The last bin includes its upper edge. A series without values produces no rows. ``df`` is scanned twice.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    structs = [
        struct(lit(name).alias("series"), value.cast("double").alias("x"))
        for name, value in series.items()
    ]
    values = df.select(inline(array(*structs))).where(col("x").isNotNull())

    padding = when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    bounds = values.groupBy("series").agg(
        (F.min("x") - padding).alias("low"), (F.max("x") + padding).alias("high")
    )
    low = col("low")
    span = col("high") - col("low")

    bin_index = least(
        floor(round_for_ranking(bins * (col("x") - low) / span)), lit(bins - 1)
    ).cast("int")
    broadcast_bounds = broadcast(bounds)
    with_bounds = values.join(broadcast_bounds, "series")
    counts = with_bounds.groupBy(
        "series", "low", "high", bin_index.alias("bin")
    ).count()
    by_series = counts.groupBy("series", "low", "high").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    bin_col = col("bin")
    return by_series.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        "series",
        "bin",
        (low + span * bin_col / bins).alias("lo"),
        (low + span * (bin_col + 1) / bins).alias("hi"),
        coalesce(try_element_at("counts", bin_col), lit(0)).alias("n"),
    )


def linear_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares line and return a single ``n, slope, intercept`` row.

    The slope and intercept are null unless ``x`` has at least two distinct values.
    """
    has_distinct_x = F.min(x) < F.max(x)
    return points.agg(
        count("*").alias("n"),
        when(has_distinct_x, regr_slope(y, x)).alias("slope"),
        when(has_distinct_x, regr_intercept(y, x)).alias("intercept"),
    )


def with_mean_band(df: DataFrame, column: str, width: float) -> DataFrame:
    """Add ``mean``, ``mad_root`` and ``in_band``, which flags values strictly within ``width * mad_root`` of the mean.

    ``mad_root`` is the square root of the mean absolute deviation. ``df`` is scanned three times.
    """
    value = col(column)
    mean = lit(df.agg(avg(value)).first()[0]).cast("double")
    mad_root = lit(df.agg(sqrt(avg(F.abs(value - mean)))).first()[0]).cast("double")
    in_band = (value > mean - width * mad_root) & (value < mean + width * mad_root)
    return df.withColumns({"mean": mean, "mad_root": mad_root, "in_band": in_band})

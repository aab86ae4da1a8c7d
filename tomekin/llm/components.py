"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Both steps preserve connectivity and never increase the edge count. Each component converges to a star centered on its
smallest node, in a number of iterations that grows with the logarithm of the largest component's size.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tomekin.llm.skew import SaltedGroups
from tomekin.sources.scratch import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node. ``links`` must be materialized, distinct ``low < high`` edges."""
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(links):
        links = materialize(next(steps)(links).distinct())
    return links.select(col("high").alias("node"), col("low").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every component is a star, meaning any node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("neighbor").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.where("smallest < node and degree > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    edges = SaltedGroups(_symmetrize_edges(links), ["node"], ["neighbor"]).with_totals(
        F.min("neighbor").alias("smallest")
    )
    return edges.where("neighbor > node").selectExpr(
        "least(smallest, node) as low", "neighbor as high"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    edges = SaltedGroups(links, ["high"], ["low"]).with_totals(
        F.min("low").alias("smallest")
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return edges.select(col("smallest").alias("low"), new_high.alias("high"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, low, high, high, low) as (node, neighbor)")

"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and the edge count never grows. Neighbours of a
high-degree node are processed with an aggregate and a join, so they are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backsight.operators.joins import prepare_for_skew_join
from backsight.sources.scratch import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with its `component`, identified by its minimum node. The minimum node itself is omitted."""
    links = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    links = stage(links.where("high != low").distinct(), "links")
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)), "links")
    return links.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("has_lower").alias("has_lower"), F.count("*").alias("links")
    )
    return degrees.where("has_lower AND links > 1").isEmpty()

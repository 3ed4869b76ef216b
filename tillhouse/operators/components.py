"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import iterate_materialized


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` in an edge list with its ``root``, the minimum node of its component."""
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low")).distinct()
    stars = next(
        filter(
            _is_star_forest,
            iterate_materialized(edges, lambda prev: _small_star(_large_star(prev))),
        )
    )
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _find_min_neighbours(edges), "high", "inner")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("hangs").alias("hangs")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("edges") > 1)).isEmpty()

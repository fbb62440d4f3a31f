"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import lookup_join
from skyledger.storage import checkpoint


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest connected node.

    Root nodes have no row of their own in the result.
    """
    src, dst = edge_list_df.columns
    edges = edge_list_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    while True:
        edges = checkpoint(edges.filter(F.col("node") != F.col("lower")).distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("lower", "root")
        edges = _small_star(checkpoint(_large_star(edges)))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if lower."""
    min_neighbours_df = _lowest_neighbours(edges).withColumnRenamed("node", "lower")
    joined_df = lookup_join(edges, min_neighbours_df, ["lower"], spread_by="node")
    return joined_df.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined_df = lookup_join(
        edges, _lowest_neighbours(edges), ["node"], spread_by="lower"
    )
    endpoints = F.explode(F.array("node", "lower"))
    return joined_df.select(endpoints.alias("node"), F.col("lowest").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "lower")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees_df.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()

"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus import stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each points to the minimum id of its component.

    All other ids in the component then have exactly one edge. The number of iterations is
    logarithmic in component size, and a node's neighbours are never collected into a list.
    """
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        parents = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = edges.join(parents, "low", "left")
        large_star = stored(
            large_star.select("high", F.coalesce("lowest", "low").alias("low"))
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = large_star.join(_min_neighbours(large_star), "high").select(
            new_high, "lowest"
        )
        edges = stored(small_star.toDF("high", "low").distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize, because Spark only splits a skewed join when both sides are plain shuffles.
    return stored(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees.where((F.col("leaf") == 1) & (F.col("links") > 1)).isEmpty()

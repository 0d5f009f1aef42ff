"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.joins import lookup_join
from gridstar.storage import Scratch


def connected_components(
    edges: DataFrame, source: str, target: str, store: Scratch | None = None
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it. That root node has no row.

    The number of iterations is logarithmic in the length of the longest path, and the edge count never grows. A
    node's neighbours are only aggregated to their minimum, never collected. The result is materialized in ``store``.
    """
    store = store or Scratch(edges.sparkSession)
    oriented_edges = edges.select(
        F.greatest(source, target).alias("high"), F.least(source, target).alias("low")
    )
    with Scratch(edges.sparkSession) as scratch:
        oriented_edges = scratch.keep(oriented_edges.where("high > low").distinct())
        while True:
            oriented_edges = scratch.keep(_small_star(_large_star(oriented_edges)))
            if oriented_edges.where("moved").isEmpty():
                return store.keep(
                    oriented_edges.selectExpr("high AS node", "low AS component")
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.expr("bool_or(moved) AS moved"))
    )

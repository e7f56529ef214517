"""Driver networks from results: team-mate components and PageRank on
finishing comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components, finishing_order_pagerank
from paddock.plans.careers import entries


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected components of drivers linked by sharing a team in a race.

    Every driver of an entry is a vertex, alone if never a team-mate;
    component_id is the smallest driver id in the component.
    """
    rows = entries(results).where(F.col("driverId").isNotNull())
    vertices = rows.select(F.col("driverId").alias("v")).distinct()
    groups = (rows.where(F.col("raceId").isNotNull() & F.col("constructorId").isNotNull())
              .select(F.col("driverId").alias("v"),
                      F.struct("raceId", "constructorId").alias("g")).distinct())
    labels = connected_components(vertices, groups)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("v").alias("driver_id"), F.col("component").alias("component_id"),
        "component_size")


def win_graph_pagerank(results: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of drivers where each beaten driver points at those ahead."""
    placed = (entries(results).where(F.col("position").isNotNull()
                                     & F.col("driverId").isNotNull()
                                     & F.col("raceId").isNotNull())
              .groupBy(F.col("raceId").alias("race"), F.col("driverId").alias("v"))
              .agg(F.min("position").alias("place")))
    return finishing_order_pagerank(placed, damping).select(
        F.col("v").alias("driver_id"), "score")

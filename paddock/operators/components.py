"""Groups of linked items as small stars.

Links point from the smaller item to the larger. Each round does two things:
every item hands its other smaller neighbours to the smallest one, and every
link moves on to the smallest neighbour of its smaller end. Rounds grow with
the logarithm of the longest chain, and links never outnumber the given ones.
An item may have very many larger neighbours, but nothing here gathers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_linked(links: DataFrame) -> DataFrame:
    """item and root, the smallest item that links (a, b) with a < b reach from
    it, for every item that is not a root itself. Items can be of any type that
    has an order."""
    links = links.select("a", "b").distinct().checkpoint()
    single = False
    while True:
        parents = links.groupBy("b").agg(F.min("a").alias("least")).checkpoint()
        handed = (links.join(parents, "b").select("least", F.explode(F.array(
            "b", F.when(F.col("a") != F.col("least"), F.col("a")))).alias("b")).where("b is not null"))
        above = parents.toDF("a", "next")
        moved = (handed.toDF("a", "b").join(above, "a", "left")
                 .select(F.coalesce("next", "a").alias("a"), "b", F.col("next").isNotNull().alias("moved"))
                 .groupBy("a", "b").agg(F.max("moved").alias("moved")).checkpoint())
        state = moved.agg(F.max("moved"), F.count(F.lit(1)), F.count_distinct("b")).first()
        links = moved.select("a", "b")
        # A round that starts with several smaller ends of one item may link roots to each other.
        if single and not state[0]:
            return links.toDF("root", "item").select("item", "root")
        single = state[1] == state[2]

"""Two-way effects: split a measured value into what each of two factors adds.

The effects minimise the squared error plus a penalty on their squares. The
rows are summed per pair of factor levels once; conjugate gradients then solve
for one factor, with the other eliminated. Each step is two joins and two
aggregations over the pairs, and only four sums reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import scratch_root


def two_way_effects(rows: DataFrame, shrinkage: float, tolerance: float = 1e-7,
                    max_iterations: int = 500) -> tuple[DataFrame, DataFrame]:
    """Effects of the levels of columns `a` and `b` on column `y`.

    Minimises the sum of (y - a - b)^2 over rows plus shrinkage times the sum
    of all squared effects. Returns two frames, (a, n, effect) and (b, n,
    effect), with n the rows of each level; both are empty for no rows. a, b
    and y must not be null. Fails if it has not converged after max_iterations.
    """
    scratch_root(rows.sparkSession)
    pairs = (rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"), F.sum("y").alias("s"))
             .checkpoint())
    of_a = pairs.groupBy("a").agg(F.sum("w").alias("n"), F.sum("s").alias("s")).checkpoint()
    of_b = pairs.groupBy("b").agg(F.sum("w").alias("n"), F.sum("s").alias("s")).checkpoint()
    weights = pairs.select("a", "b", "w")

    def pulled(column: str, state: DataFrame) -> DataFrame:
        """The part of column that passes through the eliminated factor: b, pulled."""
        through = (weights.join(state.select("b", column), "b")
                   .groupBy("a").agg(F.sum(F.col("w") * F.col(column)).alias("v"))
                   .join(of_a.select("a", "n"), "a")
                   .select("a", (F.col("v") / (F.col("n") + shrinkage)).alias("v")))
        return weights.join(through, "a").groupBy("b").agg(F.sum(F.col("w") * F.col("v")).alias("pulled"))

    share = weights.join(of_a.select("a", (F.col("s") / (F.col("n") + shrinkage)).alias("v")), "a")
    state = (of_b.join(share.groupBy("b").agg(F.sum(F.col("w") * F.col("v")).alias("v")), "b")
             .select("b", "n", F.lit(0.0).alias("x"), (F.col("s") - F.col("v")).alias("r"))
             .withColumn("p", F.col("r") / (F.col("n") + shrinkage)).checkpoint())
    scale = F.col("n") + shrinkage
    size = first_size = state.agg(F.sum(F.col("r") * F.col("r") / scale)).first()[0] or 0.0
    for _ in range(max_iterations):
        if size <= tolerance ** 2 * first_size:
            break
        moved = (state.join(pulled("p", state), "b")
                 .withColumn("q", scale * F.col("p") - F.col("pulled")).drop("pulled").checkpoint())
        pq, rq, qq = moved.agg(F.sum(F.col("p") * F.col("q")), F.sum(F.col("r") * F.col("q") / scale),
                               F.sum(F.col("q") * F.col("q") / scale)).first()
        step = size / pq
        new_size = max(size - 2 * step * rq + step * step * qq, 0.0)
        state = (moved.withColumn("x", F.col("x") + step * F.col("p"))
                 .withColumn("r", F.col("r") - step * F.col("q"))
                 .withColumn("p", F.col("r") / scale + new_size / size * F.col("p")).drop("q"))
        size = new_size
    else:
        raise RuntimeError("effects did not converge")
    b = state.select("b", "n", F.col("x").alias("effect")).checkpoint()
    a = (weights.join(b.select("b", "effect"), "b")
         .groupBy("a").agg(F.sum(F.col("w") * F.col("effect")).alias("v")).join(of_a, "a")
         .select("a", "n", ((F.col("s") - F.col("v")) / (F.col("n") + shrinkage)).alias("effect")))
    return a, b

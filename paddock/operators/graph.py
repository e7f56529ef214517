"""Iterative graph steps as DataFrame jobs.

Each iteration is a few joins and aggregations over the whole graph; the
Python loop only decides when to stop, from one aggregated number per
iteration. Lineage is cut with checkpoint() every few iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.components import smallest_linked
from paddock.session import scratch_root

CHECKPOINT_EVERY = 4
#: Earlier iterations that the next one is mixed from.
REMEMBERED = 2


def _cut(df: DataFrame, i: int) -> DataFrame:
    """Materialise an iteration: a reliable checkpoint every few iterations,
    otherwise a persisted copy that the next iteration releases."""
    if i % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist()


def _release(df: DataFrame | None) -> None:
    if df is not None and df.is_cached:
        df.unpersist()


def connected_components(vertices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of the graph linking vertices that share a group.

    vertices: column `v`; memberships: columns `v`, `g` (a vertex in a group).
    Instead of linking every pair in a group, each vertex links to the
    group's smallest vertex, which has the same components and grows
    linearly with the memberships. Returns `v`, `component` (smallest vertex id).
    """
    scratch_root(vertices.sparkSession)
    smallest = F.min("v").over(Window.partitionBy("g"))
    links = memberships.select(smallest.alias("a"), F.col("v").alias("b")).where("a < b")
    roots = smallest_linked(links).toDF("v", "root")
    return (vertices.select("v").distinct().join(roots, "v", "left")
            .select("v", F.coalesce("root", "v").alias("component")))


def finishing_order_pagerank(placed: DataFrame, damping: float = 0.85,
                             tolerance: float = 1e-12, max_iterations: int = 300) -> DataFrame:
    """PageRank where, in every race, each driver points at every driver
    placed ahead with weight one; weights add over races.

    placed: columns `race`, `v`, `place` (one row per driver and race). The
    flow into a driver in one race is the sum over drivers placed behind of
    their score divided by their total out-weight: a suffix sum over the
    race ordered by place, so no pair of drivers is ever materialised.
    Drivers with no one ahead in any race spread their score evenly.
    Each iteration starts from a mix of the last ones (Anderson acceleration),
    which takes about a third of the iterations; it ends as without, when one
    more flow of scores changes them by less than tolerance.
    Returns `v`, `score`; scores sum to 1.
    """
    spark = placed.sparkSession
    scratch_root(spark)
    behind = placed.withColumn("ahead", F.count(F.lit(1)).over(
        _range_window(["race"], "place", lower=None, upper=-1)))
    out_weight = behind.groupBy("v").agg(F.sum("ahead").alias("w"))
    placed_w = placed.join(out_weight, "v").checkpoint(eager=True)
    vertices = out_weight.select("v", "w").checkpoint(eager=True)
    n = vertices.count()
    if not n:
        return vertices.select("v", F.lit(0.0).alias("score"))
    state = vertices.select("v", "w", F.lit(1.0 / n).alias("score"),
                            F.expr("cast(array() as array<struct<flowed: double, change: double>>)").alias("earlier"))
    # Score held by drivers with no one ahead; at the start, their share.
    dangling = vertices.where(F.col("w") == 0).count() / n
    previous = None
    for i in range(1, max_iterations + 1):
        share = placed_w.join(state.select("v", "score"), "v").withColumn(
            "x", F.when(F.col("w") > 0, F.col("score") / F.col("w")).otherwise(F.lit(0.0)))
        inflow = (share.withColumn("from_behind", F.coalesce(F.sum("x").over(
            _range_window(["race"], "place", lower=1, upper=None)), F.lit(0.0)))
            .groupBy("v").agg(F.sum("from_behind").alias("inflow")))
        flowed = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
        new = _cut(state.join(inflow, "v", "left").withColumn("flowed", flowed)
                   .select("v", "w", "flowed", (F.col("flowed") - F.col("score")).alias("change"), "earlier"), i)
        delta, steps, dangling = _next_mix(new, min(i - 1, REMEMBERED))
        _release(previous)
        previous = new
        if delta < tolerance:
            return new.select("v", F.col("flowed").alias("score"))
        score = F.col("flowed")
        for k, step in enumerate(steps):
            score = score - F.lit(step) * (F.col("flowed") - F.col("earlier")[k]["flowed"])
        state = new.select("v", "w", score.alias("score"), F.slice(
            F.concat(F.array(F.struct("flowed", "change")), "earlier"), 1, REMEMBERED).alias("earlier"))
    raise RuntimeError(f"scores still changed by {delta} after {max_iterations} iterations")


def _next_mix(new: DataFrame, remembered: int) -> tuple[float, list[float], float]:
    """How much the scores changed, the steps towards earlier iterations that leave
    the least change by least squares, and the dangling mass after these steps. One
    pass over the scores gives all sums."""
    earlier = [F.col("earlier")[k] for k in range(remembered)]
    less = [F.col("change") - e["change"] for e in earlier]
    held = [F.sum(F.when(F.col("w") == 0, c)) for c in (F.col("flowed"), *[e["flowed"] for e in earlier])]
    products = [F.sum(a * b) for a in less for b in (*less, F.col("change"))]
    delta, *sums = new.agg(F.sum(F.abs("change")), *held, *products).first()
    mass = [m or 0.0 for m in sums[:remembered + 1]]
    table = np.array(sums[remembered + 1:], float).reshape(remembered, remembered + 1)
    scale = np.sqrt(np.maximum(np.diag(table), np.finfo(float).tiny))
    steps = np.linalg.lstsq(table[:, :-1] / np.outer(scale, scale), table[:, -1] / scale, rcond=1e-12)[0] / scale
    return delta, steps.tolist(), mass[0] - sum(s * (mass[0] - m) for s, m in zip(steps.tolist(), mass[1:]))


def _range_window(partition, order, lower, upper):
    w = Window.partitionBy(*partition).orderBy(order)
    lo = Window.unboundedPreceding if lower is None else lower
    hi = Window.unboundedFollowing if upper is None else upper
    return w.rangeBetween(lo, hi)

"""Ranking without one-task windows.

rank() OVER (PARTITION BY p ORDER BY o) as Spark runs it sends each value of
p to one task, and a global rank (no p) sends everything to one task. Here
rows that tie on (p, o) are first collapsed by aggregation, so a value held
by a third of all rows costs one row per map task. The distinct sort values
are then range-partitioned on (p, o): a large p spreads over many tasks,
each task ranks its slice, and per-slice row counts give the offsets. Ranks
are joined back to the rows on (p, o), NULL equal to NULL. The input is
checkpointed first, so whatever produced it runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import scratch_root

ASC = "asc"
DESC = "desc"


def _sort_col(name: str, direction: str) -> Column:
    # Spark's defaults: ascending puts NULL first, descending puts NULL last.
    return F.col(name).asc_nulls_first() if direction == ASC else F.col(name).desc_nulls_last()


def rank_by(df: DataFrame, order: Sequence[tuple[str, str]],
            partition_by: Sequence[str] = (), rank_col: str = "rank",
            slices: int | None = None) -> DataFrame:
    """df plus rank_col = rank() within partition_by by the given order.

    order is a list of (column, "asc" | "desc"). Equal rows share a rank and
    the next rank skips (1, 1, 3).
    """
    spark = df.sparkSession
    order_cols = [c for c, _ in order]
    keys = list(partition_by) + order_cols
    sort = [F.col(p).asc_nulls_first() for p in partition_by] + [_sort_col(c, d) for c, d in order]
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))

    scratch_root(spark)
    # The rows are read twice (tie counts, then the join back); materialise
    # them once so the plan that produced them runs once.
    df = df.checkpoint(eager=True)
    values = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .repartitionByRange(n, *sort)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))

    before = Window.partitionBy("_slice", *partition_by).orderBy(*sort) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = values.withColumn("_ahead_local", F.coalesce(F.sum("_rows").over(before), F.lit(0)))

    earlier = Window.partitionBy(*partition_by).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("_slice", *partition_by).agg(F.sum("_rows").alias("_slice_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)))
               .drop("_slice_rows"))
    if not partition_by:
        # One row per slice: bounded by the slice count.
        offsets = F.broadcast(offsets)

    o = offsets.alias("o")
    lv = local.alias("l")
    cond = F.col("l._slice") == F.col("o._slice")
    for p in partition_by:
        cond = cond & F.col(f"l.`{p}`").eqNullSafe(F.col(f"o.`{p}`"))
    ranked_values = (lv.join(o, cond, "inner")
                     .select(*[F.col(f"l.`{k}`").alias(k) for k in keys],
                             (F.lit(1) + F.col("o._offset") + F.col("l._ahead_local"))
                             .cast("int").alias(rank_col)))

    r = ranked_values.alias("r")
    d = df.alias("d")
    cond = None
    for k in keys:
        c = F.col(f"d.`{k}`").eqNullSafe(F.col(f"r.`{k}`"))
        cond = c if cond is None else cond & c
    return d.join(r, cond, "inner").select(*[F.col(f"d.`{c}`") for c in df.columns],
                                           F.col(f"r.`{rank_col}`"))


def top_k_with_ties(df: DataFrame, order: Sequence[tuple[str, str]], k: int,
                    partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most k; ties at the boundary are all kept."""
    return rank_by(df, order, partition_by, rank_col).where(F.col(rank_col) <= k)

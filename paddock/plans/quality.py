"""Raw-feed audits: per-table profile, orphan references and a comparison
of a later delivery with the first one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keyed import any_null
from paddock.plans.feed import LAP_KEY, STOP_KEY

RAW_KEYS = {
    "circuits": ("circuitId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "races": ("raceId",),
    "results": ("resultId",),
    "results_late": ("resultId",),
    "lap_times": LAP_KEY,
    "lap_times_late": LAP_KEY,
    "pit_stops": STOP_KEY,
    "qualifying": ("qualifyId",),
}

# (child table, child column, parent table, parent column)
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results_late", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results_late", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results_late", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(name: str, df: DataFrame, keys) -> DataFrame:
    """rows, repeated rows, rows with a NULL key part, conflicting keys.

    Distinct rows are counted first (NULL equal to NULL), then grouped by
    key; both steps combine map-side, so heavily repeated rows stay cheap.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("_n").alias("_rows"),
                                               F.count(F.lit(1)).alias("_versions"))
    nullkey = any_null(keys)
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_versions").alias("_distinct"),
        F.coalesce(F.sum(F.when(nullkey, F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(~nullkey & (F.col("_versions") >= 2)).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint")
             .alias("rows"),
             (F.coalesce("rows", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("bigint")
             .alias("repeated_rows"),
             F.col("null_key_rows").cast("bigint"), "conflicting_keys")


def raw_feed_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per raw table given, in the order of RAW_KEYS."""
    return _union([table_profile(n, tables[n], RAW_KEYS[n]) for n in RAW_KEYS if n in tables])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows (repeats counted) whose non-NULL value
    matches no parent key, and the number of such distinct values.

    Each child table is read once: its reference columns are stacked into
    (child column, parent, value) rows and counted, so a frequent value is
    one row, and one anti-join of the counts against every parent's keys,
    tagged by parent, finds the orphans. References without
    orphans report zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    stacked = []
    for child in dict.fromkeys(c for c, _, _, _ in REFERENCES):
        refs = [(col, parent) for c, col, parent, _ in REFERENCES if c == child]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
                     F.col(col).alias("value")) for col, parent in refs]))
        stacked.append(tables[child].select(pairs.alias("r")).select(
            F.lit(child).alias("child_table"), "r.child_column", "r.parent_table", "r.value"))
    values = (_union(stacked).where(F.col("value").isNotNull())
              .groupBy("child_table", "child_column", "parent_table", "value").agg(F.count(F.lit(1)).alias("rows")))
    parents = _union([tables[p].select(F.lit(p).alias("parent_table"), F.col(pcol).alias("value"))
                      for p, pcol in dict.fromkeys((p, pc) for _, _, p, pc in REFERENCES)]
                     ).where(F.col("value").isNotNull()).distinct()
    orphans = (values.join(parents, ["parent_table", "value"], "left_anti")
               .groupBy("child_table", "child_column", "parent_table")
               .agg(F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")))
    listed = spark.createDataFrame([(c, col, p) for c, col, p, _ in REFERENCES],
                                   "child_table string, child_column string, parent_table string")
    return (listed.join(orphans, ["child_table", "child_column", "parent_table"], "left")
            .select("child_table", "child_column", "parent_table",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values")))


def delivery_diff(name: str, first: DataFrame, late: DataFrame, keys) -> DataFrame:
    """How many keys of a later delivery are new, changed or unchanged.

    Each late row meets the first delivery's rows of its key in one join, so the
    first delivery is shuffled once at most, and not at all if the later one is small.
    """
    others = [c for c in late.columns if c not in keys]
    lt = late.where(~any_null(keys)).dropDuplicates()
    met = (lt.select(*keys, F.struct(*others, F.lit(1)).alias("_late"))
           .join(first.select(*keys, F.struct(*others, F.lit(1)).alias("_first")), list(keys))
           .groupBy(*keys).agg(F.max(F.col("_late").eqNullSafe(F.col("_first"))).alias("_same")))
    flags = lt.select(*keys).distinct().join(met, list(keys), "left")
    return flags.agg(F.count(F.lit(1)).alias("late_keys"),
                     F.count_if(F.col("_same").isNull()).alias("inserted"),
                     F.count_if("_same").alias("unchanged")).select(
        F.lit(name).alias("table_name"), "late_keys", "inserted",
        (F.col("late_keys") - F.col("inserted") - F.col("unchanged")).alias("updated"),
        "unchanged")


def late_delivery_diff(tables: dict[str, DataFrame]) -> DataFrame:
    return delivery_diff("results_late", tables["results"], tables["results_late"],
                         RAW_KEYS["results"]).unionByName(
        delivery_diff("lap_times_late", tables["lap_times"], tables["lap_times_late"], LAP_KEY))

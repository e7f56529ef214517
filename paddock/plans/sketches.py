"""Approximate aggregates with stated error: lap-time quantiles per circuit
and distinct drivers per team. Both use Spark's mergeable sketches, which
combine map-side, so a circuit or team with very many rows costs one sketch
per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.feed import LAP_KEY, circuits_by_id, distinct_keyed, races_by_id

# percentile_approx accuracy: relative rank error is 1 / accuracy (0.0001),
# well inside the 0.01 allowed.
QUANTILE_ACCURACY = 10000
# HyperLogLog++ relative standard deviation; small counts are exact.
DISTINCT_RSD = 0.01


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              circuits: DataFrame) -> DataFrame:
    laps = (distinct_keyed(lap_times, LAP_KEY).where(F.col("milliseconds").isNotNull())
            .join(races_by_id(races).select("raceId", "circuitId"), "raceId", "inner")
            .join(circuits_by_id(circuits).select("circuitId"), "circuitId", "inner"))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (laps.groupBy("circuitId").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select(F.col("circuitId").alias("circuit_id"), "laps",
                    F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p90_ms")))


def approx_distinct_drivers_per_team(results: DataFrame) -> DataFrame:
    rows = (results.where(F.col("resultId").isNotNull() & F.col("driverId").isNotNull()
                          & F.col("constructorId").isNotNull()).dropDuplicates())
    return (rows.groupBy("constructorId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("driverId", DISTINCT_RSD).alias("drivers"))
        .select(F.col("constructorId").alias("constructor_id"), "entries", "drivers"))

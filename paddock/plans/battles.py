"""Who raced whom: pairs of drivers on track, and pit stops made to pass a rival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RACER = ["race_id", "driver_id"]


def elapsed_times(laps: DataFrame) -> DataFrame:
    """Race time of every driver at every lap for which all laps so far are timed."""
    so_far = Window.partitionBy(*RACER).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    return (laps.where("lap >= 1").select(*RACER, "lap", F.sum("milliseconds").over(so_far).alias("elapsed"),
                                          F.count("milliseconds").over(so_far).alias("timed"))
            .where("timed = lap").drop("timed"))


def track_battles(laps: DataFrame, within_ms: int = 1000) -> DataFrame:
    """Longest runs of laps on which two drivers are within_ms of each other or less.

    `laps` are processed lap times, one row per race, driver and lap. They are shuffled
    once, by race. Ordered by race time, each driver of a lap is paired only with those
    up to within_ms behind. lead_changes passes over laps on which both times are equal.
    """
    times = elapsed_times(laps.select(*RACER, "lap", "milliseconds").repartition("race_id"))
    close = Window.partitionBy("race_id", "lap").orderBy("elapsed").rangeBetween(0, within_ms)
    behind = F.collect_list(F.struct("driver_id", "elapsed")).over(close)
    gap, other = F.col("behind.elapsed") - F.col("elapsed"), F.col("behind.driver_id")
    # Of two drivers with equal times each is found from the other, so one order is kept.
    pairs = (times.withColumn("behind", behind).withColumn("behind", F.explode("behind"))
             .where((gap > 0) | (F.col("driver_id") < other))
             .select("race_id", "lap", F.least("driver_id", other).alias("driver_a"),
                     F.greatest("driver_id", other).alias("driver_b"), gap.alias("gap"),
                     F.when(gap > 0, F.col("driver_id")).alias("leader")))
    pair = ["race_id", "driver_a", "driver_b"]
    by_lap = Window.partitionBy(*pair).orderBy("lap")
    runs = pairs.withColumn("run", F.col("lap") - F.row_number().over(by_lap))
    earlier = Window.partitionBy(*pair, "run").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    changed = F.col("leader") != F.last("leader", ignorenulls=True).over(earlier)
    return (runs.withColumn("changed", F.coalesce(changed, F.lit(False)).cast("long")).groupBy(*pair, "run")
            .agg(F.min("lap").cast("int").alias("first_lap"), F.max("lap").cast("int").alias("last_lap"),
                 F.min("gap").cast("long").alias("closest_ms"), F.sum("changed").alias("lead_changes")).drop("run"))


def undercut_outcomes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stops made before the rival one place ahead stopped, and whether they paid off.

    A driver stops on `lap`; a rival whose place on the lap before was one smaller stops
    next on `rival_lap`, later than that, and the driver not again until then. `gained`
    compares places on the lap after; NULL if one of them has none there. Places are the
    smallest position a driver has on a lap; repeated rows change nothing.
    Laps and stops are shuffled once by race, and once more to look up the driver's place.
    """
    key = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap"]
    driven = lap_times.select(*key, F.col("position").alias("place"), F.lit(False).alias("stops"))
    stopped = pit_stops.select(*key, F.lit(None).cast(driven.schema["place"].dataType).alias("place"), F.lit(True).alias("stops"))
    laps = (driven.union(stopped).dropna(subset=[*RACER, "lap"]).repartition("race_id")
            .groupBy(*RACER, "lap").agg(F.min("place").alias("place"), F.max("stops").alias("stops")))
    by_lap = Window.partitionBy(*RACER).orderBy("lap")
    # Backwards, so that each lap adds itself to what is known of the later ones.
    later = Window.partitionBy(*RACER).orderBy(F.col("lap").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # Each stop with the one after it and the place on the next lap; each lap with the next such stop.
    stop = F.when(F.col("stops"), F.struct("lap", "following", "after"))
    planned = (laps.withColumn("following", F.min(F.when(F.col("stops"), F.col("lap"))).over(later))
               .withColumn("after", F.min("place").over(by_lap.rangeBetween(1, 1)))
               .withColumn("stop", F.min(stop).over(later)).where("place is not null and stop is not null"))
    ahead = Window.partitionBy("race_id", "lap").orderBy("place").rangeBetween(-1, -1)
    found = (planned.withColumn("rivals", F.collect_list(F.struct("driver_id", "stop")).over(ahead))
             .where("stop.lap = lap + 1")
             .select("race_id", "driver_id", "stop.lap", "stop.following", F.explode("rivals").alias("rival"))
             .where("rival.stop.lap > lap and (following is null or following > rival.stop.lap)")
             .select("race_id", "driver_id", "lap", F.col("rival.driver_id").alias("rival_id"),
                     F.col("rival.stop.lap").alias("rival_lap"), F.col("rival.stop.after").alias("rivals")))
    own = laps.where("place is not null").select(*RACER, (F.col("lap") - 1).alias("rival_lap"), F.col("place").alias("own"))
    return (found.join(own, [*RACER, "rival_lap"], "left")
            .select("race_id", "driver_id", "lap", "rival_id", "rival_lap", (F.col("own") < F.col("rivals")).alias("gained")))

"""Lap-timing analytics: fastest laps, lap records, pace, position changes,
gaps to the leader and laps led; and pit-stop analytics.

Per-race minimums are found by aggregation and joined back on (race, time),
so a race with very many laps spreads over many tasks. Windows are
partitioned by race and driver, whose groups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import ASC, rank_by
from paddock.plans.feed import LAP_KEY, STOP_KEY, circuits_by_id, distinct_keyed, races_by_id


def _laps(lap_times: DataFrame, strict: bool = False) -> DataFrame:
    return distinct_keyed(lap_times, LAP_KEY, strict, "lap_times", together=("raceId", "driverId"))


def _timed_laps(lap_times: DataFrame) -> DataFrame:
    return lap_times.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                           & F.col("lap").isNotNull() & F.col("milliseconds").isNotNull())


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every timed lap equal to its race's minimum lap time; ties all kept.

    Exact repeats do not change a minimum, so minimums are taken over the raw
    rows (combined map-side) and only the matching laps are de-duplicated.
    """
    timed = _timed_laps(lap_times)
    best = timed.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return (timed.join(best, ["raceId", "milliseconds"], "left_semi").dropDuplicates()
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "lap", "milliseconds", "time"))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """All-time fastest timed lap of each circuit over every race held there.

    Race minimums are rolled up to circuits first; only laps equal to their
    circuit's record are joined back and de-duplicated.
    """
    timed = _timed_laps(lap_times)
    venues = (races_by_id(races).select("raceId", "race_year", "circuitId")
              .join(circuits_by_id(circuits), "circuitId", "inner"))
    race_best = timed.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    record = (race_best.join(venues, "raceId").groupBy("circuitId")
              .agg(F.min("milliseconds").alias("milliseconds")))
    record_by_race = venues.join(record, "circuitId")
    return (timed.join(record_by_race, ["raceId", "milliseconds"], "inner")
            .select(F.col("circuitId").alias("circuit_id"), "circuit_name",
                    F.col("raceId").alias("race_id"), "race_year",
                    F.col("driverId").alias("driver_id"), "lap", "milliseconds", "time")
            .dropDuplicates().drop("time"))


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, timed laps, best, mean and sample spread."""
    return (_laps(lap_times).groupBy("raceId", "driverId").agg(
        F.count_distinct("lap").alias("laps"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"))
        .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                "laps", "timed_laps", "best_ms", "mean_ms", "stddev_ms"))


def _by_driver_lap():
    return Window.partitionBy("raceId", "driverId").orderBy("lap")


def overtakes_per_race(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive laps of the same driver."""
    laps = _laps(lap_times, strict=True)
    paired = (laps.withColumn("prev_lap", F.lag("lap").over(_by_driver_lap()))
              .withColumn("prev_position", F.lag("position").over(_by_driver_lap()))
              .where(F.col("prev_lap") == F.col("lap") - 1)
              .withColumn("change", F.col("prev_position") - F.col("position")))
    return (paired.groupBy("raceId").agg(
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0))
        .cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0))
        .cast("bigint").alias("places_lost"),
        F.count_if(F.col("change") != 0).alias("position_changes"))
        .select(F.col("raceId").alias("race_id"), "places_gained", "places_lost",
                "position_changes"))


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time through each lap and the gap to the quickest elapsed
    time at the same lap; NULL when a lap 1..L is missing or untimed."""
    laps = _laps(lap_times, strict=True)
    upto = _by_driver_lap().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), 1).otherwise(0)
    run = (laps.withColumn("_timed", F.sum(counted).over(upto))
           .withColumn("_sum", F.sum(F.when(F.col("lap") >= 1, F.col("milliseconds"))
                                     .cast("bigint")).over(upto)))
    elapsed = run.select(
        "raceId", "driverId", "lap",
        F.when((F.col("lap") >= 1) & (F.col("_timed") == F.col("lap")), F.col("_sum"))
        .alias("elapsed_ms"))
    at_lap = Window.partitionBy("raceId", "lap")
    return elapsed.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(at_lap)).alias("gap_ms"))


def race_lap_leaders(lap_times: DataFrame) -> DataFrame:
    """Per race and driver, the number of laps completed in first place."""
    return (_laps(lap_times).where(F.col("position") == 1)
            .groupBy("raceId", "driverId").agg(F.count_distinct("lap").alias("laps_led"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "laps_led"))


def _stops(pit_stops: DataFrame, strict: bool = False) -> DataFrame:
    return distinct_keyed(pit_stops, STOP_KEY, strict, "pit_stops")


def stint_lengths(pit_stops: DataFrame) -> DataFrame:
    """Laps since the previous stop (or since the start for the first stop)."""
    stops = _stops(pit_stops, strict=True)
    order = Window.partitionBy("raceId", "driverId").orderBy(
        "lap", F.expr("try_cast(stop AS BIGINT)"), "stop")
    return stops.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
        (F.col("lap") - F.coalesce(F.lag("lap").over(order), F.lit(0))).cast("int")
        .alias("stint_laps"))


QUICK_PERCENT = 107


def stint_degradation(lap_times: DataFrame, pit_stops: DataFrame,
                      quick_percent: int = QUICK_PERCENT) -> DataFrame:
    """Per race, driver and stint: its laps, and how lap times change over it.

    The lap of a stop ends its stint. Mean and slope (milliseconds per lap, by
    least squares) use the quick laps only, those within quick_percent of the
    race's fastest lap, so that slow laps behind a safety car do not count as wear.
    """
    laps = _laps(lap_times)
    stops = (pit_stops.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                             & F.col("lap").isNotNull())
             .select("raceId", "driverId", "lap").distinct())
    driven = (laps.select("raceId", "driverId", "lap", "milliseconds", F.lit(0).alias("stop"))
              .unionByName(stops.withColumn("stop", F.lit(1)), allowMissingColumns=True))
    earlier = _by_driver_lap().rangeBetween(Window.unboundedPreceding, -1)
    numbered = driven.withColumn("stint", (F.coalesce(F.sum("stop").over(earlier), F.lit(0)) + 1).cast("int"))
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("best"))
    quick = F.when(F.col("milliseconds").cast("bigint") * 100 <= F.col("best").cast("bigint") * quick_percent,
                   F.col("milliseconds"))
    timed = (numbered.where("stop = 0").join(best, "raceId").withColumn("quick", quick)
             .withColumn("quick_lap", F.when(F.col("quick").isNotNull(), F.col("lap"))))
    return (timed.groupBy("raceId", "driverId", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count("quick").alias("quick_laps"), F.avg("quick").alias("mean_ms"),
        F.when(F.min("quick_lap") < F.max("quick_lap"), F.regr_slope("quick", "lap")).alias("slope_ms"))
        .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint",
                "first_lap", "last_lap", "quick_laps", "mean_ms", "slope_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops and their total, shortest and longest time."""
    return (_stops(pit_stops).groupBy("raceId", "driverId").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
        F.max("milliseconds").alias("longest_ms"))
        .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                "stops", "total_ms", "shortest_ms", "longest_ms"))


def team_pit_stop_performance(pit_stops: DataFrame, results: DataFrame,
                              races: DataFrame) -> DataFrame:
    """Per season and team: stops, timed stops, mean and best stop time.

    A stop belongs to every team its driver was entered for in that race.
    """
    entries = (results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                             & F.col("constructorId").isNotNull())
               .select("raceId", "driverId", "constructorId").dropDuplicates())
    stops = (_stops(pit_stops).join(entries, ["raceId", "driverId"], "inner")
             .join(races_by_id(races).select("raceId", "race_year"), "raceId", "inner"))
    return (stops.groupBy("race_year", "constructorId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("milliseconds").alias("timed_stops"),
        F.avg("milliseconds").alias("mean_ms"),
        F.min("milliseconds").alias("best_ms"))
        .select("race_year", F.col("constructorId").alias("constructor_id"), "stops",
                "timed_stops", "mean_ms", "best_ms"))


def fastest_pit_crews(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, teams ranked by the exact median of their stop times, with
    the number of timed stops behind it; teams that tie share a rank.

    A stop belongs to every team its driver was entered for in that race.
    """
    entries = (results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                             & F.col("constructorId").isNotNull())
               .select("raceId", "driverId", "constructorId").dropDuplicates())
    stops = (_stops(pit_stops).where(F.col("milliseconds").isNotNull())
             .join(entries, ["raceId", "driverId"])
             .join(races_by_id(races).select("raceId", "race_year"), "raceId"))
    crews = stops.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("stops"), F.median("milliseconds").alias("median_ms"))
    return rank_by(crews, [("median_ms", ASC)], partition_by=["race_year"])


NEUTRALISED_RATIO = 1.2


def neutralised_laps(lap_times: DataFrame, ratio: float = NEUTRALISED_RATIO) -> DataFrame:
    """Laps run by the whole field well above the race's typical pace (safety
    car or stoppage periods): the median lap time across drivers at that lap
    is at least `ratio` times the median of all the race's timed laps.

    Medians are exact per race and per lap; both groups are bounded by the
    laps and drivers of one race.
    """
    laps = _laps(lap_times).where(F.col("milliseconds") > 0)
    per_lap = laps.groupBy("raceId", "lap").agg(
        F.count(F.lit(1)).alias("drivers"), F.median("milliseconds").alias("median_ms"))
    per_race = laps.groupBy("raceId").agg(F.median("milliseconds").alias("race_median_ms"))
    return (per_lap.join(per_race, "raceId")
            .where(F.col("median_ms") >= F.lit(ratio) * F.col("race_median_ms"))
            .select(F.col("raceId").alias("race_id"), "lap", "drivers", "median_ms",
                    "race_median_ms",
                    (F.col("median_ms") / F.col("race_median_ms")).alias("pace_ratio")))

"""Queries over the timing text of the feed: qualifying gaps to pole, an
audit of pit-stop duration text against its milliseconds, and season
summaries per driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import count_wins, timing_text_ms
from paddock.plans.careers import entries
from paddock.plans.feed import LAP_KEY, STOP_KEY, distinct_keyed, races_by_id


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each entry's best session time and its gap to the race's pole time.

    Session times are text; "\\N" and empty text are no time. The best time
    is the smallest of q1, q2 and q3; pole is the smallest best time in the
    race.
    """
    rows = distinct_keyed(qualifying, ("qualifyId",)).where(F.col("raceId").isNotNull())
    timed = rows.select("qualifyId", "raceId", "driverId",
                        F.least(timing_text_ms("q1"), timing_text_ms("q2"),
                                timing_text_ms("q3")).alias("best_ms"))
    pole = timed.groupBy("raceId").agg(F.min("best_ms").alias("pole_ms"))
    return timed.join(pole, "raceId").select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "best_ms", "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"))


def pit_stop_duration_audit(pit_stops: DataFrame) -> DataFrame:
    """Per race: stops, stops whose duration text parses, and parsed
    durations that disagree with the stop's milliseconds."""
    stops = distinct_keyed(pit_stops, STOP_KEY).withColumn("parsed", timing_text_ms("duration"))
    return (stops.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("parsed").alias("parsed_durations"),
        F.count_if(F.col("parsed") != F.col("milliseconds")).alias("mismatches"))
        .select(F.col("raceId").alias("race_id"), "stops", "parsed_durations", "mismatches"))


def lap_time_text_audit(lap_times: DataFrame) -> DataFrame:
    """Per race: laps, laps whose time text parses, and parsed times that
    disagree with the lap's milliseconds."""
    laps = distinct_keyed(lap_times, LAP_KEY).withColumn("parsed", timing_text_ms("time"))
    return (laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("parsed").alias("parsed_times"),
        F.count_if(F.col("parsed") != F.col("milliseconds")).alias("mismatches"))
        .select(F.col("raceId").alias("race_id"), "laps", "parsed_times", "mismatches"))


def driver_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: starts, wins, podiums, points, best finish and
    entries not classified."""
    dated = entries(results).join(races_by_id(races).select("raceId", "race_year"),
                                  "raceId", "inner")
    return (dated.groupBy("race_year", "driverId").agg(
        F.count_distinct("raceId").alias("starts"), count_wins("position").alias("wins"),
        F.count_if(F.col("position").isin(1, 2, 3)).alias("podiums"),
        F.sum("points").cast("double").alias("points"),
        F.min("position").alias("best_finish"),
        F.count_if(F.col("position").isNull()).alias("not_classified"))
        .select("race_year", F.col("driverId").alias("driver_id"), "starts", "wins", "podiums",
                "points", "best_finish", "not_classified"))

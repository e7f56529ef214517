"""Presentation tables: the race-results fact table, its top-ten scoring,
and season driver and team standings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import calculated_points, count_wins
from paddock.functions.time import as_utc
from paddock.operators.ranking import DESC, rank_by
from paddock.operators.sizing import broadcast_if_small

# Circuits and teams are small reference tables; they are broadcast when a
# size check confirms it, and joined by shuffle otherwise.
DIMENSION_MAX_ROWS = 100_000

RACE_RESULTS_COLUMNS = ("race_year", "race_name", "race_date", "circuit_location",
                        "driver_name", "driver_number", "driver_nationality", "team", "grid",
                        "fastest_lap", "race_time", "points", "position", "created_date")


def race_results(circuits: DataFrame, races: DataFrame, results: DataFrame,
                 drivers: DataFrame, constructors: DataFrame,
                 created: dt.datetime) -> DataFrame:
    """One row per result whose race, circuit, driver and team all exist.

    Inputs are processed tables. Inner joins drop results lacking a parent;
    two results of one driver for one team in one race stay two rows. The
    race's circuit is joined first, then results are joined to races,
    drivers and teams. Circuits and teams are broadcast behind a row-count
    check; for races and drivers, which grow with the data, Spark picks
    broadcast or sort-merge from sizes, and adaptive execution splits a
    skewed driver key.
    """
    located = (races.select("race_id", "race_year", "race_name",
                            F.col("race_timestamp").alias("race_date"), "circuit_id")
               .join(broadcast_if_small(
                   circuits.select("circuit_id", F.col("location").alias("circuit_location")),
                   DIMENSION_MAX_ROWS), "circuit_id", "inner")
               .drop("circuit_id"))
    entries = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                             F.col("time").alias("race_time"), "points", "position")
    people = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    teams = broadcast_if_small(
        constructors.select("constructor_id", F.col("constructor_name").alias("team")),
        DIMENSION_MAX_ROWS)
    joined = (entries.join(located, "race_id", "inner")
              .join(people, "driver_id", "inner")
              .join(teams, "constructor_id", "inner"))
    return joined.select(*RACE_RESULTS_COLUMNS[:-1],
                         F.lit(as_utc(created)).cast("timestamp").alias("created_date"))


def race_results_calculated(race_results: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-ten finishes scored cutoff down to 1 (11 - position by default).

    There is no lower bound: a position 0 would score cutoff + 1.
    """
    return (race_results.where(F.col("position") <= cutoff)
            .select("race_year", "team", "driver_name", "position", "points",
                    calculated_points("position", cutoff).alias("calculated_points")))


def _standings(race_results: DataFrame, group: list[str]) -> DataFrame:
    totals = race_results.groupBy(*group).agg(
        F.sum("points").cast("double").alias("total_points"),
        count_wins("position").alias("wins"))
    return rank_by(totals, [("total_points", DESC), ("wins", DESC)], partition_by=["race_year"])


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Official points and wins per season, driver name, nationality and team,
    ranked within the season (points, then wins; ties share a rank)."""
    return _standings(race_results, ["race_year", "driver_name", "driver_nationality", "team"])


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Official points and wins per season and team name, ranked in the season."""
    return _standings(race_results, ["race_year", "team"])


def uniform_scale_standings(calculated: DataFrame) -> DataFrame:
    """Season driver standings on the uniform scale of race_results_calculated
    (10 for a win down to 1 for tenth), so seasons with different official
    points systems compare on one scale. Ranked within the season by
    calculated points, then wins; ties share a rank."""
    totals = calculated.groupBy("race_year", "driver_name").agg(
        F.sum("calculated_points").cast("bigint").alias("calculated_points"),
        F.count(F.lit(1)).alias("top_ten_finishes"),
        count_wins("position").alias("wins"))
    return rank_by(totals, [("calculated_points", DESC), ("wins", DESC)],
                   partition_by=["race_year"])


def season_champions(driver_standing: DataFrame, constructor_standing: DataFrame) -> DataFrame:
    """Standings rows ranked first in their season; tied leaders all kept."""
    drivers = (driver_standing.where(F.col("rank") == 1)
               .select("race_year", F.lit("driver").alias("kind"),
                       F.col("driver_name").alias("name"), "team", "total_points", "wins"))
    teams = (constructor_standing.where(F.col("rank") == 1)
             .select("race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
                     "team", "total_points", "wins"))
    return drivers.unionByName(teams)

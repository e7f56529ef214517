"""Results analytics: championship progression, careers, reliability, grid
conversion, nationalities, team-mate duels, poles, circuit and race winners.

All read the raw results as distinct rows with a set resultId and join the
other raw tables by id; unknown races are dropped where a season or date is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import count_wins
from paddock.operators.effects import two_way_effects
from paddock.operators.ranking import DESC, top_k_with_ties
from paddock.plans.feed import (circuits_by_id, constructors_by_id, distinct_keyed,
                                drivers_by_id, races_by_id)


def entries(results: DataFrame) -> DataFrame:
    return distinct_keyed(results, ("resultId",))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after each race date."""
    dated = entries(results).join(races_by_id(races).select("raceId", "race_year", "race_date"),
                                  "raceId", "inner")
    per_date = dated.groupBy("race_year", "driverId", "race_date").agg(
        F.sum("points").cast("double").alias("points_on_date"))
    season = Window.partitionBy("race_year", "driverId").orderBy("race_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select("race_year", F.col("driverId").alias("driver_id"), "race_date",
                           "points_on_date",
                           F.sum("points_on_date").over(season).alias("cumulative_points"))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver: first and last season, starts, wins, podiums and points."""
    dated = entries(results).join(races_by_id(races).select("raceId", "race_year"),
                                  "raceId", "inner")
    career = dated.groupBy("driverId").agg(
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.count_distinct("raceId").alias("starts"), count_wins("position").alias("wins"),
        F.count_if(F.col("position").isin(1, 2, 3)).alias("podiums"),
        F.sum("points").cast("double").alias("total_points"))
    return (career.join(drivers_by_id(drivers).select("driverId", "driver_name"),
                        "driverId", "left")
            .select(F.col("driverId").alias("driver_id"), "driver_name", "first_season",
                    "last_season", "starts", "wins", "podiums", "total_points"))


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: entries, classified finishes and retirement rate."""
    dated = entries(results).join(races_by_id(races).select("raceId", "race_year"),
                                  "raceId", "inner")
    return (dated.groupBy("race_year", "constructorId").agg(
        F.count(F.lit(1)).alias("entries"), F.count("position").alias("classified"))
        .select("race_year", F.col("constructorId").alias("constructor_id"), "entries",
                "classified", (F.col("entries") - F.col("classified")).alias("retirements"),
                ((F.col("entries") - F.col("classified")) / F.col("entries"))
                .alias("retirement_rate")))


def grid_win_rate(results: DataFrame) -> DataFrame:
    """Per starting slot (0 is a pit-lane start): starts, wins, win rate."""
    return (entries(results).where(F.col("grid").isNotNull()).groupBy("grid")
            .agg(F.count(F.lit(1)).alias("starts"), count_wins("position").alias("wins"))
            .select("grid", "starts", "wins", (F.col("wins") / F.col("starts")).alias("win_rate")))


def nationality_wins(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver nationality: starts, wins and the number of winning drivers."""
    known = entries(results).join(drivers_by_id(drivers).select("driverId", "nationality"),
                                  "driverId", "inner")
    return known.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("starts"), count_wins("position").alias("wins"),
        F.count_distinct(F.when(F.col("position") == 1, F.col("driverId")))
        .alias("winning_drivers"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates: shared finishes and who was ahead.

    The output is one row per pair, so pairs are formed by a self-join on
    (race, team); a team enters only a few cars per race, which bounds each
    group.
    """
    placed = (entries(results).where(F.col("position").isNotNull())
              .join(races_by_id(races).select("raceId", "race_year"), "raceId", "inner")
              .groupBy("race_year", "raceId", "constructorId", "driverId")
              .agg(F.min("position").alias("place")))
    a = placed.alias("a")
    b = placed.alias("b")
    # Both sides keep the same columns (the season is the same for one
    # race), so Spark computes `placed` once and reuses it for both sides.
    pairs = a.join(b, (F.col("a.raceId") == F.col("b.raceId"))
                   & (F.col("a.race_year") == F.col("b.race_year"))
                   & (F.col("a.constructorId") == F.col("b.constructorId"))
                   & (F.col("a.driverId") < F.col("b.driverId")), "inner")
    return (pairs.groupBy(F.col("a.race_year").alias("race_year"),
                          F.col("a.constructorId").alias("constructor_id"),
                          F.col("a.driverId").alias("driver_a"),
                          F.col("b.driverId").alias("driver_b"))
            .agg(F.count(F.lit(1)).alias("races_together"),
                 F.count_if(F.col("a.place") < F.col("b.place")).alias("a_ahead"),
                 F.count_if(F.col("b.place") < F.col("a.place")).alias("b_ahead")))


def pole_to_win_conversion(qualifying: DataFrame, results: DataFrame,
                           races: DataFrame) -> DataFrame:
    """Per season: poles, how many the pole sitter won, and the rate."""
    poles = (qualifying.where((F.col("position") == 1) & F.col("qualifyId").isNotNull()
                              & F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
             .select("raceId", "driverId").dropDuplicates()
             .join(races_by_id(races).select("raceId", "race_year"), "raceId", "inner"))
    winners = (entries(results).where(F.col("position") == 1)
               .select("raceId", "driverId").dropDuplicates()
               .withColumn("won", F.lit(True)))
    return (poles.join(winners, ["raceId", "driverId"], "left")
            .groupBy("race_year").agg(F.count(F.lit(1)).alias("poles"),
                                      F.count_if(F.col("won")).alias("converted"))
            .select("race_year", "poles", "converted",
                    (F.col("converted") / F.col("poles")).alias("conversion_rate")))


def circuit_winners(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per circuit, the driver or drivers with the most wins there."""
    wins = (entries(results).where(F.col("position") == 1)
            .join(races_by_id(races).select("raceId", "circuitId"), "raceId", "inner")
            .join(circuits_by_id(circuits), "circuitId", "inner")
            .groupBy("circuitId", "circuit_name", "driverId")
            .agg(F.count(F.lit(1)).alias("wins")))
    most = wins.groupBy("circuitId").agg(F.max("wins").alias("wins"))
    return (wins.join(most, ["circuitId", "wins"], "left_semi")
            .select(F.col("circuitId").alias("circuit_id"), "circuit_name",
                    F.col("driverId").alias("driver_id"), "wins"))


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """Every race winner with race, season, driver name and team name."""
    won = (entries(results).where(F.col("position") == 1)
           .join(races_by_id(races).select("raceId", "race_year", "race_name"), "raceId", "inner")
           .join(drivers_by_id(drivers).select("driverId", "driver_name"), "driverId", "left")
           .join(constructors_by_id(constructors), "constructorId", "left"))
    return won.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      "race_year", "race_name", F.col("driverId").alias("driver_id"),
                      "driver_name", F.col("constructorId").alias("constructor_id"),
                      "constructor_name", "points")


def qualifying_to_finish_gain(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position against finishing position in the same race."""
    q = (qualifying.where(F.col("qualifyId").isNotNull() & F.col("position").isNotNull())
         .dropDuplicates().select("qualifyId", "raceId", "driverId",
                                  F.col("position").alias("qualifying_position")))
    r = (entries(results).where(F.col("position").isNotNull())
         .select("resultId", "raceId", "driverId", F.col("position").alias("finish_position")))
    return (q.join(r, ["raceId", "driverId"], "inner")
            .select(F.col("qualifyId").alias("qualify_id"), F.col("resultId").alias("result_id"),
                    F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "qualifying_position", "finish_position",
                    (F.col("qualifying_position") - F.col("finish_position"))
                    .alias("places_gained")))


def title_decided_at(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season with a single champion (most official points), the race
    after which no rival could still catch the champion.

    Races of a season are those with entries, ordered by date then race id;
    a race can award a driver at most what its best driver scored there, over
    all entries of that driver, and the title
    is decided after race r when the champion's points so far exceed every
    rival's points so far plus the most the remaining races can award. Each
    driver's total only grows, so the best rival total after r is a running
    maximum of per-race maxima; every window spans one season's races or one
    driver's season.
    """
    season = races_by_id(races).select("raceId", "race_year", "race_date", "race_name")
    e = (entries(results).join(season, "raceId", "inner")
         .withColumn("p", F.coalesce(F.col("points").cast("double"), F.lit(0.0))))
    in_season = Window.partitionBy("race_year").orderBy("race_date", "raceId")
    after = in_season.rowsBetween(1, Window.unboundedFollowing)
    scored = e.groupBy("race_year", "raceId", "race_date", "race_name", "driverId").agg(F.sum("p").alias("p"))
    calendar = (scored.groupBy("race_year", "raceId", "race_date", "race_name")
                .agg(F.max("p").alias("race_max"))
                .withColumn("seq", F.row_number().over(in_season))
                .withColumn("remaining", F.coalesce(F.sum("race_max").over(after), F.lit(0.0)))
                .withColumn("races_left", F.count(F.lit(1)).over(after)))
    per_race = (scored.select("race_year", "driverId", "raceId", "p")
                .join(calendar.select("raceId", "seq"), "raceId"))
    running = Window.partitionBy("race_year", "driverId").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_race.withColumn("cum", F.sum("p").over(running))
    totals = per_race.groupBy("race_year", "driverId").agg(F.sum("p").alias("total"))
    leaders = top_k_with_ties(totals, [("total", DESC)], 1, partition_by=["race_year"])
    champions = (leaders.join(leaders.groupBy("race_year").agg(F.count(F.lit(1)).alias("n")),
                              "race_year")
                 .where(F.col("n") == 1)
                 .select("race_year", F.col("driverId").alias("champion"), "total"))
    tagged = cum.join(champions, "race_year")
    rivals = (tagged.where(F.col("driverId") != F.col("champion"))
              .groupBy("race_year", "seq").agg(F.max("cum").alias("rival_at")))
    champ = (tagged.where(F.col("driverId") == F.col("champion"))
             .select("race_year", "seq", F.col("cum").alias("champion_at")))
    so_far = Window.partitionBy("race_year").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = (calendar.join(champions, "race_year")
            .join(rivals, ["race_year", "seq"], "left")
            .join(champ, ["race_year", "seq"], "left")
            .withColumn("rival_best", F.coalesce(F.max("rival_at").over(so_far), F.lit(0.0)))
            .withColumn("champion_points", F.coalesce(F.max("champion_at").over(so_far),
                                                      F.lit(0.0))))
    decided = grid.where(F.col("champion_points") > F.col("rival_best") + F.col("remaining"))
    first = decided.groupBy("race_year").agg(F.min("seq").alias("seq"))
    return decided.join(first, ["race_year", "seq"]).select(
        "race_year", F.col("champion").alias("driver_id"), F.col("total").alias("total_points"),
        F.col("raceId").alias("race_id"), "race_name", "races_left",
        (F.col("champion_points") - F.col("rival_best")).alias("lead"))


SHRINKAGE = 10


def driver_team_effects(results: DataFrame, races: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """The place to expect from each driver in an average car, and from each
    team's car of a season with an average driver.

    A driver's and a car's share of each finishing position are estimated
    together over all races; shrinkage pulls those with few entries to the mean.
    """
    placed = (entries(results).where(F.col("position").isNotNull())
              .join(races_by_id(races).select("raceId", "race_year"), "raceId")
              .select(F.col("driverId").alias("a"), F.struct("constructorId", "race_year").alias("b"), "position"))
    mean = placed.agg(F.avg("position")).first()[0] or 0.0
    drivers, cars = two_way_effects(placed.withColumn("y", F.col("position") - F.lit(mean)), shrinkage)
    expected = (F.lit(mean) + F.col("effect")).alias("expected_position")
    return (drivers.select(F.lit("driver").alias("kind"), F.col("a").alias("id"),
                           F.lit(None).cast("int").alias("race_year"), F.col("n").alias("entries"), expected)
            .unionByName(cars.select(F.lit("team").alias("kind"), F.col("b.constructorId").alias("id"),
                                     "b.race_year", F.col("n").alias("entries"), expected)))

"""The leaderboards as SQL table functions with seasons and threshold as arguments.

Both add up totals kept per season and name, so a call for any range of seasons
reads a few rows a season and no race result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import store
from paddock.plans import pipeline

SEASON_TOTALS = "season_totals"
LEADERBOARDS = {"dominant_drivers": ("driver", "driver_name"), "dominant_teams": ("team", "team")}

FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(first_season INT, last_season INT, more_than BIGINT)
RETURNS TABLE ({kind}_name STRING, total_races BIGINT, total_points BIGINT, average_points DOUBLE)
RETURN SELECT name, sum(races), sum(points), sum(points) / sum(races)
FROM season_totals
WHERE kind = '{kind}' AND race_year BETWEEN {function}.first_season AND {function}.last_season
GROUP BY name
HAVING sum(races) > {function}.more_than
"""

TEN_SEASON_SPANS = """
WITH spans AS (SELECT DISTINCT race_year AS first_season, race_year + 9 AS last_season FROM season_totals)
SELECT 'driver' AS kind, first_season, last_season, driver_name AS name, total_races, total_points, average_points
FROM spans, LATERAL dominant_drivers(first_season, last_season, 50)
UNION ALL
SELECT 'team', first_season, last_season, team_name, total_races, total_points, average_points
FROM spans, LATERAL dominant_teams(first_season, last_season, 100)
"""


def season_totals(calculated: DataFrame) -> DataFrame:
    """Top-ten finishes and their points by season and driver name, and by season and team."""
    return reduce(DataFrame.unionByName, [
        calculated.groupBy("race_year", F.lit(kind).alias("kind"), F.col(column).alias("name"))
        .agg(F.count(F.lit(1)).alias("races"), F.sum("calculated_points").cast("long").alias("points"))
        for kind, column in LEADERBOARDS.values()])


def store_season_totals(spark: SparkSession, presentation_root: str, seasons: list[int] | None = None) -> None:
    """Keep the totals next to the presentation tables; with seasons (the ranges that
    refresh_seasons returns), only those are added up again."""
    calculated = f"{presentation_root.rstrip('/')}/race_results_calculated"
    rows = store.read_version(spark, store.current_version(spark, calculated), only=seasons)
    store.write_version(season_totals(rows), f"{presentation_root.rstrip('/')}/{SEASON_TOTALS}", pipeline.BY_SEASON, seasons)


def register_leaderboards(spark: SparkSession, presentation_root: str) -> None:
    """Make dominant_drivers and dominant_teams callable from this session's SQL, e.g.
    SELECT * FROM dominant_drivers(2010, 2020, 50), or with columns of another table as
    arguments after LATERAL. They read the view season_totals, also made here."""
    store.read_table(spark, f"{presentation_root.rstrip('/')}/{SEASON_TOTALS}").createOrReplaceTempView(SEASON_TOTALS)
    for function, (kind, _) in LEADERBOARDS.items():
        spark.sql(FUNCTION.format(function=function, kind=kind))

"""One self-contained JSON document per race, for websites and apps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name
from paddock.operators import store

RACE_KEY = store.Ranges("race_id", 10_000)
# Fields of each list, in the order they are sorted by.
LISTS = {
    "results": "position_order INT, result_id BIGINT, driver_id BIGINT, driver_name STRING, team STRING, grid INT, "
               "position INT, position_text STRING, points FLOAT, laps INT, time STRING",
    "qualifying": "position INT, qualify_id BIGINT, driver_id BIGINT, driver_name STRING, team STRING, q1 STRING, q2 STRING, "
                  "q3 STRING",
    "pit_stops": "lap INT, driver_id BIGINT, driver_name STRING, stop STRING, time STRING, duration STRING, milliseconds INT",
    "laps": "lap INT, position INT, driver_id BIGINT, driver_name STRING, time STRING, milliseconds INT",
}
LISTED = ("results", "qualifying", "pit_stops", "lap_times")
DOCUMENT = ("race_id BIGINT, race_year INT, round INT, race_name STRING, circuit_name STRING, "
            + ", ".join(f"{name} ARRAY<STRUCT<{fields}>>" for name, fields in LISTS.items()))
RENAMED = {"year": "race_year", "name": "race_name"}


def _snake(name: str) -> str:
    return "".join(f"_{c.lower()}" if c.isupper() else c for c in name)


def race_documents(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Race id and document of every race in the raw tables, repeated rows counted once.

    Lists are sorted by their fields in order, NULL first; a race without rows in a
    table has an empty list. Names that aren't known are NULL. A document holds a whole
    race, so its size doesn't grow with the number of races.
    """
    # Rows of a race go to one partition at once, where repeats are dropped and lists made.
    tables = {name: (df.where("raceId is not null").repartition("raceId") if name in LISTED else df).distinct()
              for name, df in raw.items()}
    drivers = tables["drivers"].select("driverId", full_name(F.col("name.forename"), F.col("name.surname")).alias("driver_name"))
    teams = tables["constructors"].select("constructorId", F.col("name").alias("team"))
    races = (tables["races"].join(tables["circuits"].select("circuitId", F.col("name").alias("circuit_name")), "circuitId", "left")
             .select("raceId", *[F.col(c).alias(RENAMED.get(c, c)) for c in ("year", "round", "name")], "circuit_name"))
    for name, fields in LISTS.items():
        rows = tables["lap_times" if name == "laps" else name].join(drivers, "driverId", "left")
        rows = rows.join(teams, "constructorId", "left") if "constructorId" in rows.columns else rows
        rows = rows.select("raceId", *[F.col(c).alias(_snake(c)) for c in rows.columns if c != "raceId"])
        listed = rows.groupBy("raceId").agg(F.sort_array(F.collect_list(F.struct(
            *[f.split()[0] for f in fields.split(", ")]))).alias(name))
        races = races.join(listed, "raceId", "left").withColumn(name, F.coalesce(name, F.array()))
    races = races.withColumnRenamed("raceId", "race_id")
    return races.select("race_id", F.to_json(F.struct(*races.columns)).alias("document"))


def publish_races(documents: DataFrame, path: str) -> None:
    """Store documents by race under path; those of the same races published before are replaced."""
    store.upsert_rows(documents, path, ["race_id"], RACE_KEY)


def read_races(spark: SparkSession, path: str) -> DataFrame:
    """The published documents, parsed."""
    return store.read_table(spark, path).select(F.from_json("document", DOCUMENT).alias("d")).select("d.*")

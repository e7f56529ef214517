"""Typed views of the raw tables for the analytics jobs: each keeps the
distinct rows whose key parts are set, optionally failing when a key is
carried by two different rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keyed import any_null, one_row_per_key

LAP_KEY = ("raceId", "driverId", "lap")
STOP_KEY = ("raceId", "driverId", "stop")


def distinct_keyed(df: DataFrame, keys, strict: bool = False, label: str = "rows", together=None) -> DataFrame:
    """Distinct rows with no NULL key part; with strict, a key carried by two
    different rows fails the job. Rows that share the keys in together, if given,
    are in one partition, so that steps by these need no shuffle of their own."""
    good = df.where(~any_null(keys))
    if strict:
        return one_row_per_key(good, keys, label, together)
    return (good.repartition(*together) if together else good).dropDuplicates()


def races_by_id(races: DataFrame) -> DataFrame:
    return distinct_keyed(races, ("raceId",)).select(
        "raceId", F.col("year").alias("race_year"), F.col("name").alias("race_name"),
        F.col("date").alias("race_date"), "circuitId")


def circuits_by_id(circuits: DataFrame) -> DataFrame:
    return distinct_keyed(circuits, ("circuitId",)).select(
        "circuitId", F.col("name").alias("circuit_name"))


def drivers_by_id(drivers: DataFrame) -> DataFrame:
    return distinct_keyed(drivers, ("driverId",)).select(
        "driverId", F.concat(F.col("name.forename"), F.lit(" "),
                             F.col("name.surname")).alias("driver_name"),
        "nationality")


def constructors_by_id(constructors: DataFrame) -> DataFrame:
    return distinct_keyed(constructors, ("constructorId",)).select(
        "constructorId", F.col("name").alias("constructor_name"))

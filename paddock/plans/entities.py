"""The eight entities of the raw feed and how each becomes a processed table.

Each spec names the raw file, its format and declared schema, the key, the
processed columns (renamed, derived or passed through unchanged) and the
load-stamp column. One generic loader (plans.ingest) runs them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_start_timestamp
from paddock.operators.store import Ranges
from paddock.sources import raw, schemas

Source = str | Callable[[], Column]


@dataclass(frozen=True)
class Entity:
    name: str                      # processed table name
    raw_table: str                 # raw table name
    raw_path: str                  # location under the raw root
    raw_format: str                # raw.CSV, raw.JSON_LINES or raw.JSON_DOCUMENT
    schema: str                    # declared raw schema (DDL)
    key: tuple[str, ...]           # raw key columns
    columns: tuple[tuple[str, Source], ...]
    stamp_column: str
    stamp_type: str                # "date" or "timestamp"
    range_width: int = 1_000_000   # values of the first key column stored together

    @property
    def processed_key(self) -> tuple[str, ...]:
        renames = {src: out for out, src in self.columns if isinstance(src, str)}
        return tuple(renames[k] for k in self.key)

    @property
    def ranges(self) -> Ranges:
        return Ranges(self.processed_key[0], self.range_width)

    def processed_columns(self) -> list[str]:
        return [out for out, _ in self.columns] + [self.stamp_column]


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


CIRCUITS = Entity(
    "circuits", "circuits", "circuits.csv", raw.CSV, schemas.CIRCUITS, ("circuitId",),
    (("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("circuit_name", "name"),
     ("location", "location"), ("country", "country"), ("latitude", "lat"),
     ("longitude", "lng"), ("altitude", "alt"), ("url", "url")),
    "ingestion_date", "date")

CONSTRUCTORS = Entity(
    "constructors", "constructors", "constructors.json", raw.JSON_LINES, schemas.CONSTRUCTORS,
    ("constructorId",),
    (("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
     ("constructor_name", "name"), ("nationality", "nationality")),
    "ingestion_timestamp", "timestamp")

DRIVERS = Entity(
    "drivers", "drivers", "drivers.json", raw.JSON_LINES, schemas.DRIVERS, ("driverId",),
    (("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
     ("code", "code"), ("name", lambda: full_name(F.col("name.forename"), F.col("name.surname"))),
     ("dob", "dob"), ("nationality", "nationality")),
    "ingestion_date", "timestamp")

RACES = Entity(
    "races", "races", "races.csv", raw.CSV, schemas.RACES, ("raceId",),
    (("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
     ("circuit_id", "circuitId"), ("race_name", "name"),
     ("race_timestamp", lambda: race_start_timestamp("date", "time"))),
    "ingestion_time", "timestamp")

RESULTS = Entity(
    "results", "results", "results.json", raw.JSON_LINES, schemas.RESULTS, ("resultId",),
    (("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
     ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
     ("position", "position"), ("position_text", "positionText"),
     ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
     ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
     ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
     ("fastest_lap_speed", "fastestLapSpeed")),
    "ingestion_date", "timestamp")

LAPTIMES = Entity(
    "laptimes", "lap_times", "lap_times", raw.CSV, schemas.LAP_TIMES,
    ("raceId", "driverId", "lap"),
    (("race_id", "raceId"), ("driver_id", "driverId")) + _same("lap", "position", "time",
                                                              "milliseconds"),
    "ingestion_time", "timestamp", range_width=10_000)

PITSTOPS = Entity(
    "pitstops", "pit_stops", "pit_stops.json", raw.JSON_DOCUMENT, schemas.PIT_STOPS,
    ("raceId", "driverId", "stop"),
    (("race_id", "raceId"), ("driver_id", "driverId")) + _same("stop", "lap", "time",
                                                              "duration", "milliseconds"),
    "ingestion_time", "timestamp", range_width=100_000)

QUALIFYING = Entity(
    "qualifying", "qualifying", "qualifying", raw.JSON_DOCUMENT, schemas.QUALIFYING,
    ("qualifyId",),
    (("id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
     ("constructor_id", "constructorId")) + _same("number", "position", "q1", "q2", "q3"),
    "ingestion_time", "timestamp")

ALL = (CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, LAPTIMES, PITSTOPS, QUALIFYING)
BY_NAME = {e.name: e for e in ALL}
BY_RAW_TABLE = {e.raw_table: e for e in ALL}

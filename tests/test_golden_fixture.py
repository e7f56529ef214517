"""A hand-made season set with known answers: the fact table, scoring,
standings and reports on rows small enough to check by hand.

All names and numbers are invented for the test.
"""

import datetime as dt

import pytest

from paddock.plans import marts
from paddock.plans.entities import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from paddock.plans.ingest import processed_rows
from paddock.sources import schemas

STAMP = dt.datetime(2026, 1, 1, 12, 0, 0)

CIRCUIT_ROWS = [(1, "one", "Circuit One", "Town A", "Land", 1.0, 2.0, 10, "u1"),
                (2, "two", "Circuit Two", "Town B", "Land", 3.0, 4.0, 20, "u2")]
TEAM_ROWS = [(1, "red", "Red", "X", "u"), (2, "blue", "Blue", "Y", "u")]
DRIVER_ROWS = [(1, "ada", 11, "ADA", ("Ada", "Arden"), dt.date(1990, 1, 1), "X", "u"),
               (2, "bo", 22, "BOB", ("Bo", "Brandt"), dt.date(1991, 1, 1), "Y", "u"),
               (3, "cy", 33, "CYC", ("Cy", "Costa"), dt.date(1992, 1, 1), "X", "u"),
               (4, "di", 44, "DID", ("Di", "Dunn"), dt.date(1993, 1, 1), "Z", "u")]
RACE_ROWS = [(1, 2009, 1, 1, "R1", dt.date(2009, 5, 10), "\\N", "u"),
             (2, 2010, 1, 1, "R2", dt.date(2010, 4, 4), "14:00:00", "u"),
             (3, 2010, 2, 2, "R3", dt.date(2010, 5, 2), "13:00:00", "u"),
             (4, 2020, 1, 2, "R4", dt.date(2020, 7, 5), "13:10:00", "u"),
             (5, 2021, 1, 1, "R5", dt.date(2021, 3, 28), "15:00:00", "u"),
             (6, 2021, 2, 9, "R6", dt.date(2021, 4, 18), "13:00:00", "u")]
# resultId, raceId, driverId, constructorId, position, points
RESULT_CORE = [(1, 1, 1, 1, 1, 10.0), (2, 1, 2, 2, 2, 8.0), (3, 2, 1, 1, 1, 25.0),
               (4, 2, 2, 2, 2, 18.0), (5, 2, 3, 1, 10, 1.0), (6, 2, 4, 2, 11, 0.0),
               (7, 3, 1, 1, None, 0.0), (8, 3, 2, 2, 3, 7.0), (9, 3, 3, 2, 10, 1.0),
               (10, 4, 2, 2, 1, 12.5), (11, 5, 1, 1, 2, 18.0), (12, 6, 1, 1, 1, 25.0),
               (13, 5, 99, 1, 1, 25.0)]


def result_rows(core):
    return [(rid, race, drv, team, 5, 1, pos, str(pos) if pos else "R", pos or 20, pts, 50,
             "\\N", None, None, None, "\\N", None, "1")
            for rid, race, drv, team, pos, pts in core]


@pytest.fixture(scope="module")
def fact(spark):
    def processed(entity, rows, schema):
        return processed_rows(spark.createDataFrame(rows, schema), entity, STAMP)
    return marts.race_results(processed(CIRCUITS, CIRCUIT_ROWS, schemas.CIRCUITS),
                              processed(RACES, RACE_ROWS, schemas.RACES),
                              processed(RESULTS, result_rows(RESULT_CORE), schemas.RESULTS),
                              processed(DRIVERS, DRIVER_ROWS, schemas.DRIVERS),
                              processed(CONSTRUCTORS, TEAM_ROWS, schemas.CONSTRUCTORS), STAMP)


def measures(df, key):
    return {r[key]: (r.total_races, r.total_points, round(r.average_points, 6))
            for r in df.collect()}


def test_fact_and_scoring(fact):
    assert fact.count() == 11
    calc = marts.race_results_calculated(fact)
    assert calc.count() == 9
    assert fact.where("race_date IS NULL").count() == 2
    first = fact.where("race_name = 'R2' AND driver_name = 'Ada Arden'").first()
    assert first.race_date == dt.datetime(2010, 4, 4, 14, 0, 0)
    assert first.driver_number == 11 and first.team == "Red"


def test_standings(fact):
    ds = marts.driver_standings(fact)
    assert ds.count() == 9
    got = {(r.driver_name, r.team): (r.total_points, r.wins, r["rank"])
           for r in ds.where("race_year = 2010").collect()}
    assert got == {("Ada Arden", "Red"): (25.0, 1, 1), ("Bo Brandt", "Blue"): (25.0, 0, 2),
                   ("Cy Costa", "Blue"): (1.0, 0, 3), ("Cy Costa", "Red"): (1.0, 0, 3),
                   ("Di Dunn", "Blue"): (0.0, 0, 5)}
    cs = marts.constructor_standings(fact)
    assert cs.count() == 6
    got = {r.team: (r.total_points, r.wins, r["rank"]) for r in cs.where("race_year = 2010").collect()}
    assert got == {"Red": (26.0, 1, 1), "Blue": (26.0, 0, 2)}


def test_second_batch_replaces_rows(spark, fact):
    core = [c for c in RESULT_CORE if c[0] != 8] + [(8, 3, 2, 2, 3, 15.0), (14, 4, 4, 2, 2, 9.0)]

    def processed(entity, rows, schema):
        return processed_rows(spark.createDataFrame(rows, schema), entity, STAMP)
    fact2 = marts.race_results(processed(CIRCUITS, CIRCUIT_ROWS, schemas.CIRCUITS),
                               processed(RACES, RACE_ROWS, schemas.RACES),
                               processed(RESULTS, result_rows(core), schemas.RESULTS),
                               processed(DRIVERS, DRIVER_ROWS, schemas.DRIVERS),
                               processed(CONSTRUCTORS, TEAM_ROWS, schemas.CONSTRUCTORS), STAMP)
    assert fact2.count() == 12
    season = marts.driver_standings(fact2).where("race_year = 2010")
    assert season.count() == 5
    leader = season.where("rank = 1").collect()
    assert [(r.driver_name, r.total_points) for r in leader] == [("Bo Brandt", 33.0)]

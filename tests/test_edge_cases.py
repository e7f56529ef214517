"""Boundary cases of thresholds, ties, NULL groups and raw rows.

All names and rows are invented for the test.
"""

import datetime as dt
import os
import tempfile

from paddock.operators import store
from paddock.plans import marts
from paddock.plans.ingest import RawLayout, ingest_entity

CALC = ("race_year int, team string, driver_name string, position int, points float, "
        "calculated_points int")


def calc_rows(spark, spec):
    """spec: (driver, team, count, position) groups of finishes."""
    rows = []
    for driver, team, count, position in spec:
        rows += [(2015, team, driver, position, 0.0, 11 - position)] * count
    return spark.createDataFrame(rows, CALC)


def test_null_points_rank_last_and_null_names_group(spark):
    schema = ("race_year int, driver_name string, driver_nationality string, team string, "
              "points float, position int")
    rows = [(2015, "A", "X", "T", None, 5), (2015, "A", "X", "T", None, 6),
            (2015, "B", "X", "T", 0.0, 7), (2015, None, "X", "T", 3.0, 1),
            (2015, None, "X", "T", 1.0, 2)]
    ds = {r.driver_name: (r.total_points, r.wins, r["rank"])
          for r in marts.driver_standings(spark.createDataFrame(rows, schema)).collect()}
    assert ds == {None: (4.0, 1, 1), "B": (0.0, 0, 2), "A": (None, 0, 3)}


def test_short_and_long_csv_rows(spark):
    root = tempfile.mkdtemp(prefix="paddock-edge-")
    os.makedirs(os.path.join(root, "raw"))
    with open(os.path.join(root, "raw", "circuits.csv"), "w", encoding="utf-8") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                "1,short,Short Row\n"
                "2,long,Long Row,Town,Land,1,2,3,http://x,extra,more\n")
    out = ingest_entity(spark, "circuits", RawLayout(os.path.join(root, "raw")),
                        os.path.join(root, "processed"))
    rows = {r.circuit_id: r for r in store.read_table(spark, out.table_path).collect()}
    assert rows[1].location is None and rows[1].url is None
    assert rows[2].url == "http://x"


def test_title_decided_with_a_race_to_spare(spark):
    races = spark.createDataFrame(
        [(r, 2015, r, 1, f"R{r}", dt.date(2015, r, 1), "14:00:00", "u") for r in (1, 2, 3, 4)]
        + [(9, 2016, 1, 1, "S1", dt.date(2016, 1, 1), "14:00:00", "u")],
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, "
        "time string, url string")
    # Driver 1 wins the first three races; driver 2 is second each time and
    # wins the last. 2016 ends level on points, so it has no single champion.
    core = [(1, 1, 10.0), (1, 2, 6.0), (2, 1, 10.0), (2, 2, 6.0), (3, 1, 10.0), (3, 2, 6.0),
            (4, 2, 10.0), (9, 1, 5.0), (9, 2, 5.0)]
    assert _titles(spark, races, core) == [(2015, 1, 30.0, 3, "R3", 1, 12.0)]
    # Two entries of one driver score 14 together in the last race, more than
    # the lead of 12, so the title stays open until then.
    assert _titles(spark, races, core[:6] + [(4, 2, 10.0), (4, 2, 4.0), (4, 1, 5.0)]) == [
        (2015, 1, 35.0, 4, "R4", 0, 3.0)]


def _titles(spark, races, core):
    from paddock.plans.careers import title_decided_at
    results = spark.createDataFrame(
        [(i, race, drv, 1, None, None, None, None, None, pts, None, None, None, None, None,
          None, None, None) for i, (race, drv, pts) in enumerate(core, start=1)],
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
        "grid int, position int, positionText string, positionOrder int, points float, "
        "laps int, time string, milliseconds int, fastestLap int, rank int, "
        "fastestLapTime string, fastestLapSpeed float, statusId string")
    return [tuple(r) for r in title_decided_at(results, races).collect()]


def test_neutralised_lap_found_and_odd_laps_ignored(spark):
    from paddock.plans.laps import neutralised_laps
    rows = []
    for driver in (1, 2, 3):
        for lap in (1, 2, 3, 4):
            ms = 130000 if lap == 3 else 90000 + driver * 100
            rows.append((5, driver, lap, driver, "x", ms))
    # An untimed lap, a zero time, and one driver's lone slow lap.
    rows += [(5, 4, 1, 4, "x", None), (5, 4, 2, 4, "x", 0), (5, 1, 5, 1, "x", 400000),
             (5, 2, 5, 2, "x", 90500), (5, 3, 5, 3, "x", 90600)]
    laps = spark.createDataFrame(rows, "raceId bigint, driverId bigint, lap int, position int, "
                                       "time string, milliseconds int")
    got = [(r.race_id, r.lap, r.drivers) for r in neutralised_laps(laps).collect()]
    assert got == [(5, 3, 3)]

"""The three layers end to end on hand-written raw files in the feed's own
formats, and a run that stops at the first failing layer.

All rows are invented for the test.
"""

import json
import os
import tempfile

import pytest

from paddock.operators import store
from paddock.plans import pipeline
from paddock.plans.ingest import RawLayout, ingest_all


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def jsonl(rows):
    return "".join(json.dumps(r) + "\n" for r in rows)


def stage(root, conflicting_results=False):
    raw = os.path.join(root, "raw")
    write(f"{raw}/circuits.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,one,Circuit One,Town,Land,1,2,3,u\n")
    write(f"{raw}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n"
          + "".join(f"{i},2015,{i},1,R{i},2015-0{i}-01,14:00:00,u\n" for i in range(1, 4)))
    write(f"{raw}/constructors.json", jsonl([{"constructorId": 1, "constructorRef": "red",
                                              "name": "Red", "nationality": "X", "url": "u"}]))
    write(f"{raw}/drivers.json", jsonl([
        {"driverId": d, "driverRef": f"d{d}", "number": d, "code": "DDD",
         "name": {"forename": "F", "surname": f"S{d}"}, "dob": "1990-01-01", "url": "u"}
        for d in (1, 2)]))
    results = [{"resultId": r * 10 + d, "raceId": r, "driverId": d, "constructorId": 1,
                "position": d, "positionOrder": d, "positionText": str(d),
                "points": 10.0 if d == 1 else 6.0, "time": "\\N", "grid": d, "laps": 50,
                "fastestLapTime": "\\N", "statusId": "1"}
               for r in (1, 2, 3) for d in (1, 2)]
    if conflicting_results:
        results.append(dict(results[0], points=99.0))
    write(f"{raw}/results.json", jsonl(results))
    write(f"{raw}/lap_times/a.csv", "raceId,driverId,lap,position,time,milliseconds\n"
          "1,1,1,1,1:30.000,90000\n")
    write(f"{raw}/lap_times/b.csv", "raceId,driverId,lap,position,time,milliseconds\n"
          "1,2,1,2,1:31.000,91000\n")
    write(f"{raw}/pit_stops.json", json.dumps([
        {"raceId": 1, "driverId": 1, "stop": "1", "lap": 20, "time": "14:30:00",
         "duration": "22.0", "milliseconds": 22000}], indent=2))
    write(f"{raw}/qualifying/a.json", json.dumps([
        {"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 1,
         "position": 1, "q1": "1:20.000", "q2": "\\N", "q3": "\\N"}], indent=2))
    write(f"{raw}/qualifying/b.json", json.dumps([
        {"qualifyId": 2, "raceId": 1, "driverId": 2, "constructorId": 1, "number": 2,
         "position": 2, "q1": "1:21.000", "q2": "\\N", "q3": "\\N"}], indent=2))
    return RawLayout(raw)


def test_layers_end_to_end(spark):
    root = tempfile.mkdtemp(prefix="paddock-pipe-")
    layout = stage(root)
    career = pipeline.run_all_layers(spark, layout, os.path.join(root, "wh"))
    assert career.count() == 0  # two drivers, three finishes each: under every threshold
    counts = {r.table_name: r.row_count for r in pipeline.transform_all(
        spark, os.path.join(root, "wh", "processed"), os.path.join(root, "wh", "presentation"))
        .collect()}
    assert counts == {"race_results": 6, "race_results_calculated": 6, "driver_standing": 2,
                      "constructor_standing": 1}
    standing = store.read_table(spark, os.path.join(root, "wh", "presentation", "driver_standing"))
    assert {(r.driver_name, r.total_points, r.wins, r["rank"]) for r in standing.collect()} == {
        ("F S1", 30.0, 3, 1), ("F S2", 18.0, 0, 2)}
    reports = pipeline.present_all(spark, os.path.join(root, "wh", "presentation"))
    assert len(reports) == 9


def test_failing_load_stops_the_run(spark):
    root = tempfile.mkdtemp(prefix="paddock-pipe-")
    layout = stage(root, conflicting_results=True)
    wh = os.path.join(root, "wh")
    with pytest.raises(Exception, match="key carried by different rows"):
        pipeline.run_all_layers(spark, layout, wh)
    assert not os.path.exists(os.path.join(wh, "presentation"))
    assert store.read_table(spark, os.path.join(wh, "processed", "circuits")).count() == 1
    assert store.current_version(spark, os.path.join(wh, "processed", "results")) is None
    with pytest.raises(Exception):
        ingest_all(spark, layout, os.path.join(root, "again"))

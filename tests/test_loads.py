"""Loads from hand-written raw files: reader edge cases, rejects, repeated
and conflicting keys, upsert rules and reloads from a new session.

All rows are invented for the test.
"""

import json
import os
import tempfile

import pytest

from paddock.operators import store
from paddock.plans.ingest import RawLayout, ingest_entity

CIRCUITS_CSV = """circuitId,circuitRef,name,location,country,lat,lng,alt,url
1,one,Circuit One ,\\N,Land,1.5,2.5,10,http://a
2,two,Circuit Two,Town,Land,,,,http://b
2,two,Circuit Two,Town,Land,,,,http://b
,bad,No Id,Town,Land,1,1,1,http://c
3,three,Circuit Three,Town,Land,x,1,1,http://d
"""

RACES_CSV = """raceId,year,round,circuitId,name,date,time,url
1,2010,1,1,R1,2010-04-04,14:00:00,u
2,2010,2,1,R2,2010-05-02,4:05:06,u
3,2010,3,1,R3,2010-06-06,14:00:00Z,u
4,2010,4,1,R4,2010-07-07,\\N,u
"""


def write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="paddock-load-")


def load(spark, root, entity, raw_table=None, session=None):
    out = ingest_entity(session or spark, entity, RawLayout(os.path.join(root, "raw")),
                        os.path.join(root, "processed"), os.path.join(root, "quarantine"),
                        raw_table=raw_table)
    return store.read_table(spark, out.table_path), out


def test_csv_circuits_keep_text_and_reject_null_keys(spark, root):
    write(root, "raw/circuits.csv", CIRCUITS_CSV)
    df, out = load(spark, root, "circuits")
    rows = {r.circuit_id: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].circuit_name == "Circuit One " and rows[1].location == "\\N"
    assert rows[2].latitude is None and rows[2].altitude is None
    assert rows[3].latitude is None and rows[3].longitude == 1.0
    assert df.columns[-1] == "ingestion_date"
    rejects = spark.read.parquet(out.quarantine_path).collect()
    assert [r.circuitRef for r in rejects] == ["bad"]


def test_race_start_time_parsing(spark, root):
    write(root, "raw/races.csv", RACES_CSV)
    df, _ = load(spark, root, "races")
    got = {r.race_id: r.race_timestamp for r in df.collect()}
    assert str(got[1]) == "2010-04-04 14:00:00"
    assert got[2] is None and got[3] is None and got[4] is None


def test_json_lines_drivers_flatten_name(spark, root):
    lines = [{"driverId": 1, "driverRef": "a", "number": 7, "code": "\\N",
              "name": {"forename": "Ann", "surname": "Lee "}, "dob": "1990-01-02"},
             {"driverId": 2, "driverRef": "b", "number": "8",
              "name": {"forename": None, "surname": "Moe"}},
             {"driverRef": "no-id"}]
    write(root, "raw/drivers.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    df, _ = load(spark, root, "drivers")
    rows = {r.driver_id: r for r in df.collect()}
    assert rows[1].name == "Ann Lee " and rows[1].code == "\\N"
    assert rows[2].name is None and rows[2].number is None


def test_folder_of_csv_files_keeps_every_row(spark, root):
    header = "raceId,driverId,lap,position,time,milliseconds\n"
    write(root, "raw/lap_times/a.csv", header + "1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,\n")
    write(root, "raw/lap_times/b.csv", header + "1,2,1,2,1:32.000,92000\n1,,3,2,x,1\n")
    df, _ = load(spark, root, "laptimes")
    assert df.count() == 3
    assert df.where("lap = 2").first().milliseconds is None


def test_json_documents_folder(spark, root):
    doc1 = [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 5,
             "position": 1, "q1": "", "q2": "\\N", "q3": "1:20.000"}]
    doc2 = [{"qualifyId": 2, "raceId": 1, "driverId": 2, "constructorId": 1, "number": 6,
             "position": None, "q1": "1:21.000", "q2": "\\N", "q3": "\\N"}]
    write(root, "raw/qualifying/a.json", json.dumps(doc1, indent=2))
    write(root, "raw/qualifying/b.json", json.dumps(doc2, indent=2))
    df, _ = load(spark, root, "qualifying")
    rows = {r.id: r for r in df.collect()}
    assert rows[1].q1 == "" and rows[1].q2 == "\\N" and rows[2].position is None


def test_conflicting_rows_fail_and_leave_table(spark, root):
    write(root, "raw/races.csv", RACES_CSV)
    before, _ = load(spark, root, "races")
    before_rows = sorted(r.race_id for r in before.collect())
    write(root, "raw/races_late.csv", "raceId,year,round,circuitId,name,date,time,url\n"
          "9,2011,1,1,A,2011-01-01,10:00:00,u\n9,2011,1,1,B,2011-01-01,10:00:00,u\n")
    with pytest.raises(Exception, match="key carried by different rows"):
        load(spark, root, "races", raw_table="races_late")
    after = store.read_table(spark, os.path.join(root, "processed", "races"))
    assert sorted(r.race_id for r in after.collect()) == before_rows


def test_upsert_replaces_whole_rows_and_merges_from_new_session(spark, root):
    write(root, "raw/pit_stops.json", json.dumps([
        {"raceId": 1, "driverId": 1, "stop": "1", "lap": 10, "time": "14:00:00",
         "duration": "22.5", "milliseconds": 22500},
        {"raceId": 1, "driverId": 1, "stop": "2", "lap": 30, "time": "14:40:00",
         "duration": "10:02.000", "milliseconds": 602000}], indent=1))
    load(spark, root, "pitstops")
    write(root, "raw/pit_stops_late.json", json.dumps([
        {"raceId": 1, "driverId": 1, "stop": "2", "lap": 31, "time": "14:41:00",
         "duration": "21.0"},
        {"raceId": 1, "driverId": 2, "stop": "1", "lap": 12, "time": "14:05:00",
         "duration": "23.0", "milliseconds": 23000}], indent=1))
    df, _ = load(spark, root, "pitstops", raw_table="pit_stops_late", session=spark.newSession())
    rows = {(r.driver_id, r.stop): r for r in df.collect()}
    assert len(rows) == 3
    assert rows[(1, "2")].lap == 31 and rows[(1, "2")].milliseconds is None
    assert rows[(1, "1")].duration == "22.5"


def test_empty_batch_and_rerun_change_nothing(spark, root):
    write(root, "raw/circuits.csv", CIRCUITS_CSV)
    first, _ = load(spark, root, "circuits")
    expected = sorted(tuple(r)[:-1] for r in first.collect())
    again, _ = load(spark, root, "circuits")
    assert sorted(tuple(r)[:-1] for r in again.collect()) == expected
    write(root, "raw/circuits_none.csv", CIRCUITS_CSV.splitlines()[0] + "\n")
    after, _ = load(spark, root, "circuits", raw_table="circuits_none")
    assert sorted(tuple(r)[:-1] for r in after.collect()) == expected


def test_headerless_csv_files(spark, root):
    rows = "1,1,1,1,1:30.000,90000\n1,1,2,1,1:31.000,91000\n"
    write(root, "raw/lap_times/a.csv", rows)
    write(root, "raw/lap_times/b.csv", rows.replace("1,1,", "1,2,"))
    lost = ingest_entity(spark, "laptimes", RawLayout(os.path.join(root, "raw")),
                         os.path.join(root, "processed_default"))
    assert store.read_table(spark, lost.table_path).count() == 2
    kept = ingest_entity(spark, "laptimes",
                         RawLayout(os.path.join(root, "raw"), reader_options={"csv": {"header": False}}),
                         os.path.join(root, "processed_headerless"))
    assert store.read_table(spark, kept.table_path).count() == 4


def test_json_reader_edge_values(spark, root):
    lines = ['{"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "points": "2.5",'
             ' "time": 26.890, "positionText": "1", "positionOrder": 1}',
             '{"resultId": 2, "raceId": 1, "driverId": 2, "constructorId": 1, "points": 18,',
             '{"resultId": 3, "raceId": 1, "driverId": 3, "constructorId": 1, "points": 12.5}']
    write(root, "raw/results.json", "\n".join(lines) + "\n")
    df, out = load(spark, root, "results")
    rows = {r.result_id: r for r in df.collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].points is None and rows[1].time == "26.890"
    assert rows[3].points == 12.5
    rejects = spark.read.parquet(out.quarantine_path).drop("load_id").collect()
    assert len(rejects) == 1 and all(v is None for v in rejects[0])

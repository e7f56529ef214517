"""Steps over large keyed tables shuffle each row once."""

import time

from pyspark.sql import functions as F

from paddock.operators.keyed import latest_per_key
from paddock.operators.store import Ranges, upsert_in_parts
from paddock.plans.battles import track_battles, undercut_outcomes
from paddock.plans.laps import driver_race_pace
from paddock.plans.quality import delivery_diff
from paddock.session import free_shuffles

LAPS = ["id % 7 as raceId", "id % 5 as driverId", "cast(id as int) as lap", "1 as position",
        "cast(id as string) as time", "cast(90000 + id % 3 as int) as milliseconds"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_shuffles_once(spark):
    rows = spark.range(100).selectExpr("id % 10 as k", "id as delivered", "id as value")
    latest = latest_per_key(rows, ["k"], ["delivered"])
    assert plan_of(latest).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, latest.collect())) == [(k, 90 + k) for k in range(10)]


def test_race_pace_shuffles_once(spark):
    pace = driver_race_pace(spark.range(350).selectExpr(*LAPS))
    assert plan_of(pace).count("Exchange hashpartitioning") == 1
    assert {r["laps"] for r in pace.collect()} == {10}


def test_delivery_diff_reads_the_first_delivery_once(spark):
    first = spark.range(100).selectExpr("id as k", "if(id % 2 = 0, null, 'a') as v")
    late = spark.createDataFrame([(2, None), (2, None), (3, "a"), (4, "b"), (5, None), (200, "a"), (None, "a")], "k long, v string")
    diff = delivery_diff("late", first, late, ["k"])
    assert plan_of(diff).count("Range (") == 1
    assert [tuple(r) for r in diff.collect()] == [("late", 5, 1, 2, 2)]


def test_battles_shuffle_the_laps_once(spark):
    laps = spark.range(70).selectExpr(*LAPS).withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
    assert plan_of(track_battles(laps)).count("Exchange hashpartitioning") == 1


def test_undercuts_shuffle_the_laps_twice(spark):
    laps = spark.range(70).selectExpr(*LAPS)
    plan = plan_of(undercut_outcomes(laps, laps.where("lap % 9 = 0")).hint("merge"))
    # By race, once for each side of the join and reused when it runs, and by the keys of the join.
    assert plan.count("Exchange hashpartitioning") <= 4


def test_upserts_shuffle_the_stored_rows_once(spark):
    stored = spark.range(100).selectExpr("id as k", "'old' as v")
    batch = spark.range(90, 110).selectExpr("if(id = 95, null, 'new') as v", "id as k")
    rows = upsert_in_parts(stored, batch, ["k"], Ranges("k", 10), 4)
    assert plan_of(rows).count("Exchange hashpartitioning") == 1
    found = {r["k"]: r["v"] for r in rows.collect()}
    assert rows.columns[:2] == ["k", "v"] and found == {k: "old" if k < 90 else None if k == 95 else "new" for k in range(110)}


def test_files_of_the_latest_shuffle_are_freed_too(spark):
    def files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}

    before = files()
    spark.range(1000).groupBy(F.col("id") % 7).count().write.format("noop").mode("overwrite").save()
    made = files() - before
    free_shuffles(spark)
    until = time.time() + 20
    while made & files() and time.time() < until:
        time.sleep(0.2)
    assert made and not made & files()

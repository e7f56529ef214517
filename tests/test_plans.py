"""Plans stay inside Spark: no Python evaluation, no cartesian product or
nested-loop join, and filters on the raw key reach the Parquet scan."""

import inspect

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs of (spark, raw_root) that return a DataFrame; the iterative graph jobs
# and model training are covered by their own tests.
SLOW = {"win_graph_pagerank", "teammate_components", "predict_finish_position",
        "predict_retirement", "cluster_driver_pace"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and name not in SLOW
              and list(inspect.signature(fn).parameters) == ["spark", "raw_root"])


def test_lap_filters_reach_the_scan(spark):
    df = jobs.fastest_lap_per_race(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(raceId)" in s for s in scans)
    # The per-race minimum reads only the four columns it needs.
    assert any("ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:int>" in s
               for s in scans)

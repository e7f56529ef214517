"""Team-mate components and finishing-order PageRank equal brute-force
computations in plain Python over the same entries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components, finishing_order_pagerank
from paddock.plans import jobs
from tests.conftest import data_dir, duck_for

ENTRIES = """SELECT DISTINCT raceId, driverId, constructorId, position
             FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL)
             WHERE driverId IS NOT NULL"""


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = {}
    for race, driver, team, _ in rows:
        parent.setdefault(driver, driver)
        if race is not None and team is not None:
            groups.setdefault((race, team), []).append(driver)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    members = {}
    for d, c in comp.items():
        members.setdefault(c, []).append(d)
    return {d: (min(members[c]), len(members[c])) for d, c in comp.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components(spark, scale):
    folder = data_dir(scale)
    rows = duck_for(folder).execute(ENTRIES).fetchall()
    expected = brute_components(rows)
    got = {r.driver_id: (r.component_id, r.component_size)
           for r in jobs.teammate_components(spark, folder).collect()}
    assert got == expected


def brute_pagerank(rows, damping=0.85):
    place = {}
    for race, driver, _, position in rows:
        if position is None or race is None:
            continue
        key = (race, driver)
        place[key] = min(place.get(key, position), position)
    drivers = sorted({d for _, d in place})
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    by_race = {}
    for (race, d), p in place.items():
        by_race.setdefault(race, []).append((d, p))
    for entries in by_race.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa > pb:
                    w[idx[a], idx[b]] += 1.0
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (s[has] / out[has]) @ w[has]
        new = (1 - damping) / n + damping * (flow + s[~has].sum() / n)
        if np.abs(new - s).sum() < 1e-15:
            s = new
            break
        s = new
    return dict(zip(drivers, s))


def test_pagerank(spark):
    folder = data_dir("sf0.001")
    rows = duck_for(folder).execute(ENTRIES).fetchall()
    expected = brute_pagerank(rows)
    got = {r.driver_id: r.score for r in jobs.win_graph_pagerank(spark, folder).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d, s in expected.items():
        assert abs(got[d] - s) < 1e-9


def test_pagerank_takes_few_iterations(spark):
    placed = spark.range(3000).selectExpr("id div 10 as race", "(id div 200) * 7 + pmod(xxhash64(id), 20) as v", "id % 10 as place")
    placed = placed.groupBy("race", "v").agg(F.min("place").alias("place"))
    scores = finishing_order_pagerank(placed, max_iterations=60)
    assert abs(scores.agg(F.sum("score")).first()[0] - 1) < 1e-9


def test_long_chains_take_few_jobs(spark):
    # Each vertex shares a group with the next one, in an order unlike that of their ids.
    chain = [i * 77 % 401 for i in range(401)]
    members = spark.createDataFrame([(v, i + k) for i, v in enumerate(chain) for k in (0, 1)], "v long, g long")
    spark.sparkContext.setJobGroup("chain", "")
    try:
        found = connected_components(members.select("v"), members).collect()
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 401 and {r.component for r in found} == {0}
    assert jobs_run < 175

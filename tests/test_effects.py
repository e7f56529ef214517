"""Driver and car effects equal the exact solution of their normal equations."""

import numpy as np
import pytest

from paddock.operators.effects import two_way_effects
from paddock.plans import jobs
from tests.conftest import data_dir


def solve(a, b, y, shrinkage):
    levels_a, i = np.unique(a, return_inverse=True)
    levels_b, j = np.unique(b, return_inverse=True)
    x = np.zeros((len(y), len(levels_a) + len(levels_b)))
    x[np.arange(len(y)), i] = 1
    x[np.arange(len(y)), len(levels_a) + j] = 1
    effects = np.linalg.solve(x.T @ x + shrinkage * np.eye(x.shape[1]), x.T @ y)
    return (dict(zip(levels_a.tolist(), effects)), dict(zip(levels_b.tolist(), effects[len(levels_a):])))


def test_effects_equal_the_exact_solution(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 12, 400) ** 2 // 12, rng.integers(0, 9, 400)
    y = a * 0.7 - b * 0.3 + rng.normal(size=400)
    rows = spark.createDataFrame(list(zip(a.tolist(), b.tolist(), y.tolist())), "a long, b long, y double")
    for got, want in zip(two_way_effects(rows, 10), solve(a, b, y, 10)):
        assert {r[0]: r.effect for r in got.collect()} == pytest.approx(want, abs=1e-5)
    none = two_way_effects(rows.where("a < 0"), 10)
    assert [f.count() for f in none] == [0, 0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_driver_and_car_effects_on_the_feed(spark, scale):
    raw = jobs.raw_tables(spark, data_dir(scale), ("results", "races"))
    races = {r.raceId: r.year for r in raw["races"].collect()}
    rows = [r for r in set(raw["results"].collect())
            if r.resultId is not None and r.position is not None and r.raceId in races]
    y = np.array([r.position for r in rows], float)
    cars = np.array([r.constructorId * 10000 + races[r.raceId] for r in rows])
    drivers, teams = solve(np.array([r.driverId for r in rows]), cars, y - y.mean(), 10)
    want = {("driver", k, None): v + y.mean() for k, v in drivers.items()}
    want |= {("team", k // 10000, k % 10000): v + y.mean() for k, v in teams.items()}
    got = jobs.driver_team_effects(spark, data_dir(scale)).collect()
    assert {(r.kind, r.id, r.race_year): r.expected_position for r in got} == pytest.approx(want, rel=1e-4)
    assert sum(r.entries for r in got) == 2 * len(rows)

"""Approximate quantiles and distinct counts stay inside their stated error,
checked against exact answers computed by brute force in DuckDB."""

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir, duck_for

LAPS_BY_CIRCUIT = """
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL
           AND lap IS NOT NULL AND milliseconds IS NOT NULL),
ra AS (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL),
c AS (SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL)
SELECT c.circuitId, l.milliseconds FROM l JOIN ra ON l.raceId = ra.raceId
JOIN c ON ra.circuitId = c.circuitId
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.circuit_id: r for r in jobs.approx_lap_time_quantiles(spark, folder).collect()}
    laps = {}
    for cid, ms in duck_for(folder).execute(LAPS_BY_CIRCUIT).fetchall():
        laps.setdefault(cid, []).append(ms)
    assert set(got) == set(laps)
    for cid, values in laps.items():
        row = got[cid]
        n = len(values)
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            at_least = sum(1 for x in values if x >= v)
            assert at_most >= (q - 0.01) * n
            assert at_least >= (1 - q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_drivers_within_error(spark, scale):
    folder = data_dir(scale)
    exact = dict(((c, (e, d)) for c, e, d in duck_for(folder).execute("""
        SELECT constructorId, count(*), count(DISTINCT driverId) FROM (
          SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND driverId IS NOT NULL
          AND constructorId IS NOT NULL) GROUP BY constructorId""").fetchall()))
    got = {r.constructor_id: r for r in jobs.approx_distinct_drivers_per_team(spark, folder).collect()}
    assert set(got) == set(exact)
    for cid, (entries, drivers) in exact.items():
        assert got[cid].entries == entries
        allowed = 2 if drivers < 40 else 0.05 * drivers
        assert abs(got[cid].drivers - drivers) <= allowed

"""Battles on track, undercuts and the SQL leaderboards against plain Python."""

import tempfile

from paddock.plans import battles


def test_battles_of_hand_made_laps(spark):
    times = {1: [1000, 1000, 1000, 1000, 1000, 9000, 1000], 2: [1500, 500, 900, 1200, 3000, 1000, 1000],
             3: [1000, 1000, None, 1000, 1000, 1000, 1000], 4: [2001]}
    laps = spark.createDataFrame([(7, d, lap, ms) for d, all_laps in times.items() for lap, ms in enumerate(all_laps, 1)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    found = sorted(map(tuple, battles.track_battles(laps).collect()))
    # 1 and 2: +500, 0, -100, +100, +2100, -5900, -5900; lap 3 of driver 3 is untimed.
    assert found == [(7, 1, 2, 1, 4, 0, 2), (7, 1, 3, 1, 2, 0, 0), (7, 2, 3, 1, 2, 0, 0), (7, 2, 4, 1, 1, 501, 0)]
    assert battles.track_battles(laps.limit(0)).count() == 0


def test_undercuts_of_hand_made_stops(spark):
    order = {lap: places for lap, places in enumerate(
        ["ABC", "ABC", "ACB", "ACB", "BAC", "BCA"], 1)}
    laps = [(1, ord(d), lap, place) for lap, places in order.items() for place, d in enumerate(places, 1)]
    frame = spark.createDataFrame([*laps, laps[0], (1, None, 1, 1)], "raceId long, driverId long, lap int, position int")
    stops = [(1, "B", 2), (1, "A", 3), (1, "C", 5), (1, "A", 6)]
    pits = spark.createDataFrame([(r, ord(d), lap) for r, d, lap in [*stops, stops[0]]], "raceId long, driverId long, lap int")
    found = sorted((r.lap, chr(r.driver_id), chr(r.rival_id), r.rival_lap, r.gained)
                   for r in battles.undercut_outcomes(frame, pits).collect())
    # B stops behind A, who is still ahead after the own stop; C stops behind A, and no lap follows A's stop.
    assert found == [(2, "B", "A", 3, False), (5, "C", "A", 6, None)]

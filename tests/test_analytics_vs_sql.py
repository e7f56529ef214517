"""Raw-table analytics and audits equal their reference SQL, on the clean
tables and on the small table copy with NULLs, repeats and repeated keys."""

import pytest

from paddock.plans import analytics_sql as ref
from paddock.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("fastest_lap_per_race", ref.FASTEST_LAP_PER_RACE),
    ("circuit_lap_records", ref.CIRCUIT_LAP_RECORDS),
    ("driver_race_pace", ref.DRIVER_RACE_PACE),
    ("overtakes_per_race", ref.OVERTAKES_PER_RACE),
    ("gap_to_leader", ref.GAP_TO_LEADER),
    ("race_lap_leaders", ref.RACE_LAP_LEADERS),
    ("stint_lengths", ref.STINT_LENGTHS),
    ("pit_stop_summary", ref.PIT_STOP_SUMMARY),
    ("team_pit_stop_performance", ref.TEAM_PIT_STOP_PERFORMANCE),
    ("qualifying_to_finish_gain", ref.QUALIFYING_TO_FINISH_GAIN),
    ("championship_progression", ref.CHAMPIONSHIP_PROGRESSION),
    ("driver_career_summary", ref.DRIVER_CAREER_SUMMARY),
    ("constructor_reliability", ref.CONSTRUCTOR_RELIABILITY),
    ("grid_win_rate", ref.GRID_WIN_RATE),
    ("nationality_wins", ref.NATIONALITY_WINS),
    ("teammate_head_to_head", ref.TEAMMATE_HEAD_TO_HEAD),
    ("pole_to_win_conversion", ref.POLE_TO_WIN_CONVERSION),
    ("circuit_winners", ref.CIRCUIT_WINNERS),
    ("race_winners", ref.RACE_WINNERS),
    ("raw_feed_quality", ref.RAW_FEED_QUALITY),
    ("orphan_references", ref.ORPHAN_REFERENCES),
    ("late_delivery_diff", ref.LATE_DELIVERY_DIFF),
    ("qualifying_gap_to_pole", ref.QUALIFYING_GAP_TO_POLE),
    ("pit_stop_duration_audit", ref.PIT_STOP_DURATION_AUDIT),
    ("lap_time_text_audit", ref.LAP_TIME_TEXT_AUDIT),
    ("neutralised_laps", ref.NEUTRALISED_LAPS),
    ("title_decided_at", ref.TITLE_DECIDED_AT),
    ("fastest_pit_crews", ref.FASTEST_PIT_CREWS),
    ("stint_degradation", ref.STINT_DEGRADATION),
    ("driver_season_summary", ref.DRIVER_SEASON_SUMMARY),
]

# Jobs that must fail when one lap or stop key is carried by two different rows.
STRICT = {"overtakes_per_race", "gap_to_leader", "stint_lengths"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    job = getattr(jobs, name)
    if scale == "odd" and name in STRICT:
        with pytest.raises(Exception, match="key carried by different rows"):
            job(spark, folder).collect()
        return
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    if scale == "sf0.01":
        assert expected
    assert_same_rows(actual, expected)

"""The fact table, standings and reports equal their reference SQL."""

import pytest

from paddock.plans import jobs
from paddock.plans import sql as ref
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("race_results_calculated", jobs.race_results_calculated, ref.RACE_RESULTS_CALCULATED, False),
    ("driver_standings", jobs.driver_standings, ref.DRIVER_STANDINGS, False),
    ("constructor_standings", jobs.constructor_standings, ref.CONSTRUCTOR_STANDINGS, False),
    ("season_champions", jobs.season_champions, ref.SEASON_CHAMPIONS, False),
    ("dominant_drivers", jobs.dominant_drivers, ref.DOMINANT_DRIVERS, True),
    ("dominant_drivers_era", jobs.dominant_drivers_era, ref.DOMINANT_DRIVERS_ERA, True),
    ("dominant_teams", jobs.dominant_teams, ref.DOMINANT_TEAMS, True),
    ("dominant_teams_era", jobs.dominant_teams_era, ref.DOMINANT_TEAMS_ERA, True),
    ("ranked_drivers", jobs.ranked_drivers, ref.RANKED_DRIVERS, True),
    ("ranked_teams", jobs.ranked_teams, ref.RANKED_TEAMS, True),
    ("top_drivers_by_season", jobs.top_drivers_by_season, ref.TOP_DRIVERS_BY_SEASON, True),
    ("top_drivers_career", jobs.top_drivers_career, ref.TOP_DRIVERS_CAREER, True),
    ("top_teams_by_season", jobs.top_teams_by_season, ref.TOP_TEAMS_BY_SEASON, True),
    ("dominant_drivers_by_decade", jobs.dominant_drivers_by_decade,
     ref.DOMINANT_DRIVERS_BY_DECADE, True),
    ("uniform_scale_standings", jobs.uniform_scale_standings, ref.UNIFORM_SCALE_STANDINGS, False),
    ("transform_all", jobs.transform_all, ref.TRANSFORM_COUNTS, False),
    ("refresh_after_late_results", jobs.refresh_after_late_results,
     ref.REFRESHED_DRIVER_STANDINGS, False),
    ("present_all", jobs.present_all, ref.REPORT_COUNTS, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, scale, name, job, sql, ordered):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    if scale == "sf0.01":
        assert expected, "the reference SQL returned no rows"
    assert_same_rows(actual, expected, ordered=ordered)


def test_race_results_matches_sql(spark, sf001):
    df = jobs.race_results(spark, sf001)
    assert df.columns[-1] == "created_date"
    actual = rows_of_spark(df.drop("created_date"))
    expected = rows_of_duck(duck_for(sf001), ref.RACE_RESULTS_WITHOUT_STAMP)
    assert_same_rows(actual, expected)
    assert df.select("created_date").distinct().count() == 1

"""Live timing messages and damaged deliveries, on rows made up for the tests."""

from paddock.operators import store
from paddock.plans.ingest import broken_lines_path, ingest_damaged_lines


def test_broken_lines_are_kept_apart_and_cost_no_good_row(spark, tmp_path):
    lines = ['{"resultId": 1, "raceId": 5, "grid": "n/a", "points": 2.5}', '{"resultId": 2, "raceId"',
             '{"resultId": 2, "raceId"', "", '{"raceId": 9}', '{"resultId": 3, "grid": 4, "laps": 50}']
    (tmp_path / "results.json").write_text("\n".join(lines))
    quarantine = str(tmp_path / "quarantine")
    out = ingest_damaged_lines(spark, "results", str(tmp_path / "results.json"), str(tmp_path / "processed"),
                               quarantine, database="damaged_lines")
    rows = store.read_table(spark, out.table_path).orderBy("result_id").collect()
    assert [(r.result_id, r.race_id, r.grid, r.points, r.laps) for r in rows] == [
        (1, 5, None, 2.5, None), (3, None, 4, None, 50)]
    broken = store.read_table(spark, broken_lines_path(quarantine, "results")).collect()
    assert [r.line for r in broken] == [lines[1]] * 2
    assert [r.raceId for r in store.read_table(spark, f"{quarantine}/results").collect()] == [9]

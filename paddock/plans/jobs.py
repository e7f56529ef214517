"""Jobs over a raw feed stored as one Parquet table per raw table.

Every function takes (spark, raw_root) and returns a DataFrame. The
processed tables are built as plans from the raw tables with the same
rules as the loads (NULL keys set aside, exact repeats once, conflicting
rows fail); jobs that must store tables write them under a fresh folder of
the session's shared scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import store
from paddock.operators.keyed import upsert
from paddock.plans import (battles, careers, documents, laps, marts, models, network, pipeline, quality, refresh, reports,
                           sketches, sql_functions, timing)
from paddock.plans.entities import BY_NAME, RESULTS
from paddock.plans.ingest import (RawLayout, ingest_entity, ingest_typed_lines, load_entity, mistyped_path, now_utc, processed_rows,
                                  read_entity)
from paddock.session import new_run_folder
from paddock.sources import schemas


def parquet_layout(raw_root: str) -> RawLayout:
    return RawLayout(raw_root, "parquet")


def processed_frames(spark: SparkSession, raw_root: str, names=None, stamp=None):
    stamp = stamp or now_utc()
    layout = parquet_layout(raw_root)
    names = names or [e.name for e in pipeline.FACT_INPUTS]
    return {n: processed_rows(read_entity(spark, BY_NAME[n], layout), BY_NAME[n], stamp)
            for n in names}


def fact_frame(spark: SparkSession, raw_root: str) -> DataFrame:
    stamp = now_utc()
    f = processed_frames(spark, raw_root, stamp=stamp)
    return marts.race_results(f["circuits"], f["races"], f["results"], f["drivers"],
                              f["constructors"], stamp)


def calculated_frame(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.race_results_calculated(fact_frame(spark, raw_root))


def _stored_presentation(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    root = new_run_folder(spark, table)
    tables = () if table == "race_results" else (table,)
    paths = pipeline.build_presentation(spark, processed_frames(spark, raw_root),
                                        f"{root}/presentation", tables=tables)
    return store.read_table(spark, paths[table])


def race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store presentation.race_results and return its rows."""
    return _stored_presentation(spark, raw_root, "race_results")


def race_results_calculated(spark: SparkSession, raw_root: str) -> DataFrame:
    return _stored_presentation(spark, raw_root, "race_results_calculated")


def driver_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return _stored_presentation(spark, raw_root, "driver_standing")


def constructor_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return _stored_presentation(spark, raw_root, "constructor_standing")


def dominant_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.dominant_drivers(calculated_frame(spark, raw_root))


def dominant_drivers_era(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.dominant_drivers_era(calculated_frame(spark, raw_root))


def dominant_teams(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.dominant_teams(calculated_frame(spark, raw_root))


def dominant_teams_era(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.dominant_teams_era(calculated_frame(spark, raw_root))


def ranked_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.ranked_drivers(calculated_frame(spark, raw_root))


def ranked_teams(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.ranked_teams(calculated_frame(spark, raw_root))


def top_drivers_by_season(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.top_drivers_by_season(calculated_frame(spark, raw_root))


def top_drivers_career(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.top_drivers_career(calculated_frame(spark, raw_root))


def top_teams_by_season(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.top_teams_by_season(calculated_frame(spark, raw_root))


def dominant_drivers_by_decade(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.dominant_drivers_by_decade(calculated_frame(spark, raw_root))


def uniform_scale_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.uniform_scale_standings(calculated_frame(spark, raw_root))


def season_champions(spark: SparkSession, raw_root: str) -> DataFrame:
    fact = fact_frame(spark, raw_root)
    return marts.season_champions(marts.driver_standings(fact), marts.constructor_standings(fact))


def present_all(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store race_results_calculated, run the nine reports over the stored
    table, and return one row per report with its row count."""
    root = new_run_folder(spark, "present")
    pipeline.build_presentation(spark, processed_frames(spark, raw_root),
                                f"{root}/presentation", tables=("race_results_calculated",))
    return pipeline.report_summary(pipeline.present_all(spark, f"{root}/presentation"))


def _load_fact_inputs(spark: SparkSession, raw_root: str, root: str, stamp) -> None:
    layout = parquet_layout(raw_root)
    for e in pipeline.FACT_INPUTS:
        load_entity(spark, e, read_entity(spark, e, layout), f"{root}/processed", stamp,
                    f"{root}/quarantine", raw_format=layout.format(e))


def transform_all(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the five fact inputs into processed tables, then build the four
    presentation tables in order and report their row counts."""
    root = new_run_folder(spark, "transform")
    stamp = now_utc()
    _load_fact_inputs(spark, raw_root, root, stamp)
    return pipeline.transform_all(spark, f"{root}/processed", f"{root}/presentation", stamp)


def refresh_after_late_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the fact inputs, upsert the late results delivery, rebuild the
    presentation tables and return the rebuilt driver standings."""
    root = new_run_folder(spark, "refresh")
    stamp = now_utc()
    _load_fact_inputs(spark, raw_root, root, stamp)
    layout = parquet_layout(raw_root)
    late = read_entity(spark, RESULTS, layout, raw_table="results_late")
    load_entity(spark, RESULTS, late, f"{root}/processed", now_utc(), f"{root}/quarantine",
                raw_format=layout.format(RESULTS))
    pipeline.transform_all(spark, f"{root}/processed", f"{root}/presentation")
    return store.read_table(spark, f"{root}/presentation/driver_standing")


def refresh_changed_seasons(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load all layers, upsert the late results delivery, replace the seasons it
    touches, and return the season standings that differ from before."""
    root = new_run_folder(spark, "refresh-seasons")
    processed, presentation = f"{root}/processed", f"{root}/presentation"
    _load_fact_inputs(spark, raw_root, root, now_utc())
    pipeline.build_presentation(spark, pipeline.read_processed(spark, processed), presentation)
    before = refresh.processed_versions(spark, processed)
    ingest_entity(spark, "results", parquet_layout(raw_root), processed, f"{root}/quarantine", raw_table="results_late")
    return refresh.refresh_after(spark, before, processed, presentation)


def ingest_mistyped_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load result records delivered as JSON lines, and return every value of the
    wrong type as it was delivered, next to its record's key."""
    root = new_run_folder(spark, "mistyped")
    path = f"{raw_root.rstrip('/')}/results_lines.parquet"
    ingest_typed_lines(spark, RESULTS, spark.read.parquet(path), "lineId", f"{root}/processed", f"{root}/quarantine")
    return (store.read_table(spark, mistyped_path(f"{root}/quarantine", RESULTS.name))
            .selectExpr("lineId as line_id", "resultId as result_id", "field", "delivered"))


def sql_leaderboards(spark: SparkSession, raw_root: str) -> DataFrame:
    """Who dominated each span of ten seasons, asked in SQL of the leaderboard functions."""
    presentation = f"{new_run_folder(spark, 'leaderboards')}/presentation"
    pipeline.build_presentation(spark, processed_frames(spark, raw_root), presentation, tables=("race_results_calculated",))
    sql_functions.store_season_totals(spark, presentation)
    sql_functions.register_leaderboards(spark, presentation)
    return spark.sql(sql_functions.TEN_SEASON_SPANS)


def undercut_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Whether drivers who stopped before the rival ahead came out in front."""
    return battles.undercut_outcomes(raw_table(spark, raw_root, "lap_times"), raw_table(spark, raw_root, "pit_stops"))


def track_battles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pairs of drivers who stayed within a second of each other, with late lap corrections applied."""
    stamp, entity = now_utc(), BY_NAME["laptimes"]
    first, late = (processed_rows(raw_table(spark, raw_root, name), entity, stamp) for name in ("lap_times", "lap_times_late"))
    return battles.track_battles(upsert(first, late, entity.processed_key))


def publish_races(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish every race as one JSON document and return what the documents say."""
    path = new_run_folder(spark, "publish-races")
    names = ("races", "circuits", "drivers", "constructors", "results", "qualifying", "pit_stops", "lap_times")
    documents.publish_races(documents.race_documents(raw_tables(spark, raw_root, names)), path)
    return documents.read_races(spark, path)


# Analytics over the raw tables.

RAW_SCHEMAS = {
    "circuits": schemas.CIRCUITS, "constructors": schemas.CONSTRUCTORS,
    "drivers": schemas.DRIVERS, "races": schemas.RACES, "results": schemas.RESULTS,
    "results_late": schemas.RESULTS, "lap_times": schemas.LAP_TIMES,
    "lap_times_late": schemas.LAP_TIMES, "pit_stops": schemas.PIT_STOPS,
    "qualifying": schemas.QUALIFYING,
}


def raw_table(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{raw_root.rstrip('/')}/{name}.parquet")


def raw_tables(spark: SparkSession, raw_root: str, names=None) -> dict[str, DataFrame]:
    return {n: raw_table(spark, raw_root, n) for n in (names or RAW_SCHEMAS)}


def fastest_lap_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.fastest_lap_per_race(raw_table(spark, raw_root, "lap_times"))

def circuit_lap_records(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.circuit_lap_records(raw_table(spark, raw_root, "lap_times"), raw_table(spark, raw_root, "races"), raw_table(spark, raw_root, "circuits"))

def driver_race_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.driver_race_pace(raw_table(spark, raw_root, "lap_times"))

def overtakes_per_race(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.overtakes_per_race(raw_table(spark, raw_root, "lap_times"))

def gap_to_leader(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.gap_to_leader(raw_table(spark, raw_root, "lap_times"))

def race_lap_leaders(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.race_lap_leaders(raw_table(spark, raw_root, "lap_times"))

def stint_lengths(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.stint_lengths(raw_table(spark, raw_root, "pit_stops"))

def pit_stop_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.pit_stop_summary(raw_table(spark, raw_root, "pit_stops"))

def team_pit_stop_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.team_pit_stop_performance(raw_table(spark, raw_root, "pit_stops"), raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"))

def championship_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.championship_progression(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"))

def driver_career_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.driver_career_summary(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"), raw_table(spark, raw_root, "drivers"))

def constructor_reliability(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.constructor_reliability(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"))

def grid_win_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.grid_win_rate(raw_table(spark, raw_root, "results"))

def nationality_wins(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.nationality_wins(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "drivers"))

def teammate_head_to_head(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.teammate_head_to_head(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"))

def pole_to_win_conversion(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.pole_to_win_conversion(raw_table(spark, raw_root, "qualifying"), raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"))

def circuit_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.circuit_winners(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"), raw_table(spark, raw_root, "circuits"))

def race_winners(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.race_winners(raw_table(spark, raw_root, "results"), raw_table(spark, raw_root, "races"), raw_table(spark, raw_root, "drivers"), raw_table(spark, raw_root, "constructors"))

def qualifying_to_finish_gain(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.qualifying_to_finish_gain(raw_table(spark, raw_root, "qualifying"), raw_table(spark, raw_root, "results"))

def approx_lap_time_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return sketches.approx_lap_time_quantiles(raw_table(spark, raw_root, "lap_times"), raw_table(spark, raw_root, "races"), raw_table(spark, raw_root, "circuits"))

def approx_distinct_drivers_per_team(spark: SparkSession, raw_root: str) -> DataFrame:
    return sketches.approx_distinct_drivers_per_team(raw_table(spark, raw_root, "results"))

def raw_feed_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.raw_feed_quality(raw_tables(spark, raw_root))


def orphan_references(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.orphan_references(raw_tables(spark, raw_root))


def late_delivery_diff(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.late_delivery_diff(
        raw_tables(spark, raw_root, ["results", "results_late", "lap_times", "lap_times_late"]))


def teammate_components(spark: SparkSession, raw_root: str) -> DataFrame:
    return network.teammate_components(raw_table(spark, raw_root, "results"))


def win_graph_pagerank(spark: SparkSession, raw_root: str) -> DataFrame:
    return network.win_graph_pagerank(raw_table(spark, raw_root, "results"))


def predict_finish_position(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.predict_finish_position(raw_table(spark, raw_root, "results"),
                                          raw_table(spark, raw_root, "qualifying"),
                                          raw_table(spark, raw_root, "races"))


def predict_retirement(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.predict_retirement(raw_table(spark, raw_root, "results"),
                                     raw_table(spark, raw_root, "races"))


def cluster_driver_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    return models.cluster_driver_pace(raw_table(spark, raw_root, "lap_times"),
                                      raw_table(spark, raw_root, "races"))


def qualifying_gap_to_pole(spark: SparkSession, raw_root: str) -> DataFrame:
    return timing.qualifying_gap_to_pole(raw_table(spark, raw_root, "qualifying"))


def pit_stop_duration_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    return timing.pit_stop_duration_audit(raw_table(spark, raw_root, "pit_stops"))


def neutralised_laps(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.neutralised_laps(raw_table(spark, raw_root, "lap_times"))


def title_decided_at(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.title_decided_at(raw_table(spark, raw_root, "results"),
                                    raw_table(spark, raw_root, "races"))


def lap_time_text_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    return timing.lap_time_text_audit(raw_table(spark, raw_root, "lap_times"))


def driver_season_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return timing.driver_season_summary(raw_table(spark, raw_root, "results"),
                                        raw_table(spark, raw_root, "races"))


def fastest_pit_crews(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.fastest_pit_crews(raw_table(spark, raw_root, "pit_stops"),
                                  raw_table(spark, raw_root, "results"),
                                  raw_table(spark, raw_root, "races"))


def save_reports(spark: SparkSession, raw_root: str, output_path: str | None = None, **options) -> DataFrame:
    """Store race_results_calculated, save the nine reports under output_path
    and read them back; options are those of reports.all_reports."""
    output_path = output_path or new_run_folder(spark, "reports")
    frames = reports.all_reports(race_results_calculated(spark, raw_root), **options)
    reports.save_reports(frames, output_path)
    return reports.saved_reports(spark, output_path, frames)


def stint_degradation(spark: SparkSession, raw_root: str) -> DataFrame:
    return laps.stint_degradation(raw_table(spark, raw_root, "lap_times"),
                                  raw_table(spark, raw_root, "pit_stops"))


def driver_team_effects(spark: SparkSession, raw_root: str) -> DataFrame:
    return careers.driver_team_effects(raw_table(spark, raw_root, "results"),
                                       raw_table(spark, raw_root, "races"))

"""The three layers as functions: load raw files into processed tables,
build the presentation tables, produce the reports; and all three in order.

Roots are arguments; nothing is read from or written to a fixed location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import store
from paddock.plans import marts, reports
from paddock.plans.entities import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from paddock.plans.ingest import RawLayout, ingest_all, now_utc, table_counts

PRESENTATION_DB = "presentation"
FACT_INPUTS = (CIRCUITS, RACES, RESULTS, DRIVERS, CONSTRUCTORS)
DERIVED_TABLES = ("race_results_calculated", "driver_standing", "constructor_standing")
# Every presentation table is stored by season, so that a correction replaces
# the seasons it touches and leaves the others as they are.
BY_SEASON = store.Ranges("race_year")


def read_processed(spark: SparkSession, processed_root: str) -> dict[str, DataFrame]:
    """Current versions of the five processed tables the fact table joins."""
    return {e.name: store.read_table(spark, f"{processed_root.rstrip('/')}/{e.name}")
            for e in FACT_INPUTS}


def build_presentation(spark: SparkSession, processed: dict[str, DataFrame],
                       presentation_root: str, created: dt.datetime | None = None,
                       tables=DERIVED_TABLES, replace: list[int] | None = None) -> dict[str, str]:
    """Store race_results first, then derive the requested tables from the
    stored fact. Every table is replaced, or of each the ranges of seasons in
    replace, to which the given races must belong."""
    created = created or now_utc()
    root = presentation_root.rstrip("/")
    fact = marts.race_results(processed["circuits"], processed["races"],
                              processed["results"], processed["drivers"],
                              processed["constructors"], created)
    stored = store.publish(fact, f"{root}/race_results", PRESENTATION_DB, "race_results", BY_SEASON, replace)
    builders = {
        "race_results_calculated": marts.race_results_calculated,
        "driver_standing": marts.driver_standings,
        "constructor_standing": marts.constructor_standings,
    }
    paths = {"race_results": f"{root}/race_results"}
    for name in tables:
        store.publish(builders[name](stored), f"{root}/{name}", PRESENTATION_DB, name, BY_SEASON, replace)
        paths[name] = f"{root}/{name}"
    return paths


def transform_all(spark: SparkSession, processed_root: str, presentation_root: str,
                  created: dt.datetime | None = None) -> DataFrame:
    """Build the four presentation tables; one row per table with its count."""
    paths = build_presentation(spark, read_processed(spark, processed_root),
                               presentation_root, created)
    return table_counts(spark, list(paths.items()), name_col="table_name")


def read_calculated(spark: SparkSession, presentation_root: str) -> DataFrame:
    return store.read_table(spark, f"{presentation_root.rstrip('/')}/race_results_calculated")


def present_all(spark: SparkSession, presentation_root: str, **options) -> dict[str, DataFrame]:
    """The nine reports over the stored race_results_calculated; options are
    those of reports.all_reports."""
    return reports.all_reports(read_calculated(spark, presentation_root), **options)


def report_summary(report_frames: dict[str, DataFrame]) -> DataFrame:
    """One row per report with its row count, evaluated as one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name, df in report_frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_layers(spark: SparkSession, layout: RawLayout, warehouse_root: str) -> DataFrame:
    """Raw files through loading, derived tables and reports, in order.

    A layer starts only after the previous one succeeded: any failure raises
    and stops the run. Returns the top drivers' career report.
    """
    root = warehouse_root.rstrip("/")
    stamp = now_utc()
    ingest_all(spark, layout, f"{root}/processed", f"{root}/quarantine", stamp)
    transform_all(spark, f"{root}/processed", f"{root}/presentation", stamp)
    frames = present_all(spark, f"{root}/presentation")
    report_summary(frames).collect()
    return frames["top_drivers_career"]

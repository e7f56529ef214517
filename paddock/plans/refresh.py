"""Bring the presentation tables up to date after a correction, season by season.

A change of any processed table that the fact table joins touches the seasons of
the races involved: before the change and after it. Only those seasons are built
again; the stored files of all others stay. The result equals a full rebuild, the
creation time aside, also if a season lost all its results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import store
from paddock.operators.changes import version_changes
from paddock.plans import marts, pipeline
from paddock.plans.entities import BY_NAME
from paddock.plans.ingest import now_utc

STANDING_KEY = ["race_year", "driver_name", "driver_nationality", "team"]


def processed_versions(spark: SparkSession, processed_root: str) -> dict[str, str]:
    """The current version of every processed table behind the fact table."""
    return {e.name: store.current_version(spark, f"{processed_root.rstrip('/')}/{e.name}") for e in pipeline.FACT_INPUTS}


def affected_seasons(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Seasons (race_year) whose facts can differ between two sets of versions."""
    changed = {}
    for name in before:
        if before[name] != after[name]:
            entity = BY_NAME[name]
            changed[name] = version_changes(spark, before[name], after[name], entity.processed_key, [entity.stamp_column])

    def both(name: str, *columns: str) -> DataFrame:
        """Columns of the changed rows as they were and as they are."""
        return reduce(DataFrame.union, [changed[name].where(f"{side} is not null").select(*[f"{side}.{c}" for c in columns])
                                        for side in ("old", "new")])

    results, races = (store.read_version(spark, after[name]) for name in ("results", "races"))
    race_ids, years = [], []
    if "results" in changed:
        race_ids.append(both("results", "race_id"))
    for name, key in (("drivers", "driver_id"), ("constructors", "constructor_id")):
        if name in changed:
            race_ids.append(results.join(changed[name].select(key), key, "left_semi").select("race_id"))
    if "races" in changed:
        years.append(both("races", "race_year"))
    if "circuits" in changed:
        years.append(races.join(changed["circuits"].select("circuit_id"), "circuit_id", "left_semi").select("race_year"))
    if race_ids:
        years.append(races.join(reduce(DataFrame.union, race_ids).distinct(), "race_id", "left_semi").select("race_year"))
    if not years:
        return spark.createDataFrame([], "race_year int")
    return reduce(DataFrame.union, years).distinct()


def refresh_seasons(spark: SparkSession, processed_root: str, presentation_root: str, seasons: DataFrame,
                    created: dt.datetime | None = None) -> list[int]:
    """Replace the given seasons in all four presentation tables; returns the ranges
    of seasons that were written. Seasons stored in the same range are built with them."""
    touched = pipeline.BY_SEASON.touched(seasons)
    if touched:
        processed = pipeline.read_processed(spark, processed_root)
        processed["races"] = processed["races"].where(pipeline.BY_SEASON.of_row().isin(touched))
        pipeline.build_presentation(spark, processed, presentation_root, created or now_utc(), replace=touched)
    return touched


def refresh_after(spark: SparkSession, before: dict[str, str], processed_root: str, presentation_root: str) -> DataFrame:
    """Refresh whatever changed since the processed versions in before, and return
    the drivers whose points, wins or rank in a season are different now."""
    standings = f"{presentation_root.rstrip('/')}/driver_standing"
    old_version = store.current_version(spark, standings)
    seasons = affected_seasons(spark, before, processed_versions(spark, processed_root))
    touched = refresh_seasons(spark, processed_root, presentation_root, seasons)
    return standing_changes(store.read_version(spark, old_version, only=touched),
                            store.read_version(spark, store.current_version(spark, standings), only=touched))


def standing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Season driver standings that differ, with points, wins and rank of both sides.

    NULL equals NULL, also in names. Points that differ by less than a millionth
    differ only in the order in which they were added up.
    """
    measures = {"total_points": "points", "wins": "wins", "rank": "rank"}
    rows = [df.select(*STANDING_KEY, *[(F.col(c) if name == side else F.lit(None).cast(df.schema[c].dataType)).alias(f"{name}_{out}")
                                       for name in ("old", "new") for c, out in measures.items()],
                      F.lit(side).alias("side")) for side, df in (("old", before), ("new", after))]
    sides = rows[0].unionByName(rows[1]).groupBy(*STANDING_KEY).agg(
        *[F.max(f"{name}_{out}").alias(f"{name}_{out}") for out in measures.values() for name in ("old", "new")],
        F.count_distinct("side").alias("sides"))
    same_points = F.coalesce(F.abs(F.col("old_points") - F.col("new_points")) < 1e-6,
                             F.col("old_points").isNull() & F.col("new_points").isNull())
    same = (F.col("sides") == 2) & same_points & F.expr("old_wins <=> new_wins and old_rank <=> new_rank")
    return sides.where(~same).drop("sides")

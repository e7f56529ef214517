"""Loads that can be taken back.

Each delivery has a name, and its rows are kept next to the processed table. To
take one back, the rows that still stand as it brought them get the version of
the latest other delivery, or go if there is none; what later deliveries brought
stays. The table changes in one step, and the list of deliveries it is made of
changes with it, so a run that fails leaves both as they were.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import store
from paddock.plans.entities import Entity
from paddock.plans.ingest import LoadOutcome, load_entity


def _folder(deliveries_root: str, entity: Entity, name: str) -> str:
    return f"{deliveries_root.rstrip('/')}/{entity.name}/{name}"


def load_delivery(spark: SparkSession, entity: Entity, raw_df: DataFrame, name: str, processed_root: str,
                  deliveries_root: str, stamp: dt.datetime | None = None, **options) -> LoadOutcome:
    """load_entity for a delivery that has a name. Loading a name again replaces
    what was kept of it and makes it the latest."""
    return load_entity(spark, entity, raw_df, processed_root, stamp, delivery=name,
                       delivery_path=_folder(deliveries_root, entity, name), **options)


def take_back(spark: SparkSession, entity: Entity, name: str, processed_root: str, deliveries_root: str) -> bool:
    """Take a delivery out of the processed table; False if it isn't in it (any more).

    Every load of the table must have had a name, as versions brought by others
    aren't kept and could not come back.
    """
    table = f"{processed_root.rstrip('/')}/{entity.name}"
    current = store.current_version(spark, table)
    known = store.describe_version(spark, current)["deliveries"]
    if name not in known:
        return False
    if store.UNNAMED in known:
        raise ValueError(f"{entity.name} holds rows of loads without a name")
    keys, remaining = list(entity.processed_key), [d for d in known if d != name]

    def rows_of(delivery: str, only: list[int] | None = None) -> DataFrame:
        return store.read_version(spark, store.current_version(spark, _folder(deliveries_root, entity, delivery)), only=only)
    touched = entity.ranges.touched(rows_of(name))
    stored = store.read_version(spark, current, only=touched)
    row = F.struct(*stored.columns)
    brought = rows_of(name).select(*keys, row.alias("_brought"))
    standing = stored.select(*keys, row.alias("_row")).join(brought, keys, "left")
    stays = ~F.col("_row").eqNullSafe(F.col("_brought"))
    result = standing.where(stays).select("_row.*")
    if remaining:
        gone = standing.where(~stays).select(*keys)
        versions = reduce(DataFrame.unionByName, [rows_of(d, touched).withColumn("_order", F.lit(i))
                                                  for i, d in enumerate(remaining)])
        result = result.unionByName(versions.join(gone, keys, "left_semi").groupBy(*keys)
                                    .agg(F.max_by(row, "_order").alias("_row")).select("_row.*"))
    store.write_version(result, table, entity.ranges, touched, keys, deliveries=remaining)
    store.refresh_names(spark, table)
    return True

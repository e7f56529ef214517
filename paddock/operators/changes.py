"""What differs between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import store


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key that was inserted, updated or deleted: the keys, `change`, and
    the whole row before and after (`old`, `new`; NULL where there was none).

    Columns in ignore, such as load stamps, don't make a row different. Keys must be
    unique and set; NULL equals NULL in other columns.
    """
    compared = [c for c in new.columns if c not in (*keys, *ignore)]
    sides = [df.select(*keys, F.struct(*df.columns).alias(name), F.struct(*compared, F.lit(1)).alias(f"_{name}"))
             for df, name in ((old.select(*new.columns), "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return (sides[0].join(sides[1], list(keys), "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*keys, change.alias("change"), "old", "new"))


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new state of a table, from its old state and what changed."""
    return (old.join(changes.select(*keys), list(keys), "left_anti").select(*old.columns)
            .unionByName(changes.where("new is not null").select("new.*")))


def version_changes(spark: SparkSession, old_version: str, new_version: str, keys: Sequence[str],
                    ignore: Sequence[str] = ()) -> DataFrame:
    """row_changes between two versions of a stored table. Ranges that both versions
    keep in the same folder are equal and not read."""
    folders = [store.version_folders(spark, v) for v in (old_version, new_version)]
    only = None
    if store.ranges_of(spark, old_version) == store.ranges_of(spark, new_version):
        only = [r for r in folders[0].keys() | folders[1].keys() if folders[0].get(r) != folders[1].get(r)]
    return row_changes(store.read_version(spark, old_version, only=only), store.read_version(spark, new_version, only=only),
                       keys, ignore)

"""Keyed-batch operators: reject rows with NULL key parts, keep one row per
key, and upsert a batch into a table by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def split_null_keys(df: DataFrame, keys: Sequence[str],
                    keep_broken_records: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows whose key parts are all set, rejects with a NULL key part).

    An IS NULL test is pushed into the reader. The JSON reader then drops a
    broken record instead of returning it as an all-NULL row, though such a
    record is a reject too; so by default the reject test counts the set key
    parts, which no reader can take over. Sources that keep broken records
    (Parquet, CSV) pass keep_broken_records=False and keep the pushed test,
    which lets Parquet skip row groups without NULL keys.
    """
    good = df.where(~any_null(keys))
    if not keep_broken_records:
        return good, df.where(any_null(keys))
    set_parts = F.size(F.array_compact(F.array(*[F.col(k).cast("string") for k in keys])))
    return good, df.where(set_parts < len(keys))


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws(", ", *[
        F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
        for k in keys])


def _extremes(columns: Sequence[str]) -> list[Column]:
    return [F.min(F.struct(*columns)).alias("_least"), F.max(F.struct(*columns)).alias("_most")]


def one_row_per_key(df: DataFrame, keys: Sequence[str], label: str = "batch",
                    together: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats and fail the job when a key carries two different rows.

    One shuffle on the key, of each row once: its rows are equal if the smallest
    equals the largest, so a key takes the memory of two rows however many it carries.
    The check is part of the plan; whatever writes the result fails before it
    commits. together names some of the keys, if rows that share them are to be in
    one partition for later steps.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates()
    grouped = df.repartition(*(together or keys)).groupBy(*keys).agg(*_extremes(others))
    error = F.raise_error(F.concat(F.lit(f"{label}: key carried by different rows: "),
                                   _key_text(keys)))
    row = F.when(F.col("_least").eqNullSafe(F.col("_most")), F.col("_least")).otherwise(error)
    return (grouped.select(*keys, row.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of batch, plus rows of target whose key the batch lacks.

    Matched rows are replaced whole (NULLs of the batch included); nothing is
    deleted. Keys must be non-NULL and unique within the batch. The anti-join
    reads only the batch keys; Spark broadcasts them when the batch is small
    and sort-merges otherwise.
    """
    kept = target.join(batch.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   label: str = "batch") -> DataFrame:
    """One row per key: the version of the latest delivery.

    `order` names columns that rank deliveries (later is larger). Exact
    repeats count once; two different rows of one key in the same delivery
    fail the job. Rows are first reduced to the smallest and largest of each
    delivery, so no key holds all its versions in memory. Rows are shuffled once.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    deliveries = df.repartition(*keys).groupBy(*keys, *order).agg(*_extremes(others))
    grouped = deliveries.groupBy(*keys).agg(
        F.max(F.struct(F.struct(*order).alias("o"), "_least", "_most")).alias("_top"))
    error = F.raise_error(F.concat(F.lit(f"{label}: key carried by different rows "
                                         "in one delivery: "), _key_text(keys)))
    row = F.when(F.col("_top._least").eqNullSafe(F.col("_top._most")), F.col("_top._least")).otherwise(error)
    return (grouped.select(*keys, row.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))

"""Versioned Parquet tables, stored by ranges of a key.

A table is a folder of numbered version folders (v00000001, v00000002, ...).
The newest version that holds Spark's _SUCCESS marker is the current one. A
write that stops part-way leaves a version without the marker, which readers
never see, so a table is always readable at its old or its new state.

A table can be stored by ranges of an integer column. A new version then holds
only the ranges that change, and names the folders of earlier versions that
hold the others, so a small delivery rewrites little of a large table. Each
version keeps its schema, so an empty one can be read too. A table remembers the catalog names
it was registered under; maintenance points them at the version it leaves behind.

This assumes one writer per table at a time, as batch loads have.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.keyed import upsert
from paddock.sources import fs

VERSION_RE = re.compile(r"^v(\d{8})$")
COMMIT_MARKER = "_SUCCESS"
OWNER_MARKER = "_paddock_version"
NAMES_FILE = "_paddock_names"
PATH_PROPERTY = "paddock.table"
RANGE = "key_range"
PART = "key_part"
MOST_RANGES = 128
UNNAMED = ""


@dataclass(frozen=True)
class Ranges:
    """Ranges of width values of an integer column, numbered from 0. After
    MOST_RANGES the numbers start again, so a table never has more folders
    than that; give a larger table wider ranges."""
    column: str
    width: int = 1

    def of_row(self) -> Column:
        return F.expr(f"cast(coalesce(pmod(`{self.column}` div {self.width}, {MOST_RANGES}), 0) as int)")

    def touched(self, rows: DataFrame) -> list[int]:
        """Numbers of the ranges that rows fall into, at most MOST_RANGES."""
        return [r[0] for r in rows.select(self.of_row()).distinct().collect()]


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    out = []
    for entry in fs.list_dir(spark, table_path):
        name = entry.path.rstrip("/").rsplit("/", 1)[-1]
        m = VERSION_RE.match(name)
        if entry.is_dir and m:
            out.append((int(m.group(1)), entry.path))
    return sorted(out)


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    return [p for _, p in _versions(spark, table_path)
            if fs.exists(spark, f"{p}/{COMMIT_MARKER}")]


def all_versions(spark: SparkSession, table_path: str) -> list[str]:
    return [p for _, p in _versions(spark, table_path)]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    committed = committed_versions(spark, table_path)
    return committed[-1] if committed else None


def table_exists(spark: SparkSession, table_path: str) -> bool:
    return current_version(spark, table_path) is not None


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Rows of the current version, columns in the order they were written."""
    path = current_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return read_version(spark, path, schema)


def read_version(spark: SparkSession, path: str, schema=None, only: Iterable[int] | None = None) -> DataFrame:
    """Rows of one version under the schema it was written with, all of them or
    those of some ranges."""
    written = describe_version(spark, path)
    stored = schema or (StructType.fromJson(written["schema"]) if "schema" in written else None)
    if stored is None:
        return spark.read.parquet(path)
    folders = version_folders(spark, path)
    chosen = sorted(f for r, f in folders.items() if only is None or r in set(only))
    return spark.read.schema(stored).parquet(*chosen) if chosen else spark.createDataFrame([], stored)


def ranges_of(spark: SparkSession, version_path: str) -> Ranges | None:
    stored = describe_version(spark, version_path).get("ranges")
    return Ranges(**stored) if stored else None


def version_folders(spark: SparkSession, version_path: str) -> dict[int, str]:
    """The folder that holds each range of a version; a table without ranges has one."""
    written = describe_version(spark, version_path)
    if not written.get("ranges"):
        return {0: version_path}
    root = version_path.rstrip("/").rsplit("/", 1)[0]
    kept = {int(r): f"{root}/{folder}" for r, folder in written["kept"].items()}
    own = [e.path.rstrip("/") for e in fs.list_dir(spark, version_path) if e.is_dir and f"/{RANGE}=" in e.path]
    return kept | {int(f.rsplit("=", 1)[-1]): f for f in own}


def write_version(df: DataFrame, table_path: str, ranges: Ranges | None = None, replace: Iterable[int] | None = None,
                  sort_by: Sequence[str] = (), tasks_per_range: int = 1, deliveries: Sequence[str] = ()) -> str:
    """Write df as the next version of the table and return its folder.

    With ranges, df is stored by them. With replace, df holds these ranges in
    full and the others stay where the current version has them; a range
    without rows goes. Files are sorted by sort_by, so that filters on it skip
    most of a file. A range is written by tasks_per_range tasks, or with 1 by as
    many as its size asks for. The version becomes current only when Spark commits
    the write. Numbers are never reused, so an abandoned write stays apart from
    later ones. deliveries names the deliveries whose rows the version holds.
    """
    spark = df.sparkSession
    taken = _versions(spark, table_path)
    path = f"{table_path.rstrip('/')}/v{(taken[-1][0] + 1) if taken else 1:08d}"
    kept = {}
    if replace is not None:
        folders = version_folders(spark, current_version(spark, table_path))
        kept = {r: "/".join(f.rsplit("/", 2)[1:]) for r, f in folders.items() if r not in set(replace)}
    schema = df.drop(RANGE, PART).schema
    _mark_owner(spark, path, {"schema": schema.jsonValue(), "ranges": ranges and asdict(ranges), "kept": kept,
                              "sort_by": list(sort_by), "deliveries": list(deliveries)})
    if ranges:
        if PART in df.columns:
            df = df.drop(PART)
        elif tasks_per_range > 1:
            df = in_parts(df, ranges, sort_by, tasks_per_range).drop(PART)
        else:
            df = df.withColumn(RANGE, ranges.of_row()).hint("rebalance", F.col(RANGE))
        df = df.sortWithinPartitions(RANGE, *sort_by)
    elif sort_by:
        df = df.sortWithinPartitions(*sort_by)
    # The owner marker already created the folder, so the write appends to it.
    writer = df.write.mode("append")
    (writer.partitionBy(RANGE) if ranges else writer).parquet(path)
    return path


def in_parts(df: DataFrame, ranges: Ranges, keys: Sequence[str], parts: int) -> DataFrame:
    """df with the range and the part of it that each row goes to, dealt out by both."""
    part = F.pmod(F.xxhash64(*(keys or df.columns)), F.lit(parts))
    return df.withColumns({RANGE: ranges.of_row(), PART: part}).repartition(RANGE, PART)


def upsert_in_parts(target: DataFrame, batch: DataFrame, keys: Sequence[str], ranges: Ranges, parts: int) -> DataFrame:
    """What upsert gives for a target with unique keys, dealt out as it is written,
    so that rows are shuffled once."""
    others = [c for c in batch.columns if c not in keys]
    both = target.select(*batch.columns, F.lit(False).alias("_new")).unionByName(batch.withColumn("_new", F.lit(True)))
    latest = (in_parts(both, ranges, keys, parts).groupBy(RANGE, PART, *keys)
              .agg(F.max(F.struct("_new", *others)).alias("_row")))
    return latest.select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in target.columns], RANGE, PART)


def upsert_rows(batch: DataFrame, table_path: str, keys: Sequence[str], ranges: Ranges,
                tasks_per_range: int = 4, delivery: str = UNNAMED) -> str:
    """Create the table from batch, or replace and add its rows by key, and return
    the new version, which lists the delivery last. Only ranges that the batch touches are read and written; a
    table stored by other ranges is written anew once."""
    spark = batch.sparkSession
    current = current_version(spark, table_path)
    earlier = describe_version(spark, current).get("deliveries", [UNNAMED]) if current else []
    deliveries = [*[d for d in earlier if d != delivery], delivery]
    options = {"ranges": ranges, "sort_by": keys, "tasks_per_range": tasks_per_range, "deliveries": deliveries}
    if current is None:
        return write_version(batch, table_path, **options)
    if ranges_of(spark, current) != ranges:
        return write_version(upsert(read_version(spark, current, batch.schema), batch, keys), table_path, **options)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = ranges.touched(batch)
        existing = read_version(spark, current, batch.schema, only=touched)
        rows = upsert_in_parts(existing, batch, keys, ranges, tasks_per_range)
        return write_version(rows, table_path, replace=touched, **options)
    finally:
        batch.unpersist()


def _mark_owner(spark: SparkSession, path: str, description: dict) -> None:
    """Create the version folder with a marker naming it a store version, so
    that clean-up only ever removes folders this store made. The marker
    describes the version."""
    if fs.exists(spark, path):
        raise FileExistsError(path)
    fs.write_text(spark, f"{path}/{OWNER_MARKER}", json.dumps(description))


def describe_version(spark: SparkSession, path: str) -> dict:
    text = fs.read_text(spark, f"{path}/{OWNER_MARKER}")
    return json.loads(text) if text else {}


def is_store_version(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/{OWNER_MARKER}")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Point the catalog name database.name at a committed version. Stored files
    stay as they are."""
    _point_name(spark, database, name, path)
    table_path = path.rstrip("/").rsplit("/", 1)[0]
    names = _names(spark, table_path)
    if [database, name] not in names:
        fs.write_text(spark, f"{table_path}/{NAMES_FILE}", json.dumps([*names, [database, name]]))


def _location(spark: SparkSession, version_path: str) -> str:
    """One path for all folders of a version."""
    folders = sorted(version_folders(spark, version_path).values())
    if len(folders) < 2:
        return folders[0] if folders else version_path
    root = version_path.rstrip("/").rsplit("/", 1)[0]
    return f"{root}/{{{','.join('/'.join(f.rsplit('/', 2)[1:]) for f in folders)}}}"


def _point_name(spark: SparkSession, database: str, name: str, path: str) -> None:
    """A name that exists moves in one step, so that readers find the old or the
    new version; it is made anew only if the columns changed."""
    qualified, location = f"`{database}`.`{name}`", _location(spark, path)
    schema = StructType.fromJson(describe_version(spark, path)["schema"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    if spark.catalog.tableExists(f"{database}.{name}"):
        named = [(f.name, f.dataType) for f in spark.table(qualified).schema]
        if table_path_of(spark, qualified) and named == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {qualified}")
    table_path = path.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}' "
              f"TBLPROPERTIES ('{PATH_PROPERTY}' = '{table_path}')")


def table_path_of(spark: SparkSession, qualified_name: str) -> str | None:
    """The folder of the stored table that a catalog name stands for."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()}
    return properties.get(PATH_PROPERTY)


def _names(spark: SparkSession, table_path: str) -> list[list[str]]:
    return json.loads(fs.read_text(spark, f"{table_path.rstrip('/')}/{NAMES_FILE}") or "[]")


def refresh_names(spark: SparkSession, table_path: str) -> None:
    """Point every name of the table that this catalog knows at its current version."""
    current = current_version(spark, table_path)
    for database, name in _names(spark, table_path):
        if current and spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{name}"):
            _point_name(spark, database, name, current)


def register_warehouse(spark: SparkSession, root: str, layers=("processed", "presentation")) -> DataFrame:
    """Make every table stored under root readable by name, as <layer>.<table>,
    in a session that may know none of them; one row per table with its rows
    (database_name, table_name, row_count). Stored rows are not touched."""
    counts = []
    for layer in layers:
        for entry in fs.list_dir(spark, f"{root.rstrip('/')}/{layer}"):
            version = current_version(spark, entry.path) if entry.is_dir else None
            if version:
                name = entry.path.rstrip("/").rsplit("/", 1)[-1]
                ensure_database(spark, layer, f"{root.rstrip('/')}/{layer}")
                register_table(spark, layer, name, version)
                counts.append(spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
                              .select(F.lit(layer).alias("database_name"), F.lit(name).alias("table_name"), "row_count"))
    if not counts:
        return spark.createDataFrame([], "database_name string, table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts)


def publish(df: DataFrame, table_path: str, database: str | None = None, name: str | None = None,
            ranges: Ranges | None = None, replace: Iterable[int] | None = None) -> DataFrame:
    """Write a new version, register it by name, and return the rows written."""
    spark = df.sparkSession
    path = write_version(df, table_path, ranges, replace)
    if database and name:
        ensure_database(spark, database, table_path.rstrip("/").rsplit("/", 1)[0])
        register_table(spark, database, name, path)
    return read_version(spark, path, df.schema, only=replace)

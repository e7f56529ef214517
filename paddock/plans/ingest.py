"""The generic entity loader.

Each load is: read the raw file under its declared schema, set aside rows
with a NULL key part (written to a quarantine table), drop exact repeats,
fail on a key carried by two different rows, rename and derive the
processed columns, stamp the load time, then create the processed table or
upsert into it by key. The new table version is committed only when the
whole write succeeds, so a failed load leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.time import as_utc
from paddock.operators import store
from paddock.operators.keyed import latest_per_key, one_row_per_key, split_null_keys
from paddock.plans.entities import ALL, BY_NAME, Entity
from paddock.sources import fs, mistyped, raw

PROCESSED_DB = "processed"


@dataclass(frozen=True)
class RawLayout:
    """Where and how raw tables are stored under a raw root.

    "files" is the feed's own layout (CSV, JSON lines and JSON documents as
    each entity declares); "parquet" is one Parquet file or folder per raw
    table, named <raw table>.parquet. reader_options maps a raw format to
    extra reader options, for example {"csv": {"header": False}} for CSV
    files without a header row (by default each file's first line is taken
    as its header).
    """
    root: str
    kind: str = "files"
    reader_options: dict | None = None

    def path(self, entity: Entity, raw_table: str | None = None) -> str:
        table = raw_table or entity.raw_table
        if self.kind == "parquet":
            return f"{self.root.rstrip('/')}/{table}.parquet"
        if raw_table and raw_table != entity.raw_table:
            suffix = entity.raw_path[len(entity.raw_table):]
            return f"{self.root.rstrip('/')}/{raw_table}{suffix}"
        return f"{self.root.rstrip('/')}/{entity.raw_path}"

    def format(self, entity: Entity) -> str:
        return raw.PARQUET if self.kind == "parquet" else entity.raw_format


def read_entity(spark: SparkSession, entity: Entity, layout: RawLayout,
                raw_table: str | None = None) -> DataFrame:
    fmt = layout.format(entity)
    options = (layout.reader_options or {}).get(fmt, {})
    return raw.read_raw(spark, fmt, layout.path(entity, raw_table), entity.schema, **options)


def now_utc() -> dt.datetime:
    """The run's clock value, one per run, as an aware UTC time."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp_value(entity: Entity, stamp: dt.datetime):
    stamp = as_utc(stamp)
    if entity.stamp_type == "date":
        return F.lit(stamp.date())
    return F.lit(stamp).cast("timestamp")


def conform(df: DataFrame, entity: Entity, stamp: dt.datetime) -> DataFrame:
    """Raw columns to processed columns, in the declared order, plus the stamp."""
    cols = [(F.col(src) if isinstance(src, str) else src()).alias(out)
            for out, src in entity.columns]
    return df.select(*cols, stamp_value(entity, stamp).alias(entity.stamp_column))


# Raw formats whose readers return broken records as rows of NULLs even
# under a pushed NULL test; see operators.keyed.split_null_keys.
KEEPS_BROKEN_RECORDS = (raw.PARQUET, raw.CSV)


def keyed_rows(raw_df: DataFrame, entity: Entity,
               raw_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(one raw row per non-NULL key, rejects). Fails on conflicting rows."""
    good, rejects = split_null_keys(raw_df, entity.key,
                                    keep_broken_records=raw_format not in KEEPS_BROKEN_RECORDS)
    return one_row_per_key(good, entity.key, label=entity.raw_table), rejects


def processed_rows(raw_df: DataFrame, entity: Entity, stamp: dt.datetime) -> DataFrame:
    """The processed table a first load of raw_df produces, as a plan."""
    unique, _ = keyed_rows(raw_df, entity, raw.PARQUET)
    return conform(unique, entity, stamp)


@dataclass(frozen=True)
class LoadOutcome:
    entity: str
    table_path: str
    version_path: str
    quarantine_path: str | None


def _commit_batch(spark: SparkSession, entity: Entity, batch: DataFrame, rejects: DataFrame,
                  processed_root: str, quarantine_root: str | None,
                  database: str, load_id: str | None = None, delivery: str = store.UNNAMED,
                  delivery_path: str | None = None) -> LoadOutcome:
    """Write rejects, then create or upsert the processed table and point its
    name at the new version. The existing table is found by its path, not by the
    catalog, so a load from a new session merges instead of overwriting."""
    quarantine_path = None
    if quarantine_root:
        quarantine_path = _keep_rejects(spark, rejects, f"{quarantine_root}/{entity.name}",
                                        load_id or uuid.uuid4().hex)
    table_path = f"{processed_root.rstrip('/')}/{entity.name}"
    if delivery_path:
        kept = store.write_version(batch, delivery_path, entity.ranges, sort_by=entity.processed_key)
        batch = store.read_version(spark, kept)
    version = store.upsert_rows(batch, table_path, entity.processed_key, entity.ranges, delivery=delivery)
    store.ensure_database(spark, database, processed_root)
    store.register_table(spark, database, entity.name, version)
    return LoadOutcome(entity.name, table_path, version, quarantine_path)


def _keep_rejects(spark: SparkSession, rejects: DataFrame, path: str, load_id: str) -> str:
    """Add the rejects of a load to those of earlier loads. A load that is
    repeated under its id replaces what it added before."""
    rejects = rejects.withColumn("load_id", F.lit(load_id))
    if store.table_exists(spark, path):
        earlier = store.read_table(spark, path).where(F.col("load_id") != load_id)
        rejects = earlier.unionByName(rejects, allowMissingColumns=True)
    return store.write_version(rejects, path)


def load_entity(spark: SparkSession, entity: Entity, raw_df: DataFrame, processed_root: str,
                stamp: dt.datetime | None = None, quarantine_root: str | None = None,
                database: str = PROCESSED_DB, raw_format: str | None = None, load_id: str | None = None,
                delivery: str = store.UNNAMED, delivery_path: str | None = None) -> LoadOutcome:
    """Create or upsert the processed table of one entity from a raw batch
    holding at most one version of each key (exact repeats allowed).
    raw_format names the source format when known (see keyed_rows). A load
    repeated under its load_id replaces the rejects it left before. A named
    delivery is also kept at delivery_path (see plans.deliveries)."""
    stamp = stamp or now_utc()
    unique, rejects = keyed_rows(raw_df, entity, raw_format)
    return _commit_batch(spark, entity, conform(unique, entity, stamp), rejects,
                         processed_root, quarantine_root, database, load_id or delivery or None,
                         delivery, delivery_path)


def load_latest_deliveries(spark: SparkSession, entity: Entity, raw_df: DataFrame,
                           order: list[str], processed_root: str,
                           stamp: dt.datetime | None = None,
                           quarantine_root: str | None = None,
                           database: str = PROCESSED_DB, load_id: str | None = None) -> LoadOutcome:
    """Upsert rows that may hold several deliveries of one key (a stream's
    micro-batch); per key the latest delivery by `order` wins."""
    stamp = stamp or now_utc()
    good, rejects = split_null_keys(raw_df, entity.key)
    unique = latest_per_key(good, entity.key, order, label=entity.raw_table)
    return _commit_batch(spark, entity, conform(unique, entity, stamp), rejects.drop(*order),
                         processed_root, quarantine_root, database, load_id)


def ingest_entity(spark: SparkSession, name: str, layout: RawLayout, processed_root: str,
                  quarantine_root: str | None = None, stamp: dt.datetime | None = None,
                  raw_table: str | None = None, database: str = PROCESSED_DB) -> LoadOutcome:
    entity = BY_NAME[name]
    df = read_entity(spark, entity, layout, raw_table)
    return load_entity(spark, entity, df, processed_root, stamp, quarantine_root, database,
                       raw_format=layout.format(entity), load_id=files_id(spark, layout.path(entity, raw_table)))


def files_id(spark: SparkSession, path: str) -> str:
    """The same for the same files, whenever they are loaded."""
    files = sorted((f.path, f.size, f.modified_ms) for f in fs.list_files(spark, path))
    return hashlib.sha256(repr(files).encode()).hexdigest()


def broken_lines_path(quarantine_root: str, name: str) -> str:
    return f"{quarantine_root.rstrip('/')}/{name}_broken_lines"


def ingest_damaged_lines(spark: SparkSession, name: str, path: str, processed_root: str,
                         quarantine_root: str, stamp: dt.datetime | None = None,
                         database: str = PROCESSED_DB) -> LoadOutcome:
    """Load JSON lines of which some are broken. Those are kept as delivered,
    repeats included, in a table of their own for repair (broken_lines_path);
    the other lines load as usual."""
    entity = BY_NAME[name]
    rows, broken = raw.split_json_lines(spark, path, entity.schema)
    load_id = files_id(spark, path)
    _keep_rejects(spark, broken, broken_lines_path(quarantine_root, name), load_id)
    return load_entity(spark, entity, rows, processed_root, stamp, quarantine_root, database, load_id=load_id)


def ingest_typed_lines(spark: SparkSession, entity: Entity, lines: DataFrame, line_id: str, processed_root: str,
                       quarantine_root: str, stamp: dt.datetime | None = None, load_id: str | None = None,
                       database: str = PROCESSED_DB) -> LoadOutcome:
    """Load JSON lines (line_id, `line`) and lose no value that has the wrong type.

    It is NULL in the processed table and readable as delivered in a table of its
    own (mistyped_path): line_id, the record's key, field and delivered. Lines that
    aren't complete JSON objects are kept as they are (broken_lines_path)."""
    read = mistyped.read_records(lines, entity.schema)
    load_id = load_id or uuid.uuid4().hex
    faults = (read.select(F.col(line_id), *[f"record.{k}" for k in entity.key], F.explode("faults").alias("field", "delivered")))
    _keep_rejects(spark, faults, mistyped_path(quarantine_root, entity.name), load_id)
    _keep_rejects(spark, read.where(~F.col("complete")).select(line_id, "line"), broken_lines_path(quarantine_root, entity.name), load_id)
    return load_entity(spark, entity, read.where("complete").select("record.*"), processed_root, stamp, quarantine_root,
                       database, load_id=load_id)


def mistyped_path(quarantine_root: str, name: str) -> str:
    return f"{quarantine_root.rstrip('/')}/{name}_mistyped"


def ingest_all(spark: SparkSession, layout: RawLayout, processed_root: str,
               quarantine_root: str | None = None, stamp: dt.datetime | None = None,
               parallelism: int = 4, database: str = PROCESSED_DB) -> list[LoadOutcome]:
    """Load the eight independent entities; any failed load fails the run.

    Loads are submitted from a few threads so that small tables share the
    cluster; each remains its own set of Spark jobs.
    """
    stamp = stamp or now_utc()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(ingest_entity, spark, e.name, layout, processed_root,
                               quarantine_root, stamp, None, database) for e in ALL]
        outcomes = [f.result() for f in futures]
    return outcomes


def table_counts(spark: SparkSession, tables: list[tuple[str, str]],
                 name_col: str = "entity") -> DataFrame:
    """One row per (name, stored table folder) with its row count."""
    parts = [store.read_table(spark, path)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(name_col), "row_count")
             for name, path in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Typed readers for the raw feed.

Every reader takes a declared schema and uses Spark's permissive mode: a
mistyped value becomes NULL and the rest of the row survives. Each reader
accepts a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV = "csv"
JSON_LINES = "jsonl"
JSON_DOCUMENT = "json"
PARQUET = "parquet"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             **options: str) -> DataFrame:
    """CSV with a header row in every file; columns bind by position."""
    return (spark.read.schema(schema)
            .options(header=str(header).lower(), mode="PERMISSIVE", **options)
            .csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """One JSON object per line; fields bind by name."""
    return spark.read.schema(schema).options(mode="PERMISSIVE", **options).json(path)


def split_json_lines(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """(rows of the lines that are valid JSON, broken lines as `line`).

    A value of the wrong type becomes NULL and the rest of its row stays. A
    broken line keeps its full text and gives no row; blank lines are neither.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    valid = F.get_json_object("value", "$").isNotNull()
    rows = lines.where(valid).select(F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("row")).select("row.*")
    return rows, lines.where(~valid).select(F.col("value").alias("line"))


def _has_object_lines(spark: SparkSession, path: str) -> bool:
    """Whether each document is a line with [, one object a line, and a line with ]."""
    at = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    line = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), at.alias("at"), "value")
    listed = F.col("value").endswith("},")
    text = F.when(listed, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    whole = text.startswith("{") & text.endswith("}") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    kind = (F.when(F.col("value") == "[", "first").when(F.col("value") == "]", "end")
            .when(whole & listed, "listed").when(whole, "last").otherwise("other"))
    files = line.select("file", "at", kind.alias("kind")).groupBy("file").agg(
        F.min_by("kind", "at").alias("first"), F.max_by("kind", "at").alias("end"),
        F.max(F.when(F.col("kind") == "last", F.col("at"))).alias("last"),
        F.max(F.when(F.col("kind") == "listed", F.col("at"))).alias("listed"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("first", "end", "last", "other")])
    return files.where("""not (first = 'first' and end = 'end' and n_first = 1 and n_end = 1 and n_other = 0
                          and n_last <= 1 and (listed is null or coalesce(last > listed, false)))""").isEmpty()


def read_json_documents(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Whole-file JSON documents (an array of objects per file).

    Documents with one object on each line are read by as many tasks as their
    size asks for. One laid out in another way, or read with options, can't be
    split, so there parallelism comes from the number of files.
    """
    if not options and _has_object_lines(spark, path):
        objects = spark.read.text(path).where(F.col("value").startswith("{"))
        return objects.select(F.from_json(F.rtrim("value", F.lit(",")), schema, {"mode": "PERMISSIVE"}).alias("row")).select("row.*")
    return (spark.read.schema(schema)
            .options(mode="PERMISSIVE", multiLine="true", **options).json(path))


def read_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    return spark.read.schema(schema).options(**options).parquet(path)


READERS = {
    CSV: read_csv,
    JSON_LINES: read_json_lines,
    JSON_DOCUMENT: read_json_documents,
    PARQUET: read_parquet,
}


def read_raw(spark: SparkSession, fmt: str, path: str, schema: str, **options) -> DataFrame:
    """Read a raw table; options go to the reader (for example header=False
    for CSV files without a header row)."""
    if fmt not in READERS:
        raise ValueError(f"unknown raw format {fmt!r}")
    return READERS[fmt](spark, path, schema, **options)

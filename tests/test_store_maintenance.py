"""Versioned tables: a stopped write never shows, compaction keeps rows with
fewer files, clean-up removes only unused store versions past retention."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.operators import store


def test_stopped_write_is_invisible(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="paddock-store-"), "t")
    store.write_version(spark.range(10), table)
    broken = spark.range(0, 100, 1, 4).withColumn(
        "x", F.when(F.col("id") == 77, F.raise_error(F.lit("stop"))).otherwise(F.lit(1)))
    try:
        store.write_version(broken, table)
    except Exception:
        pass
    assert len(store.all_versions(spark, table)) == 2
    assert store.read_table(spark, table).count() == 10
    third = store.write_version(spark.range(3), table)
    assert third.endswith("v00000003")
    assert store.read_table(spark, table).count() == 3


def test_versions_by_range_keep_order_and_catalog_rows(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="paddock-part-"), "facts")
    first = spark.range(0, 90).select((F.col("id") % 3).cast("int").alias("season"),
                                      F.col("id").alias("v"))
    second = spark.range(0, 40).select((F.col("id") % 4).cast("int").alias("season"),
                                       F.col("id").alias("v"))
    store.publish(first, table, "parts", "facts", ranges=store.Ranges("season"))
    assert spark.table("parts.facts").count() == 90
    stored = store.publish(second, table, "parts", "facts", ranges=store.Ranges("season"))
    assert stored.columns == ["season", "v"]
    assert store.read_table(spark, table).columns == ["season", "v"]
    assert spark.table("parts.facts").count() == 40
    assert sorted(r.v for r in store.read_table(spark, table).collect()) == list(range(40))


def test_other_ranges_or_widely_spaced_ids(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="paddock-ranges-"), "t")
    rows = spark.range(0, 300).select((F.col("id") * 10**15).alias("id"), F.lit(None).cast("int").alias("v"))
    store.upsert_rows(rows, table, ["id"], store.Ranges("id", 10))
    assert len(store.version_folders(spark, store.current_version(spark, table))) <= store.MOST_RANGES
    store.upsert_rows(rows.limit(0), table, ["id"], store.Ranges("id", 10**15))
    assert store.read_table(spark, table).count() == 300
    store.upsert_rows(rows.limit(0), table, ["id"], store.Ranges("id", 10**15))
    assert store.read_table(spark, table).count() == 300

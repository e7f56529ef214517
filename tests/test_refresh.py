"""Changes between table versions, refresh by season and deliveries taken back."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paddock.operators import changes, store
from paddock.plans import deliveries, pipeline, refresh
from paddock.plans.entities import RESULTS
from paddock.plans.ingest import RawLayout, ingest_entity, load_entity, read_entity

NARROW = replace(RESULTS, range_width=500)


def rows(df, *drop):
    return sorted(map(repr, df.drop(*drop).collect()))


def test_changes_lead_from_the_old_rows_to_the_new(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "c", 1), (4, "d", 1)], "k int, v string, stamp int")
    new = spark.createDataFrame([(1, "a", 2), (2, "b", 2), (3, None, 2), (5, None, 2)], "k int, v string, stamp int")
    found = changes.row_changes(old, new, ["k"], ["stamp"])
    assert {r.k: (r.change, r.old and r.old.v, r.new and r.new.v) for r in found.collect()} == {
        2: ("updated", None, "b"), 3: ("updated", "c", None), 4: ("deleted", "d", None), 5: ("inserted", None, None)}
    assert rows(changes.apply_changes(old, found, ["k"]), "stamp") == rows(new, "stamp")
    assert changes.row_changes(new, new, ["k"]).count() == 0


@pytest.fixture(scope="module")
def warehouse(spark, sf0001):
    """Processed and presentation tables of the small feed."""
    root = tempfile.mkdtemp(prefix="paddock-refresh-")
    for e in pipeline.FACT_INPUTS:
        ingest_entity(spark, e.name, RawLayout(sf0001, "parquet"), f"{root}/processed")
    pipeline.build_presentation(spark, pipeline.read_processed(spark, f"{root}/processed"), f"{root}/presentation")
    return root


def corrections(spark, root):
    """Deliveries that move a result to another race, empty a season, rename a driver and a circuit's town."""
    stored = {n: store.read_table(spark, f"{root}/processed/{n}") for n in ("results", "races", "drivers", "circuits")}
    years = stored["races"].select("race_id", "race_year")
    raced = [r[0] for r in stored["results"].join(years, "race_id").select("race_year").distinct().orderBy("race_year").collect()]
    one, two, three, four, *_, last = raced

    def results_of(year):
        return stored["results"].join(years.where(F.col("race_year") == year), "race_id", "left_semi")
    target = years.where(F.col("race_year") == three).agg(F.min("race_id")).first()[0]
    yield "results", (results_of(one).withColumn("race_id", F.lit(-1).cast("long")).unionByName(
        results_of(two).orderBy("result_id").limit(3).withColumn("race_id", F.lit(target)))), {one, two, three}
    driver = results_of(last).agg(F.max("driver_id")).first()[0]
    yield "drivers", stored["drivers"].where(F.col("driver_id") == driver).withColumn("name", F.lit("New Name")), None
    circuit = stored["races"].where(F.col("race_year") == last).agg(F.min("circuit_id")).first()[0]
    yield "circuits", stored["circuits"].where(F.col("circuit_id") == circuit).withColumn("location", F.lit("New Town")), None
    yield "races", (stored["races"].where(F.col("race_year") == four).orderBy("race_id").limit(1)
                    .withColumn("race_year", F.lit(1900))), {four, 1900}


def test_a_delivery_taken_back_leaves_the_others(spark, sf0001):
    layout = RawLayout(sf0001, "parquet")
    first, late = read_entity(spark, RESULTS, layout), read_entity(spark, RESULTS, layout, "results_late")
    third = late.where("resultId % 2 = 0").withColumn("points", F.lit(0).cast("float"))
    roots = [tempfile.mkdtemp(prefix="paddock-undo-") for _ in range(2)]
    for root, loaded in zip(roots, (("a", "b", "c"), ("a", "c"))):
        for name in loaded:
            deliveries.load_delivery(spark, NARROW, {"a": first, "b": late, "c": third}[name], name, f"{root}/p", f"{root}/d")
    args = (f"{roots[0]}/p", f"{roots[0]}/d")
    assert deliveries.take_back(spark, NARROW, "b", *args)
    results = [store.read_table(spark, f"{root}/p/results") for root in roots]
    assert rows(results[0], "ingestion_date") == rows(results[1], "ingestion_date")
    version = store.current_version(spark, f"{args[0]}/results")
    assert not deliveries.take_back(spark, NARROW, "b", *args)
    assert store.current_version(spark, f"{args[0]}/results") == version
    assert deliveries.take_back(spark, NARROW, "c", *args)
    assert store.read_table(spark, f"{args[0]}/results").count() == first.where("resultId is not null").distinct().count()
    load_entity(spark, NARROW, late, args[0])
    with pytest.raises(ValueError, match="without a name"):
        deliveries.take_back(spark, NARROW, "a", *args)


def test_rejects_of_a_repeated_load_count_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="paddock-rejects-")
    for _ in range(2):
        out = ingest_entity(spark, "results", RawLayout(sf0001, "parquet"), f"{root}/p", f"{root}/q")
    rejected = store.read_table(spark, os.path.join(root, "q", "results")).count()
    assert out.quarantine_path and rejected == read_entity(spark, RESULTS, RawLayout(sf0001, "parquet")).where(
        "resultId is null").count()

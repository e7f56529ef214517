"""Published races hold every row of their race; publishing again replaces them."""

import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from paddock.plans import documents, jobs

TABLES = ("races", "circuits", "drivers", "constructors", "results", "qualifying", "pit_stops", "lap_times")


def test_documents_hold_every_row(spark, sf0001):
    raw = jobs.raw_tables(spark, sf0001, TABLES)
    path = tempfile.mkdtemp(prefix="paddock-races-") + "/races"
    documents.publish_races(documents.race_documents(raw), path)
    published = documents.read_races(spark, path).collect()
    assert len(published) == raw["races"].distinct().count()
    races = {r.race_id for r in published}
    for table, name, columns in (("lap_times", "laps", ("lap", "position", "driver_id", "time", "milliseconds")),
                                 ("pit_stops", "pit_stops", ("lap", "driver_id", "stop", "time", "duration", "milliseconds")),
                                 ("qualifying", "qualifying", ("position", "qualify_id", "driver_id", "q1", "q2", "q3")),
                                 ("results", "results", ("position_order", "result_id", "driver_id", "grid", "points", "time"))):
        stored = Counter()
        for r in raw[table].distinct().collect():
            values = {documents._snake(k): v for k, v in r.asDict().items()}
            if values["race_id"] in races:
                stored[(values["race_id"], *[values[c] for c in columns])] += 1
        assert Counter((d.race_id, *[row[c] for c in columns]) for d in published for row in d[name]) == stored
        for d in published:
            order = [tuple((v is not None, v if v is not None else 0) for v in row) for row in d[name]]
            assert order == sorted(order)

    changed = documents.race_documents({**raw, "races": raw["races"].where("raceId < 5").withColumn("name", F.lit("New"))})
    documents.publish_races(changed, path)
    again = {r.race_id: r.race_name for r in documents.read_races(spark, path).collect()}
    assert again == {r.race_id: "New" if r.race_id < 5 else r.race_name for r in published}


def test_laps_are_shuffled_by_race_only(spark, sf0001):
    made = documents.race_documents(jobs.raw_tables(spark, sf0001, TABLES))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", made._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not [s for s in shuffles if "lap#" in s]

"""JSON documents read by several tasks have the rows of documents read whole."""

import json

import pytest

from paddock.sources import raw

SCHEMA = "id BIGINT, name STRING"
ROWS = [{"id": i, "name": f"a}},{{ [{i}]"} for i in range(2000)]


def document(folder, text):
    folder.mkdir()
    (folder / "a.json").write_text(text)
    return str(folder)


def test_large_document_is_split(spark, tmp_path):
    path = document(tmp_path / "split", "[\n" + ",\n".join(map(json.dumps, ROWS)) + "\n]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = raw.read_json_documents(spark, path, SCHEMA)
        assert df.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, df.collect())) == [(r["id"], r["name"]) for r in ROWS]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", [
    json.dumps(ROWS[:5], indent=2),
    "[\n" + json.dumps(ROWS[0]) + "," + json.dumps(ROWS[1]) + ",\n" + json.dumps(ROWS[2]) + "\n]",
    json.dumps(ROWS[0]),
    "[\n" + json.dumps(ROWS[0]) + "\n" + json.dumps(ROWS[1]) + "\n]",
    "[\n" + json.dumps(ROWS[0]) + ",\n" + json.dumps(ROWS[1])[:-4] + "\n]",
    '[\n{"id": "x", "name": "mistyped"},\n{"id": 2}\n]',
    "[\n]"], ids=["indented", "two a line", "no array", "no comma", "broken", "mistyped", "empty"])
def test_rows_are_those_of_the_whole_document(spark, tmp_path, text):
    path = document(tmp_path / "other", text)
    whole = spark.read.schema(SCHEMA).options(mode="PERMISSIVE", multiLine="true").json(path)
    assert sorted(map(str, raw.read_json_documents(spark, path, SCHEMA).collect())) == sorted(map(str, whole.collect()))

"""Column expressions on hand-picked values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import calculated_points, full_name, race_start_timestamp, timing_text_ms


def test_timing_text(spark):
    values = ["22.590", "1:31.994", "37:29.184", "1:43:35.013", "\\N", "", None, "+5.123",
              "1:2:3:4.5", "90", "0.0005"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(timing_text_ms("t")).collect()]
    assert got == [22590, 91994, 2249184, 6215013, None, None, None, None, None, 90000, 1]


def test_names_points_and_start(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee ", 1, dt.date(2010, 1, 2), "09:08:07"),
         (None, "Moe", 10, dt.date(2010, 1, 2), "9:08:07"),
         ("Al", "Bo", 0, None, "10:00:00")],
        "f string, s string, p int, d date, t string")
    rows = df.select(full_name("f", "s").alias("n"), calculated_points("p").alias("c"),
                     race_start_timestamp("d", "t").alias("ts")).collect()
    assert [r.n for r in rows] == ["Ann Lee ", None, "Al Bo"]
    assert [r.c for r in rows] == [10, 1, 11]
    assert rows[0].ts == dt.datetime(2010, 1, 2, 9, 8, 7)
    assert rows[1].ts is None and rows[2].ts is None
    assert df.select(F.lit(1)).count() == 3


def test_timing_text_round_trip(spark):
    """Random durations written in the feed's three forms parse back exactly."""
    import random
    rnd = random.Random(5)
    values, expected = [], []
    for _ in range(400):
        h, m, s, ms = rnd.randint(0, 3), rnd.randint(0, 59), rnd.randint(0, 59), rnd.randint(0, 999)
        total = ((h * 60 + m) * 60 + s) * 1000 + ms
        if h:
            text = f"{h}:{m:02d}:{s:02d}.{ms:03d}"
        elif m:
            text = f"{m}:{s:02d}.{ms:03d}"
        else:
            text = f"{s}.{ms:03d}"
        values.append((text,))
        expected.append(total)
    df = spark.createDataFrame(values, "t string")
    assert [r[0] for r in df.select(timing_text_ms("t")).collect()] == expected

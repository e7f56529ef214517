"""The distributed rank equals Spark's rank() window on random rows with
many ties and NULLs, with and without a partition key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import ASC, DESC, rank_by


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("partitioned", [True, False])
def test_rank_matches_window(spark, seed, partitioned):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        season = rnd.choice([2000, 2001, None]) if rnd.random() < 0.9 else 1999
        points = rnd.choice([None, 0.0, 0.0, 0.0, 1.5, 2.0, float(rnd.randint(0, 40))])
        wins = rnd.choice([0, 0, 1, 2, None])
        rows.append((i, season, points, wins))
    df = spark.createDataFrame(rows, "id int, season int, points double, wins int")
    order = [("points", DESC), ("wins", DESC)]
    part = ["season"] if partitioned else []
    got = rank_by(df, order, part, slices=5)
    w = Window.partitionBy(*part) if part else Window.partitionBy()
    w = w.orderBy(F.col("points").desc_nulls_last(), F.col("wins").desc_nulls_last())
    want = df.withColumn("rank", F.rank().over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_ascending_nulls_first(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, 1)], "id int, v int")
    got = {r.id: r["rank"] for r in rank_by(df, [("v", ASC)]).collect()}
    assert got == {1: 1, 4: 2, 2: 3, 3: 3}

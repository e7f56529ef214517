"""Broadcast behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark df for broadcast only if it has at most max_rows rows.

    The check reads at most max_rows + 1 rows; past the bound the plan is
    left to Spark, which sort-merges or broadcasts on its own statistics.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

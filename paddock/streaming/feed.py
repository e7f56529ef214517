"""Valid laps from live timing messages.

A message reports, corrects, withdraws or reinstates a lap, and the one with
the greatest sequence number decides. Messages arrive late, out of order and
twice, so each micro-batch only adds its messages to a log, and reading the
log picks the deciding one of each lap. A micro-batch writes no more than it
received, and one that is repeated after a stop adds copies that change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LAP = ("raceId", "driverId", "lap")


def timing_feed_stream(stream: DataFrame, log_path: str, rejects_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start a query that adds messages to the log, and those without a driver
    to the rejects, which stay readable for all micro-batches."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        named = F.col("driverId").isNotNull()
        batch.where(named).write.mode("append").parquet(log_path)
        batch.where(~named).write.mode("append").parquet(rejects_path)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rejected_messages(rejects: DataFrame) -> DataFrame:
    """Every rejected message once."""
    return rejects.dropDuplicates(["sequence"])


def valid_laps(log: DataFrame) -> DataFrame:
    """The laps that stand after all messages so far, each as its last message
    has it; a lap whose last message withdraws it is left out."""
    last = log.groupBy(*LAP).agg(F.max(F.struct(
        "sequence", "withdrawn", "position", "time", "milliseconds")).alias("m"))
    return last.where(~F.col("m.withdrawn")).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "m.position", "m.time", "m.milliseconds", "m.sequence")

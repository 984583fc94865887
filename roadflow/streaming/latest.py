"""Latest known position of every vehicle, maintained from the position stream.

The state per vehicle is the largest ``(time, partition, offset, ...)`` struct
seen so far, an update-mode aggregation. Each micro-batch's changed maxima go
to ``<store>/log/batch_id=<n>`` (overwritten on retry); since each version is
a running maximum, the table is the maximum over all versions per vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATEST_FIELDS = ("time", "partition", "offset", "link", "position", "speed")


def latest_per_vehicle(records: DataFrame) -> DataFrame:
    """Per name: the struct of the message with the largest (time, partition, offset)."""
    kept = records.where(F.col("name").isNotNull() & F.col("time").isNotNull())
    return kept.groupBy("name").agg(F.max(F.struct(*LATEST_FIELDS)).alias("latest"))


def start_latest_positions(records: DataFrame, store: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/log/batch_id={batch_id}")

    writer = latest_per_vehicle(records).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_latest_positions(spark: SparkSession, store: str) -> DataFrame:
    versions = spark.read.parquet(f"{store}/log")
    return versions.groupBy("name").agg(F.max("latest").alias("l")).select(
        "name", "l.time", "l.link", "l.position", "l.speed", "l.partition", "l.offset"
    )

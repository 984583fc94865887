"""Replay a stored trajectory as a paced stream of position messages, one tick per trigger.

The rows the producer publishes (``sample_ticks``, waiting rows dropped, time
stamped) are staged once as a table partitioned by tick index. A
``rate-micro-batch`` source yields exactly one row per trigger; micro-batch
``k`` emits tick ``k``, ticks in increasing order: its partition is read by
partition pruning, encoded, and written to ``<topic>/tick=<k>`` (overwritten if
the batch is retried). The trigger interval sets the pace, as the producer's
sleep between ticks did.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_frame
from roadflow.functions.timetext import stamp
from roadflow.operators.events import as_topic_records, drop_waiting, encode_events, sample_ticks
from roadflow.schemas import POSITION_FIELDS, TICK_SECONDS


def published_with_tick(trajectory: DataFrame, start: str, step: int = TICK_SECONDS) -> DataFrame:
    """The producer's position events with their tick index ``t / step``."""
    kept = drop_waiting(sample_ticks(trajectory, step))
    return kept.select(
        (F.col("t") / F.lit(step)).cast("long").alias("tick"),
        F.col("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        stamp(start, "t").alias("time"),
        F.col("link"),
        F.col("x").alias("position"),
        F.col("s").alias("spacing"),
        F.col("v").alias("speed"),
    )


def stage_ticks(trajectory: DataFrame, start: str, staging: str, step: int = TICK_SECONDS) -> int:
    """Stage the published positions partitioned by tick; returns the number of ticks to replay."""
    staged = published_with_tick(trajectory, start, step)
    staged.repartition("tick").write.mode("overwrite").partitionBy("tick").parquet(staging)
    horizon = trajectory.agg(F.max("t")).first()[0]
    return 0 if horizon is None or horizon <= 0 else int((horizon + step - 1) // step)


def replay(
    spark: SparkSession,
    staging: str,
    ticks: int,
    topic_folder: str,
    checkpoint: str,
    pace: str = "5 seconds",
    topic: str = "vehicle_positions",
) -> None:
    """Emit staged ticks ``0 .. ticks-1``, one per trigger, as keyless topic records in a folder.

    Returns once every tick has been emitted. A restart on the same checkpoint
    continues with the next tick.
    """
    if ticks <= 0:
        return
    staged = spark.read.parquet(staging)
    done = {"last": -1}

    def emit(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= ticks:
            done["last"] = max(done["last"], batch_id)
            return
        tick_rows = staged.where(F.col("tick") == F.lit(batch_id)).select(*POSITION_FIELDS)
        records = as_topic_records(encode_events(tick_rows), topic)
        records.write.mode("overwrite").parquet(f"{topic_folder}/tick={batch_id}")
        done["last"] = max(done["last"], batch_id)

    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    query = (
        clock.writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=pace)
        .start()
    )
    try:
        while query.isActive and done["last"] < ticks - 1:
            time.sleep(0.05)
        if query.exception() is not None:
            raise RuntimeError(f"replay failed: {query.exception()}")
    finally:
        query.stop()


def read_replayed(spark: SparkSession, topic_folder: str) -> DataFrame:
    """The replayed messages decoded to the eight position fields."""
    landed = spark.read.parquet(topic_folder).select(F.col("value").cast("string").alias("value"))
    return decode_frame(landed, "value", keep=(), is_text=True)

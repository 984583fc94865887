"""A raw history from which vehicles can be erased.

The history is a folder of Parquet files and a list of those in use. Erasing finds
the files that hold messages of the chosen vehicles, writes only these anew without
them, and then puts a new list in force. Readers see the history before or after it,
never in between, and an interrupted erasure can simply be run again.

Files that are no longer in use stay where they are until the folder's owner
removes them; ``files_out_of_use`` names them.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.exact import mean_from_parts
from roadflow.operators.events import on_road
from roadflow.operators.links import link_stats_parts
from roadflow.schemas import POSITION_FIELDS, POSITION_SCHEMA
from roadflow.streaming import store as stats_store
from roadflow.streaming.dated import event_date

CHANGES = "time string, link string, removed long, num_vehicles long, avg_speed double"


def files_in_use(spark: SparkSession, history: str) -> list[str]:
    """Data files of the history, as its newest complete list names them; as many as a scan of it lists anyway."""
    versions = stats_store.numbered_folders(spark, f"{history}/in_use", "version=", complete_only=True)
    return [r["value"] for r in spark.read.text(f"{history}/in_use/version={versions[-1]}").collect()] if versions else []


def files_out_of_use(spark: SparkSession, history: str) -> list[str]:
    """Data files that an erasure has replaced, or that an interrupted run left behind."""
    fs, folder = stats_store.file_system(spark, f"{history}/data")
    if not fs.exists(folder):
        return []
    stored, using = spark.read.parquet(f"{history}/data").inputFiles(), set(files_in_use(spark, history))
    return [f for f in map(unquote, stored) if f not in using]


def _write(rows: DataFrame, history: str) -> list[str]:
    """Write rows as new data files, by event date, and return the files."""
    folder = f"{history}/data/part={uuid.uuid4().hex}"
    rows.select(*POSITION_FIELDS, event_date("time").alias("event_date")).write.partitionBy("event_date").parquet(folder)
    return [unquote(f) for f in rows.sparkSession.read.schema(POSITION_SCHEMA).parquet(folder).inputFiles()]


def _put_in_force(spark: SparkSession, history: str, files: list[str]) -> None:
    versions = stats_store.numbered_folders(spark, f"{history}/in_use", "version=")
    number = versions[-1] + 1 if versions else 0
    spark.createDataFrame([(f,) for f in files], "value string").coalesce(1).write.text(f"{history}/in_use/version={number}")


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], POSITION_SCHEMA).withColumn("file", F.lit(""))
    return spark.read.schema(POSITION_SCHEMA).parquet(*files).select(*POSITION_FIELDS, F.input_file_name().alias("file"))


def append_positions(spark: SparkSession, positions: DataFrame, history: str) -> None:
    """Add decoded messages to the history."""
    _put_in_force(spark, history, files_in_use(spark, history) + _write(positions, history))


def read_positions(spark: SparkSession, history: str) -> DataFrame:
    """All messages of the history."""
    return _read(spark, files_in_use(spark, history)).drop("file")


def erase_vehicles(spark: SparkSession, history: str, statistics: str, names: DataFrame, batch_id: int) -> DataFrame:
    """Erase all messages of the vehicles in ``names`` (column ``name``) from the history and from link statistics.

    ``statistics`` is a keyed store of which ``batch_id`` is the next batch. It gets a new version of every
    (time, link) that lost on-road messages, counted anew from the messages left. These keys are returned with
    the messages lost and the statistics now in force. Messages without a name stay. If no message is left to
    erase, nothing is written and the result is empty.

    The history's new list comes into force last. A run that fails before that has erased nothing and does
    the same work again when it is repeated.
    """
    names = names.select("name").distinct()
    before = files_in_use(spark, history)
    doomed = _read(spark, before).join(names, "name", "left_semi")
    holders = {unquote(r["file"]) for r in doomed.select("file").distinct().collect()}
    if not holders:
        return spark.createDataFrame([], CHANGES)
    touched = _read(spark, sorted(holders))
    after = [f for f in before if f not in holders] + _write(touched.join(names, "name", "left_anti"), history)
    dates = {_date_folder(f) for f in holders}
    same_dates = _read(spark, [f for f in after if _date_folder(f) in dates])

    lost = on_road(touched.join(names, "name", "left_semi")).groupBy("time", "link").agg(F.count("*").alias("removed"))
    left = link_stats_parts(stats_store.same_keys(on_road(same_dates), lost)).withColumnsRenamed({"time": "left_time", "link": "left_link"})
    changed = lost.join(left, F.col("time").eqNullSafe(F.col("left_time")) & (F.col("link") == F.col("left_link")), "left").select(
        "time", "link", "removed", "speed_sum", "speed_rest",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("speed_count", "num_vehicles")])
    changes = f"{history}/erasures/{uuid.uuid4().hex}"
    changed.write.parquet(changes)
    changed = spark.read.schema(changed.schema).parquet(changes)
    stats_store.write_batch(changed, statistics, batch_id)
    _put_in_force(spark, history, after)
    mean = mean_from_parts(F.col("speed_sum"), F.col("speed_rest"), F.col("speed_count"))
    return changed.select("time", "link", "removed", "num_vehicles", mean.alias("avg_speed"))


def _date_folder(file: str) -> str:
    return re.search("/event_date=([^/]*)/", file)[1]

"""Tables partitioned by the date in their time text, so that a range question reads only its dates.

``event_date`` is null where a time doesn't begin with a real calendar date. Text
order can still put such a time inside a range (``2026-02-29`` lies between 28
February and 1 March), so that partition is read for every question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.events import decode_events, in_time_range, on_road
from roadflow.operators.links import link_stats
from roadflow.schemas import POSITION_FIELDS
from roadflow.streaming.store import file_system

MESSAGE_KEY = ["partition", "offset"]


def event_date(time: Column | str) -> Column:
    """The real date that a time text begins with, written ``yyyy-MM-dd``; else null."""
    first = F.substring(time, 1, 10)
    return F.when(first.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), first.try_cast("date"))


def append_history(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Add topic records, decoded, to the raw history at ``path``.

    Messages already stored, by topic partition and offset, are left out, so a run
    repeated after a failure adds only what is missing. Topics arrive roughly in
    event order, so each task writes few dates and nothing is shuffled for them.
    """
    decoded = decode_events(messages, keep=tuple(MESSAGE_KEY)).withColumn("event_date", event_date("time"))
    fs, folder = file_system(spark, path)
    if fs.exists(folder):
        stored = spark.read.schema("partition int, offset long").parquet(path).select(*MESSAGE_KEY)
        decoded = decoded.join(stored, MESSAGE_KEY, "left_anti")
    decoded.write.mode("append").partitionBy("event_date").parquet(path)


def write_link_stats(positions: DataFrame, path: str) -> None:
    """Store current link statistics, one row for each time and link, at the new folder ``path``.

    Rows are dealt out by ranges of date and time: a busy date is written by several
    tasks, and each file covers a short time.
    """
    dated = link_stats(on_road(positions)).withColumn("event_date", event_date("time"))
    dated.repartitionByRange("event_date", "time").write.partitionBy("event_date").parquet(path)


def read_range(spark: SparkSession, path: str, columns: str, start_time: str, end_time: str) -> DataFrame:
    """Rows of a dated table whose time lies between the bounds, both inclusive, compared as text.

    ``columns`` is the table's schema as text, without ``event_date``.
    """
    table = spark.read.schema(columns + ", event_date date").parquet(path)
    date = F.col("event_date")
    touched = date.isNull() | date.cast("string").between(start_time[:10], end_time[:10])
    return in_time_range(table.where(touched), start_time, end_time)


def history_in_range(spark: SparkSession, path: str, start_time: str, end_time: str) -> DataFrame:
    """Stored messages of a time range, with their date and place in the topic."""
    columns = ("partition int, offset long, name string, origin string, destination string, time string, "
               "link string, position double, spacing double, speed double")
    return read_range(spark, path, columns, start_time, end_time).select("event_date", *MESSAGE_KEY, *POSITION_FIELDS)


def link_stats_in_range(spark: SparkSession, path: str, start_time: str, end_time: str) -> DataFrame:
    """Stored link statistics of a time range."""
    columns = "time string, link string, avg_speed double, num_vehicles long"
    return read_range(spark, path, columns, start_time, end_time).drop("event_date")

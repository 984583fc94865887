"""Stays of vehicles on links, kept up to date from the position stream.

Each micro-batch stores its sightings (vehicle, time, link) by date, and then replaces
the stays of every vehicle and day that it touches. A late message therefore revises
one day of one vehicle, however late it is, and a batch that is run again replaces
what it wrote before. Stays that go on across midnight are joined when the table is
read, from one row for each stay and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.timetext import is_exact_time, wall_clock_seconds
from roadflow.schemas import TRIP_END
from roadflow.streaming import dated
from roadflow.streaming.store import numbered_folders

SIGHTINGS = "name string, time string, link string, batch_id int, event_date date"
STAYS = "name string, link string, enter_time string, ticks long, event_date date, batch_id int"


def sightings(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Distinct (name, time, link) of named vehicles at a real time, on a link of the network or at the trip's end."""
    places = road_links.select("link").unionAll(road_links.sparkSession.range(1).select(F.lit(TRIP_END)))
    usable = positions.where(F.col("name").isNotNull() & is_exact_time("time"))
    return usable.join(places, "link", "left_semi").select("name", "time", "link").distinct()


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows that follow each other on one link: when the run began, and its ticks.

    The first row of each run stays. Its ticks are those counted up to the next run, less those before it.
    Every step reads the rows in one order, so they are sorted once.
    """
    order = Window.partitionBy(*keys).orderBy("enter_time", "link")
    upto = F.sum("ticks").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    every = F.sum("ticks").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    begins = ~F.col("link").eqNullSafe(F.lag("link").over(order))
    first = rows.withColumns({"begins": begins, "before": upto - F.col("ticks"), "every": every}).where("begins")
    ticks = F.coalesce(F.lead("before").over(order), F.col("every")) - F.col("before")
    return first.select(*keys, "link", "enter_time", ticks.alias("ticks"))


def _stays(seen: DataFrame) -> DataFrame:
    """Stays of each vehicle and day from its sightings, of which copies count once."""
    order = Window.partitionBy("name", "event_date").orderBy("enter_time", "link")
    sighting = F.struct("enter_time", "link")
    rows = seen.select("name", "event_date", F.col("time").alias("enter_time"), "link", F.lit(1).cast("long").alias("ticks"))
    distinct = rows.withColumn("again", sighting.eqNullSafe(F.lag(sighting).over(order))).where("not again").drop("again")
    return _runs(distinct, ["name", "event_date"])


def update_visits(batch: DataFrame, road_links: DataFrame, root: str, batch_id: int) -> None:
    """Add the decoded messages of one batch to the tables under ``root``.

    Batches come one after another. Running one again changes nothing.
    """
    spark = batch.sparkSession
    target = f"{root}/sightings/batch_id={batch_id}"
    sightings(batch, road_links).withColumn("event_date", dated.event_date("time")).write.mode("overwrite").partitionBy("event_date").parquet(target)
    stored = spark.read.schema(SIGHTINGS).parquet(f"{root}/sightings")
    touched = stored.where(F.col("batch_id") == batch_id).select("name", "event_date").distinct()
    # The join on the partition column lets Spark skip the files of all other dates.
    days = stored.where(F.col("batch_id") <= batch_id).join(touched, ["name", "event_date"], "left_semi")
    _stays(days).write.mode("overwrite").parquet(f"{root}/stays/batch_id={batch_id}")


def start_visits(positions: DataFrame, road_links: DataFrame, root: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep the visits under ``root`` up to date from a stream of decoded messages."""
    writer = positions.writeStream.foreachBatch(lambda batch, batch_id: update_visits(batch, road_links, root, batch_id)).option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)).start()


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """Current visits: vehicle, link, when it entered and left, seconds between, and the instants it was seen there.

    A visit that nothing follows yet has no exit time.
    """
    batches = numbered_folders(spark, f"{root}/stays", "batch_id=", complete_only=True)
    versions = spark.read.schema(STAYS).parquet(f"{root}/stays").where(F.col("batch_id").isin(batches)) if batches else spark.createDataFrame([], STAYS)
    newest = versions.groupBy("name", "event_date").agg(F.max("batch_id").alias("batch_id"))
    stays = versions.join(newest, ["name", "event_date", "batch_id"], "left_semi")
    visits = _runs(stays, ["name"])
    exit_time = F.lead("enter_time").over(Window.partitionBy("name").orderBy("enter_time", "link"))
    return visits.withColumn("exit_time", exit_time).where(F.col("link") != TRIP_END).select(
        "name", "link", "enter_time", "exit_time", (wall_clock_seconds("exit_time") - wall_clock_seconds("enter_time")).alias("seconds"), "ticks")

"""Totals by minute, hour and day, kept up to date from the position stream.

Range questions read these totals instead of every message. Each micro-batch adds its
messages to a history by date, revises the statistics of the instants that it touches,
and then replaces the totals of its days as a whole. A late message therefore revises
its old day, and a batch that is run again replaces what it wrote before.

A range consists of the days strictly between those of its bounds, the hours and
minutes strictly between within these two days, and single rows of the two minutes
that hold the bounds. Periods are the first characters of the time text, so text order
decides, as everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.exact import exact_sum, joined_sum, speed_parts
from roadflow.operators.events import in_time_range, on_road
from roadflow.operators.extremes import rows_at_extreme, tied_keys
from roadflow.operators.links import link_stats_parts
from roadflow.operators.routes import vehicle_routes
from roadflow.schemas import POSITION_FIELDS
from roadflow.streaming import dated
from roadflow.streaming import store as stats_store

# Characters of a time text that name its day, hour and minute.
LEVELS = {"day": 10, "hour": 13, "minute": 16}
MESSAGES = "name string, origin string, destination string, time string, link string, position double, spacing double, speed double"
TOTALS = "level string, period string, kind string, subject string, observations long, value double, day string"


def _by_level(rows: DataFrame, kind: str, subject: str, observations: Column, value: Column) -> DataFrame:
    """Totals of rows with a ``time`` for each level, period and subject."""
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.substring("time", 1, size).alias("period")) for level, size in LEVELS.items()])
    return rows.select("*", F.inline(levels)).groupBy("level", "period", F.lit(kind).alias("kind"), F.col(subject).alias("subject")).agg(
        observations.cast("long").alias("observations"), value.alias("value"))


def update_totals(batch: DataFrame, root: str, batch_id: int) -> None:
    """Add the decoded messages of one batch to the tables under ``root``.

    Batches come one after another. Running one again changes nothing.
    """
    spark = batch.sparkSession
    messages = f"{root}/messages/batch_id={batch_id}"
    batch.where(F.col("time").isNotNull()).select(*POSITION_FIELDS, dated.event_date("time").alias("event_date")).write.mode(
        "overwrite").partitionBy("event_date").parquet(messages)
    new = spark.read.schema(MESSAGES).parquet(messages)
    stats_store.upsert(spark, f"{root}/instants", link_stats_parts(on_road(new)), batch_id)
    # The keyed store calls its keys time and link; here these are a minute and a vehicle.
    minutes = new.groupBy(F.substring("time", 1, LEVELS["minute"]).alias("time"), F.col("name").alias("link")).agg(
        *speed_parts(), F.count("*").alias("num_vehicles"))
    stats_store.upsert(spark, f"{root}/vehicles", minutes, batch_id)

    day = F.substring("time", 1, LEVELS["day"])
    days = new.select(day.alias("day")).distinct()
    touched = lambda table: stats_store.read_store(spark, f"{root}/{table}", with_parts=True).withColumn("day", day).join(days, "day", "left_semi")
    links = _by_level(touched("instants"), "link", "link", F.sum("num_vehicles"), F.max("avg_speed"))
    vehicles = _by_level(touched("vehicles"), "vehicle", "link", F.sum("num_vehicles"),
                         F.coalesce(joined_sum(F.sum("speed_sum"), F.sum("speed_rest")), F.lit(0.0)))
    links.unionByName(vehicles).withColumn("day", F.substring("period", 1, LEVELS["day"])).write.mode("overwrite").parquet(
        f"{root}/totals/batch_id={batch_id}")


def start_totals(positions: DataFrame, root: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep the totals under ``root`` up to date from a stream of decoded messages."""
    writer = positions.writeStream.foreachBatch(lambda batch, batch_id: update_totals(batch, root, batch_id)).option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)).start()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: level, period, kind (link or vehicle), subject, observations and value.

    The value of a link is its highest mean speed of an instant, that of a vehicle the sum of its speeds.
    """
    batches = stats_store.numbered_folders(spark, f"{root}/totals", "batch_id=", complete_only=True)
    if not batches:
        return spark.createDataFrame([], TOTALS).drop("day")
    versions = spark.read.schema(TOTALS + ", batch_id int").parquet(f"{root}/totals").where(F.col("batch_id").isin(batches))
    newest = versions.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, ["day", "batch_id"], "left_semi").drop("day", "batch_id")


def _whole_periods(totals: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """The totals that a range consists of, without the two minutes that hold its bounds."""
    inside, outer = F.lit(False), None
    for level, size in LEVELS.items():
        between = (F.col("level") == level) & (F.col("period") > start_time[:size]) & (F.col("period") < end_time[:size])
        if outer:
            between &= F.substring("period", 1, outer).isin(start_time[:outer], end_time[:outer])
        inside, outer = inside | between, size
    return totals.where(inside)


def _edges(rows: DataFrame, start_time: str, end_time: str) -> DataFrame:
    minute = LEVELS["minute"]
    return in_time_range(rows, start_time, end_time).where(F.substring("time", 1, minute).isin(start_time[:minute], end_time[:minute]))


def links_in_range(spark: SparkSession, root: str, start_time: str, end_time: str) -> DataFrame:
    """Per link: observations in the range and the highest mean speed of an instant."""
    stored = _whole_periods(read_totals(spark, root).where("kind = 'link'"), start_time, end_time)
    edges = _edges(stats_store.read_store(spark, f"{root}/instants"), start_time, end_time)
    return stored.select("subject", "observations", "value").unionAll(edges.select("link", "num_vehicles", "avg_speed")).groupBy(
        F.col("subject").alias("link")).agg(F.sum("observations").alias("total_vehicles"), F.max("value").alias("max_avg_speed"))


def least_used_links(spark: SparkSession, root: str, start_time: str, end_time: str) -> DataFrame:
    """The fewest observations that any link had in the range, and every link tied at it."""
    return tied_keys(links_in_range(spark, root, start_time, end_time), "total_vehicles", "link", lowest=True)


def fastest_links(spark: SparkSession, root: str, start_time: str, end_time: str) -> DataFrame:
    """The highest mean speed of an instant in the range, and every link that reached it."""
    return tied_keys(links_in_range(spark, root, start_time, end_time), "max_avg_speed", "link", lowest=False)


def longest_routes(spark: SparkSession, root: str, start_time: str, end_time: str) -> DataFrame:
    """Vehicles with the largest summed speed in the range, and their routes, for which only their messages are read."""
    messages = dated.read_range(spark, f"{root}/messages", MESSAGES, start_time, end_time)
    stored = _whole_periods(read_totals(spark, root).where("kind = 'vehicle'"), start_time, end_time)
    distances = stored.select("subject", "value").unionAll(_edges(messages, start_time, end_time).select("name", "speed")).groupBy(
        F.col("subject").alias("name")).agg(F.coalesce(exact_sum("value"), F.lit(0.0)).alias("distance"))
    winners = rows_at_extreme(distances, "distance", lowest=False)
    wanted = winners.select(F.col("name").alias("winner"))
    routes = vehicle_routes(messages.join(wanted, F.col("name").eqNullSafe(F.col("winner")), "left_semi")).withColumnRenamed("name", "driver")
    return winners.join(routes, F.col("name").eqNullSafe(F.col("driver"))).select("distance", "name", "route")

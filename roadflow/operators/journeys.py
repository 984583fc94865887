"""Whole journeys of vehicles, from their first link to the end of the trip.

A journey is one (name, origin, destination). Copies and the order of messages don't
matter: only earliest times are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.timetext import is_exact_time, wall_clock_seconds
from roadflow.schemas import TRIP_END

JOURNEY = ("name", "origin", "destination")


def completed_journeys(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per journey with a departure and an arrival: both times as text, and the seconds between them.

    It departs at its earliest time on a road link and arrives at its earliest end of a trip that isn't before
    that. Only the distinct end times of one journey are gathered, which are one or a few.
    """
    known = F.col("name").isNotNull() & F.col("origin").isNotNull() & F.col("destination").isNotNull()
    links = road_links.select(F.col("link").alias("road_link"))
    rows = positions.where(known & is_exact_time("time")).join(links, F.col("link") == F.col("road_link"), "left")
    times = rows.groupBy(*JOURNEY).agg(
        F.min(F.when(F.col("road_link").isNotNull(), F.col("time"))).alias("departure"),
        F.collect_set(F.when(F.col("link") == TRIP_END, F.col("time"))).alias("ends"),
    )
    arrival = F.array_min(F.filter("ends", lambda end: end >= F.col("departure")))
    return times.select(*JOURNEY, "departure", arrival.alias("arrival")).where(F.col("arrival").isNotNull()).withColumn(
        "seconds", (wall_clock_seconds("arrival") - wall_clock_seconds("departure")).cast("long"))


def travel_time_reliability(journeys: DataFrame, free_flow: DataFrame, percent: int = 95) -> DataFrame:
    """Per origin and destination: mean and high travel time, and how much time to allow for them.

    The percentile is exact. Journeys are counted for each travel time first, and ranks are sums of these
    counts, so a busy pair is never sorted as a whole. ``free_flow`` has origin, destination and seconds.
    """
    pair = Window.partitionBy("origin", "destination")
    counted = journeys.groupBy("origin", "destination", "seconds").agg(F.count("*").alias("count"))
    ranked = counted.withColumns({"upto": F.sum("count").over(pair.orderBy("seconds")), "trips": F.sum("count").over(pair)})
    summary = ranked.groupBy("origin", "destination").agg(
        F.max("trips").alias("trips"),
        (F.sum(F.col("seconds") * F.col("count")) / F.max("trips")).alias("mean_seconds"),
        F.min(F.when(100 * F.col("upto") >= percent * F.col("trips"), F.col("seconds"))).alias("p95_seconds"),
    )
    free = free_flow.select("origin", "destination", F.col("seconds").alias("free_flow_seconds"))
    return summary.join(free, ["origin", "destination"], "left").select(
        "origin", "destination", "trips", "mean_seconds", "p95_seconds",
        F.try_divide(F.col("p95_seconds") - F.col("mean_seconds"), F.col("mean_seconds")).alias("buffer_index"),
        "free_flow_seconds", F.try_divide(F.col("p95_seconds"), F.col("free_flow_seconds")).alias("planning_time_index"),
    )


def demand_entries(positions: DataFrame, road_links: DataFrame, start: str, slot_seconds: int = 30, platoon: int = 5) -> DataFrame:
    """Demand as the simulator takes it, from the journeys that vehicles really began: start, dest, times, demand.

    A journey begins at its earliest real time on a link that leaves its origin; whether it ends doesn't matter.
    Each stands for ``platoon`` vehicles, and demand is vehicles a second within a slot. Journeys that began
    before ``start`` are left out.
    """
    leaving = road_links.select("link", F.col("start_node").alias("origin"))
    rows = positions.where(F.col("name").isNotNull() & F.col("destination").isNotNull() & is_exact_time("time"))
    begun = rows.join(leaving, ["link", "origin"], "left_semi").groupBy(*JOURNEY).agg(F.min("time").alias("departure"))
    after = wall_clock_seconds("departure") - wall_clock_seconds(F.lit(start))
    slot = (F.floor(after / slot_seconds) * slot_seconds).cast("long")
    counted = begun.where(after >= 0).groupBy("origin", "destination", slot.alias("slot")).agg(F.count("*").alias("journeys"))
    return counted.select(
        F.col("origin").alias("start"), F.col("destination").alias("dest"),
        F.struct(F.col("slot").alias("start"), (F.col("slot") + slot_seconds).alias("end")).alias("times"),
        (platoon * F.col("journeys") / slot_seconds).alias("demand"))

"""Per-vehicle reports over decoded positions: distance, route, longest routes.

A vehicle's "distance" is the exact sum of its speed samples (no time factor).
Its route is the sequence of distinct links in order of first appearance when
its rows are ordered by (time, link).

Routes never collect a vehicle's raw rows: each (vehicle, link) pair is first
reduced to its earliest time (a partial aggregate, so a vehicle with a huge
history still ships one row per map task and link), and the route is built
from those pairs, whose number is bounded by the link vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.exact import exact_sum
from roadflow.functions.timetext import is_exact_time, wall_clock_seconds
from roadflow.operators.extremes import rows_at_extreme


def vehicle_distance(positions: DataFrame) -> DataFrame:
    """Per name (null is one group): exact sum of finite speeds, 0.0 when none."""
    return positions.groupBy("name").agg(
        F.coalesce(exact_sum("speed"), F.lit(0.0)).alias("distance")
    )


def first_seen_links(positions: DataFrame) -> DataFrame:
    """Per (name, link), null links included: the earliest time it was seen."""
    return positions.groupBy("name", "link").agg(F.min("time").alias("first_time"))


def routes_from_first_seen(first_seen: DataFrame) -> DataFrame:
    """Per name: non-null links ordered by (first time, link), joined with ', '; empty text when none."""
    ordered = F.array_sort(F.collect_list(F.when(F.col("link").isNotNull(), F.struct("first_time", "link"))))
    return first_seen.groupBy("name").agg(
        F.array_join(F.transform(ordered, lambda e: e.getField("link")), ", ").alias("route")
    )


def vehicle_routes(positions: DataFrame) -> DataFrame:
    """Per name (null is one group): its deduplicated route; empty text when no link.

    Rows with a null time never reach here (range filters drop them); with a
    null time a row would sort first, as in an ascending sort.
    """
    return routes_from_first_seen(first_seen_links(positions))


def longest_routes(positions: DataFrame) -> DataFrame:
    """Vehicles whose distance equals the largest, each with its route.

    Routes are built for the winners only: the positions are semi-joined
    (null-safe, a null name is a vehicle too) to the winning names first.
    """
    distances = vehicle_distance(positions)
    winners = rows_at_extreme(distances, "distance", lowest=False)
    theirs = positions.join(winners, positions["name"].eqNullSafe(winners["name"]), "left_semi")
    routes = routes_from_first_seen(first_seen_links(theirs))
    return winners.join(routes, winners["name"].eqNullSafe(routes["name"]), "left").select(
        winners["distance"], winners["name"], F.coalesce(routes["route"], F.lit("")).alias("route")
    )


def vehicle_sessions(positions: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each vehicle's messages into sessions separated by more than ``gap_seconds`` of silence.

    Messages are first reduced to one row per (name, instant), so the ordered
    window per vehicle sees its distinct instants, not its raw rows; links are
    counted per session from the distinct (name, instant, link) triples.
    """
    rows = positions.where(F.col("name").isNotNull() & is_exact_time("time"))
    per_instant = rows.groupBy("name", "time").agg(F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("name").orderBy("time")
    secs = wall_clock_seconds("time")
    flagged = per_instant.withColumn("_s", secs).withColumn(
        "_new", F.coalesce((F.col("_s") - F.lag("_s").over(by_time)) > F.lit(gap_seconds), F.lit(True)).cast("int")
    ).withColumn("session", F.sum("_new").over(by_time))
    triples = rows.where(F.col("link").isNotNull()).select("name", "time", "link").distinct()
    links = triples.join(flagged.select("name", "time", "session"), ["name", "time"]).groupBy("name", "session").agg(
        F.countDistinct("link").alias("links")
    )
    sessions = flagged.groupBy("name", "session").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.sum("n").cast("long").alias("messages")
    )
    return sessions.join(links, ["name", "session"], "left").select(
        "name", "session_start", "session_end", "messages", F.coalesce(F.col("links"), F.lit(0).cast("long")).alias("links")
    )

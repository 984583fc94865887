"""Congestion against what is usual for the time of day.

A link's usual speed is its mean speed over earlier days in the same window of the
day. Windows in which a link runs far below it are slow, and slow windows that
follow each other make an incident. Everything is reduced to one row for each link
and window before rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.exact import mean_from_parts, merged_mean, speed_parts
from roadflow.functions.timetext import is_exact_time, stamp, wall_clock_seconds, window_start_text
from roadflow.operators.links import finite_speed

WINDOW_SECONDS = 900
SLOW_BELOW = 0.6


def on_network(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Positions with a real time, written exactly, on a link of the road network, by its exact name."""
    return positions.where(is_exact_time("time")).join(road_links.select("link"), "link", "left_semi")


def window_speeds(positions: DataFrame, road_links: DataFrame, width: int) -> DataFrame:
    """Per link and window of a date: its start as text, and sums and number of the finite speeds.

    Real times always have a window. Declared never null, it isn't worked out a second time for
    every message to find nulls before a join.
    """
    rows = finite_speed(on_network(positions, road_links))
    start = F.coalesce(window_start_text("time", width), F.lit(""))
    return rows.groupBy("link", start.alias("window_start")).agg(*speed_parts())


def time_of_day(window_start: Column | str) -> Column:
    return F.substring(window_start, 12, 8)


def usual_speeds(earlier: DataFrame, road_links: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Per link and window of the day: mean speed over all dates of the earlier positions."""
    windows = window_speeds(earlier, road_links, width)
    return windows.groupBy("link", time_of_day("window_start").alias("time_of_day")).agg(merged_mean().alias("usual_speed"))


def slow_windows(current: DataFrame, earlier: DataFrame, road_links: DataFrame, width: int = WINDOW_SECONDS, below: float = SLOW_BELOW) -> DataFrame:
    """Windows whose mean speed is less than ``below`` times the usual one.

    ``window`` numbers the windows from 1970 on, so those that follow each other do so across midnight too.
    """
    mean = mean_from_parts(F.col("speed_sum"), F.col("speed_rest"), F.col("speed_count"))
    compared = (
        window_speeds(current, road_links, width)
        .withColumns({"mean_speed": mean, "time_of_day": time_of_day("window_start")})
        .join(usual_speeds(earlier, road_links, width).where(F.col("usual_speed") > 0), ["link", "time_of_day"])
    )
    return compared.where(F.col("mean_speed") < below * F.col("usual_speed")).select(
        "link", (wall_clock_seconds("window_start") / width).cast("long").alias("window"),
        "speed_sum", "speed_rest", "speed_count", (F.col("mean_speed") / F.col("usual_speed")).alias("ratio"),
    )


def window_start(window: Column | str, width: int = WINDOW_SECONDS) -> Column:
    """Wall-clock text of when a numbered window starts."""
    return stamp("1970-01-01 00:00:00", (F.col(window) if isinstance(window, str) else window) * width)


def congestion_incidents(slow: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Runs of slow windows of a link: when, how long, and how slow.

    A link has at most one row for each window of the period, so ordering them is small work.
    """
    run = F.col("window") - F.row_number().over(Window.partitionBy("link").orderBy("window"))
    return slow.withColumn("run", run).groupBy("link", "run").agg(
        F.min("window").alias("first"), F.max("window").alias("last"), F.count("*").alias("windows"),
        F.sum("speed_count").alias("observations"), merged_mean().alias("mean_speed"), F.min("ratio").alias("lowest_ratio"),
    ).select(
        "link", window_start("first", width).alias("start_time"), window_start(F.col("last") + 1, width).alias("end_time"),
        "windows", "observations", "mean_speed", "lowest_ratio",
    )


def volume_comparison(simulated: DataFrame, observed: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per link and hour found in either source: distinct vehicles and mean speed of both, and the GEH measure.

    GEH weighs the difference of two volumes against their size and treats both sides alike. Values below 5
    usually count as a good fit. Vehicles are counted through one row for each of them, link and hour.
    """
    sides = {"simulated": simulated, "observed": observed}
    rows = None
    for side, positions in sides.items():
        kept = on_network(positions.where(F.col("name").isNotNull()), road_links).select(F.lit(side).alias("side"), "link", "name", "time", "speed")
        rows = kept if rows is None else rows.unionByName(kept)
    per_vehicle = rows.groupBy("link", F.substring("time", 1, 13).alias("hour"), "side", "name").agg(*speed_parts())
    per_side = per_vehicle.groupBy("link", "hour", "side").agg(F.count("*").alias("volume"), merged_mean().alias("speed"))
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    both = per_side.groupBy("link", F.concat("hour", F.lit(":00:00")).alias("hour")).agg(
        *[F.coalesce(of(side, "volume"), F.lit(0)).cast("long").alias(f"{side}_volume") for side in sides],
        *[of(side, "speed").alias(f"{side}_speed") for side in sides],
    )
    s, o = F.col("simulated_volume").cast("double"), F.col("observed_volume").cast("double")
    return both.withColumn("geh", F.sqrt(2 * (s - o) * (s - o) / (s + o)))

"""Fastest paths when link speeds change over the day.

A vehicle moves at the speed that its link has at the moment, so it may change speed
in the middle of a link. For each link, the distance that one can cover on it from
midnight to the start of each window is known in advance. The time to leave a link is
then found by looking up where that distance has grown by the link's length. Whoever
enters a link later also leaves it later, so it is enough to keep the earliest arrival
at each node.

Arrivals spread through the network as in ``network.shortest_paths``: each round joins
the arrivals that the round before improved with the links that start there. All
origins and departures advance together, and only the number of improved arrivals
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.congestion import WINDOW_SECONDS
from roadflow.operators.network import boundary_nodes

DAY_SECONDS = 86_400
DEPARTURES = tuple(range(0, DAY_SECONDS, 3600))


def time_of_day_text(seconds: Column) -> Column:
    """``HH:mm:ss`` of seconds since midnight."""
    return F.date_format(F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")), "HH:mm:ss")


def speed_profiles(road_links: DataFrame, usual: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Per link: its speed in each window of the day, and the distance covered from midnight to each window's start.

    ``usual`` has ``link, time_of_day, usual_speed``. Where it has no speed above 0, the free-flow speed
    counts. Links without a length or a free-flow speed above 0 can't be driven and are left out.
    ``covered`` has one entry more than there are windows: the distance of a whole day.
    """
    window = (F.substring("time_of_day", 1, 2).cast("int") * 3600 + F.substring("time_of_day", 4, 2).cast("int") * 60
              + F.substring("time_of_day", 7, 2).cast("int")) / width
    known = usual.where(F.col("usual_speed") > 0).groupBy("link").agg(
        F.map_from_entries(F.collect_list(F.struct(window.cast("int"), "usual_speed"))).alias("known"))
    free = F.col("free_flow_speed").cast("double")
    speeds = F.transform(F.sequence(F.lit(0), F.lit(DAY_SECONDS // width - 1)), lambda w: F.coalesce(F.try_element_at("known", w), free))
    covered = F.aggregate("speeds", F.array(F.lit(0.0)), lambda done, speed: F.array_append(done, F.element_at(done, -1) + speed * width))
    drivable = road_links.where((F.col("free_flow_speed") > 0) & (F.col("length") >= 0))
    return drivable.join(known, "link", "left").withColumn("speeds", speeds).select(
        "link", F.col("start_node").alias("src"), F.col("end_node").alias("dst"), F.col("length").cast("double").alias("length"),
        "speeds", covered.alias("covered"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def leaving_time(entered: Column | str, width: int = WINDOW_SECONDS) -> Column:
    """When a vehicle leaves a link of ``speed_profiles`` that it entered at ``entered``, in seconds since the first midnight."""
    entered = F.col(entered) if isinstance(entered, str) else entered
    day = F.floor(entered / DAY_SECONDS)
    today = entered - day * DAY_SECONDS
    window = F.floor(today / width).cast("int")
    goal = F.get("covered", window) + F.get("speeds", window) * (today - window * width) + F.col("length")
    whole_day = F.element_at("covered", -1)
    rest = lambda goal: F.greatest(goal - F.floor(goal / whole_day) * whole_day, F.lit(0.0))
    # The last window whose start is not beyond the rest; the entry for the whole day starts none.
    last = lambda rest: F.least(F.size(F.filter("covered", lambda distance: distance <= rest)), F.size("speeds")) - 1
    return _once(goal, lambda goal: (day + F.floor(goal / whole_day)) * DAY_SECONDS + _once(rest(goal), lambda rest: _once(
        last(rest), lambda last: last * width + (rest - F.get("covered", last)) / F.get("speeds", last))))


def fastest_paths(road_nodes: DataFrame, profiles: DataFrame, departures: tuple[int, ...] = DEPARTURES, width: int = WINDOW_SECONDS) -> DataFrame:
    """Per ordered pair of distinct boundary nodes with a path, and per departure: least seconds and one route that takes them.

    ``departures`` are seconds since midnight.
    """
    boundary = boundary_nodes(road_nodes)
    links = profiles.checkpoint()
    key = ["origin", "departure", "node"]
    best = boundary.select(
        F.col("node").alias("origin"), F.explode(F.array(*[F.lit(d) for d in departures])).alias("departure"), "node",
        F.col("departure").cast("double").alias("arrival"), F.lit(0).alias("round"), F.lit("").alias("route"),
    ).checkpoint()
    done = 0
    while not best.where(F.col("round") == done).isEmpty():
        reached = best.where(F.col("round") == done).join(links, F.col("node") == F.col("src")).select(
            "origin", "departure", F.col("dst").alias("node"), leaving_time("arrival", width).alias("arrival"), F.lit(done + 1).alias("round"),
            F.when(F.col("route") == "", F.col("link")).otherwise(F.concat_ws(", ", "route", "link")).alias("route"))
        # Of equally early arrivals the one of the earlier round stays, so that only real improvements go on.
        best = best.unionByName(reached).groupBy(*key).agg(F.min(F.struct("arrival", "round", "route")).alias("b")).select(*key, "b.*").checkpoint()
        done += 1
    return best.join(boundary, "node", "left_semi").where(F.col("origin") != F.col("node")).select(
        "origin", F.col("node").alias("destination"), time_of_day_text(F.col("departure")).alias("departure"),
        (F.col("arrival") - F.col("departure")).alias("seconds"), "route")

"""Congestion, reliability, comparison and signal jobs on small tables built for the test."""

import heapq
import math

import pytest
from pyspark.sql import functions as F

from roadflow.operators import congestion, journeys, signals
from roadflow.operators.events import decode_events
from roadflow.plans import traffic_jobs
from roadflow.sources.tables import read_table

POSITION = "name string, origin string, destination string, time string, link string, speed double"


def positions(spark, rows):
    return spark.createDataFrame(rows, POSITION)


def links(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "link string")


def test_an_incident_runs_across_midnight(spark):
    usual = [("v", "a", "b", f"2026-02-2{d} {t}", "A", v) for d in (3, 4) for t, v in (("23:50:00", 10.0), ("00:05:00", 20.0), ("00:20:00", 0.0), ("01:00:00", 10.0))]
    now = [("2026-03-01 23:46:00", 5.0), ("2026-03-02 00:14:59", 6.0), ("2026-03-02 00:14:59", 12.0), ("2026-03-02 00:20:00", 0.0),
           ("2026-03-02 01:00:00", 6.0), ("2026-03-02 01:00:01", 5.9), ("2026-03-02 1:00:02", 0.0), ("2026-03-02 01:00:00", math.nan), ("2026-03-02 02:00:00", 0.0)]
    now = [("w", "a", "b", t, "A", v) for t, v in now] + [("w", "a", "b", "2026-03-02 01:00:00", " A", 0.0)]
    got = congestion.congestion_incidents(congestion.slow_windows(positions(spark, now), positions(spark, usual), links(spark, "A", "B"))).orderBy("start_time").collect()
    assert [tuple(r)[:5] for r in got] == [
        ("A", "2026-03-01 23:45:00", "2026-03-02 00:15:00", 2, 3), ("A", "2026-03-02 01:00:00", "2026-03-02 01:15:00", 1, 2)]
    assert got[0]["mean_speed"] == pytest.approx(23 / 3) and got[0]["lowest_ratio"] == pytest.approx(0.45)


def shortest(road_links, start):
    best, queue = {}, [(0.0, start)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in best:
            best[node] = cost
            for link in road_links:
                if link["start_node"] == node:
                    heapq.heappush(queue, (cost + link["length"] / link["free_flow_speed"], link["end_node"]))
    return best


def test_reliability_equals_a_plain_sort(spark, sf001):
    rows = decode_events(read_table(spark, sf001, "position_archive"), keep=()).where(
        F.expr(r"time rlike '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$' and try_cast(time as timestamp_ntz) is not null")).withColumn(
        "at", F.expr("cast(cast(time || 'Z' as timestamp) as long)")).collect()
    network = read_table(spark, sf001, "road_links").collect()
    names, trips = {r["link"] for r in network}, {}
    for r in rows:
        if None not in (r["name"], r["origin"], r["destination"]):
            trips.setdefault((r["name"], r["origin"], r["destination"]), []).append((r["at"], r["link"]))
    times = {}
    for (_, origin, destination), seen in trips.items():
        departures = [t for t, link in seen if link in names]
        arrivals = [t for t, link in seen if link == "trip_end" and departures and t >= min(departures)]
        if arrivals:
            times.setdefault((origin, destination), []).append(min(arrivals) - min(departures))
    got = {(r["origin"], r["destination"]): r for r in traffic_jobs.travel_time_reliability(spark, sf001).collect()}
    assert got.keys() == times.keys() and len(got) > 10
    free = {origin: shortest(network, origin) for origin, _ in times}
    for (origin, destination), seconds in times.items():
        r, seconds = got[origin, destination], sorted(seconds)
        mean, high = sum(seconds) / len(seconds), seconds[math.ceil(95 * len(seconds) / 100) - 1]
        assert (r["trips"], r["p95_seconds"]) == (len(seconds), high) and r["mean_seconds"] == pytest.approx(mean)
        assert r["buffer_index"] == (pytest.approx((high - mean) / mean) if mean else None)
        assert r["free_flow_seconds"] == (pytest.approx(free[origin][destination], abs=1e-6) if origin != destination and destination in free[origin] else None)


def test_odd_journeys(spark):
    rows = [("v", "a", "b", "2026-03-02 07:00:00", "trip_end", -1.0), ("v", "a", "b", "2026-03-02 07:00:05", "A", 1.0), ("v", "a", "b", "2026-03-02 07:00:05", "trip_end", -1.0)]
    rows += [("w", "a", "b", "2026-03-02 07:00:00", "A", 1.0), (None, "a", "b", "2026-03-02 07:00:00", "A", 1.0), ("x", "a", None, "2026-03-02 07:00:00", "A", 1.0)]
    trips = journeys.completed_journeys(positions(spark, rows + rows), links(spark, "A"))
    assert [r["seconds"] for r in trips.collect()] == [0]
    none = spark.createDataFrame([], "origin string, destination string, seconds double")
    assert tuple(journeys.travel_time_reliability(trips, none).first()) == ("a", "b", 1, 0.0, 0, None, None, None)


def test_demand_adds_up_to_the_journeys_begun(spark):
    rows = [("v", "a", "b", "2026-03-02 06:00:59", "ab", 1.0), ("v", "a", "b", "2026-03-02 06:00:30", "ab", 1.0), ("w", "a", "b", "2026-03-02 06:00:31", "ab", 1.0),
            ("x", "a", "b", "2026-03-02 05:59:59", "ab", 1.0), ("y", "b", "a", "2026-03-02 06:00:00", "ab", 1.0), ("z", "a", None, "2026-03-02 06:00:00", "ab", 1.0)]
    roads = spark.createDataFrame([("ab", "a")], "link string, start_node string")
    got = journeys.demand_entries(positions(spark, rows + rows), roads, "2026-03-02 06:00:00").collect()
    assert [(r["start"], r["dest"], tuple(r["times"]), r["demand"] * 30) for r in got] == [("a", "b", (30, 60), 10.0)]


def test_geh_treats_both_sides_alike(spark):
    one = positions(spark, [(n, "a", "b", "2026-03-02 07:00:00", "A", 1.0) for n in "uvw"] + [("u", "a", "b", "2026-03-02 08:00:00", "A", None)])
    other = positions(spark, [("u", "a", "b", "2026-03-02 07:10:00", "A", 2.0)] * 2 + [("z", "a", "b", "2026-03-02 08:00:00", "A", 1e13)])
    there, back = (congestion.volume_comparison(x, y, links(spark, "A")).orderBy("hour").collect() for x, y in ((one, other), (other, one)))
    assert [r["geh"] for r in there] == [r["geh"] for r in back] == [pytest.approx(math.sqrt(2)), 0.0]
    assert tuple(there[0])[:6] == ("A", "2026-03-02 07:00:00", 3, 1, 1.0, 2.0) and tuple(there[1])[4:6] == (None, 1e13)


def test_greens_add_up_to_the_cycle(spark):
    nodes = spark.createDataFrame([("busy", [30, None, 20]), ("idle", [10, 20]), ("none", [0]), ("null", None)], "node string, signal array<int>")
    roads = spark.createDataFrame([("A", "busy", 2, 0), ("B", "busy", 1, 1), ("C", "busy", 0, 2), ("D", "idle", 1, 0)],
                                  "link string, end_node string, number_of_lanes int, signal_group int")
    volumes = spark.createDataFrame([("A", 30), ("B", 45), ("C", 99), ("E", 5)], "link string, vehicles long")
    got = {(r["node"], r["phase"]): tuple(r)[2:] for r in signals.green_split(nodes, roads, volumes).collect()}
    assert got == {("busy", 0): (30, 15.0, 12.5), ("busy", 1): (0, 45.0, 37.5), ("busy", 2): (20, 0.0, 0.0), ("idle", 0): (10, 0.0, 10.0), ("idle", 1): (20, 0.0, 20.0)}


def test_no_filter_works_out_windows(spark):
    """A filter on a window's text would put its long expression in front of every message."""
    positions = spark.createDataFrame([("A", "2026-03-02 06:00:00", 1.0)], "link string, time string, speed double")
    links = spark.createDataFrame([("A",)], "link string")
    plan = congestion.slow_windows(positions, positions, links)._jdf.queryExecution().optimizedPlan().toString()
    assert "lpad" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "lpad" in line]

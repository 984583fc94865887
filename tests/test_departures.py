"""Fastest paths by departure time against a search that moves vehicles window by window."""

import heapq
import random

import pytest

from roadflow.operators import departures

ROAD = "link string, start_node string, end_node string, length double, free_flow_speed double"


def leave(entered, length, speeds):
    """Drive a link window by window; ``speeds`` has one speed for each 15 minutes of the day."""
    now = entered
    while True:
        window = int(now // 900)
        speed = speeds[window % 96]
        if length <= speed * ((window + 1) * 900 - now):
            return now + length / speed
        length -= speed * ((window + 1) * 900 - now)
        now = (window + 1) * 900.0


def earliest(roads, speeds, start, departure):
    best, queue = {}, [(float(departure), start)]
    while queue:
        now, node = heapq.heappop(queue)
        if node not in best:
            best[node] = now
            for link, begin, end, length, _ in roads:
                if begin == node:
                    heapq.heappush(queue, (leave(now, length, speeds[link]), end))
    return best


def test_fastest_paths_equal_a_search(spark):
    draw = random.Random(5)
    names = "abcdefg"
    roads = [(x + y, x, y, draw.choice([300.0, 9000.0, 40000.0]), draw.choice([5.0, 20.0])) for x in names for y in names if x != y and draw.random() < 0.4]
    roads.append(("ah", "a", "h", 2_000_000.0, 10.0))  # takes more than two days
    usual = {(r[0], w): draw.choice([0.0, 0.5, 3.0, 30.0]) for r in roads[:-1] for w in range(96) if draw.random() < 0.5}
    speeds = {r[0]: [usual.get((r[0], w)) or r[4] for w in range(96)] for r in roads}
    usual_rows = [(link, f"{w // 4:02}:{w % 4 * 15:02}:00", v) for (link, w), v in usual.items()] + [("ab", "00:00:00", None)][: ("ab", 0) not in usual]
    nodes = spark.createDataFrame([(n, [0] if n in "adgh" else [30, 30]) for n in names + "h"], "node string, signal array<int>")
    profiles = departures.speed_profiles(
        spark.createDataFrame(roads + [("closed", "h", "a", 1.0, 0.0)], ROAD), spark.createDataFrame(usual_rows, "link string, time_of_day string, usual_speed double"))
    hours = (0, 8 * 3600, 23 * 3600)
    got = {(r["origin"], r["destination"], r["departure"]): r for r in departures.fastest_paths(nodes, profiles, hours).collect()}
    ends = {r[0]: (r[1], r[2], r[3]) for r in roads}
    wanted = {}
    for hour in hours:
        for origin in "adgh":
            for node, arrival in earliest(roads, speeds, origin, hour).items():
                if node in "adgh" and node != origin:
                    wanted[origin, node, f"{hour // 3600:02}:00:00"] = arrival - hour
    assert got.keys() == wanted.keys() and len(got) >= 12
    for key, seconds in wanted.items():
        assert got[key]["seconds"] == pytest.approx(seconds, abs=1e-5)
        now, node = int(key[2][:2]) * 3600.0, key[0]
        for link in got[key]["route"].split(", "):
            assert ends[link][0] == node
            now, node = leave(now, ends[link][2], speeds[link]), ends[link][1]
        assert node == key[1] and now - int(key[2][:2]) * 3600 == pytest.approx(seconds, abs=1e-5)

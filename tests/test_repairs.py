"""Repairs of single messages, and that no message gets lost between history and unusable ones."""

import json

import pytest
from pyspark.sql import functions as F

from roadflow.operators import repairs
from roadflow.plans.archive_jobs import write_clean_history


@pytest.mark.parametrize("written,meant", [
    ("2026-03-02 07:00:05", "2026-03-02 07:00:05"), ("2026-03-02T07:00:05.250", "2026-03-02 07:00:05"), ("02/03/2026 07:00:05", "2026-03-02 07:00:05"),
    ("2026-02-29 23:59:59", "2026-03-01 23:59:59"), ("29/02/2026T00:00:00", "2026-03-01 00:00:00"), ("2024-02-29 00:00:00", "2024-02-29 00:00:00"),
    ("2026-02-30 00:00:00", None), ("2026-03-02 24:00:00", None), ("2026-03-02", None), (" 2026-03-02 07:00:05", None), ("2026-03-02 07:00:05.", None),
    ("2026-03-02 07:00:05\n", None), ("", None), (None, None)])
def test_times(spark, written, meant):
    assert spark.createDataFrame([(written,)], "time string").select(repairs.repaired_time("time")).first()[0] == meant


def test_links_take_the_spelling_of_the_network(spark):
    links = spark.createDataFrame([("Ab",), ("aB",), ("C",), (None,)], "link string")
    feed = spark.createDataFrame([("aB",), (" Ab ",), ("AB",), ("c",), ("TRIP_END",), ("D",), ("",), (None,)], "link string")
    got = feed.withColumn("was", F.col("link")).transform(repairs.with_known_links, links).collect()
    assert {r["was"]: r["link"] for r in got} == {"aB": "aB", " Ab ": "Ab", "AB": "Ab", "c": "C", "TRIP_END": "trip_end", "D": None, "": None, None: None}


def test_every_message_is_in_one_of_the_tables(spark, scratch):
    def message(offset, log=1, **fields):
        fields = {"name": "v", "time": "2026-03-02 07:00:00", "origin": "a", "link": "A", "speed": 1.0} | fields
        return log, 0, offset, bytearray(json.dumps(fields).encode())

    rows = [message(1), message(2, destination="b", speed=2.0), message(3, log=0, destination="b", speed=3.0), message(4, log=0, destination="b", speed=float("nan")),
            message(5, name=None), message(6, time="soon"), message(7, link="B"), (1, 0, 8, None), (1, 0, 9, bytearray(b"\xff"))]
    messages = spark.createDataFrame(rows, "log int, partition int, offset long, value binary")
    history = write_clean_history(messages, spark.createDataFrame([("A",)], "link string"), f"{scratch}/clean").collect()
    assert [(r["name"], r["speed"], r["messages"]) for r in history] == [("v", 3.0, 4)]
    unusable = spark.read.parquet(f"{scratch}/clean/unusable").collect()
    assert {r["offset"]: r["problem"] for r in unusable} == {5: "no name", 6: "no real time", 7: "unknown link", 8: "no name", 9: "no name"}
    assert {r["offset"]: r["value"] for r in unusable}[9] == b"\xff"

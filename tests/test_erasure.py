"""Erasing vehicles from the stored history and from link statistics."""

import os

from roadflow.operators.events import on_road
from roadflow.operators.links import link_stats
from roadflow.streaming import erasure

POSITION = "name string, origin string, destination string, time string, link string, position double, spacing double, speed double"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_empty_history(spark, scratch):
    assert erasure.read_positions(spark, scratch).isEmpty() and erasure.files_out_of_use(spark, scratch) == []
    assert erasure.erase_vehicles(spark, scratch, scratch + "/s", spark.createDataFrame([("a",)], "name string"), 0).isEmpty()

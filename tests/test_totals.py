"""Totals by period: batches in any order, repeated batches, restarts, and questions answered from them."""

import pytest
from roadflow.operators.events import on_road
from roadflow.sources.tables import read_table
from roadflow.streaming import totals


def rows(df):
    return sorted(map(str, df.collect()))


def test_no_totals_yet(spark, scratch):
    assert totals.read_totals(spark, scratch).isEmpty()

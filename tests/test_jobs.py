"""Jobs whose result SQL doesn't state, against plain Python over the same tables."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from roadflow.operators.events import decode_events
from roadflow.plans import  topic_jobs, trajectory_jobs
from roadflow.schemas import POSITION_FIELDS
from roadflow.sources.tables import read_table


def clock(t):
    return f"2026-03-02 {6 + t // 3600:02}:{t // 60 % 60:02}:{t % 60:02}"


def expected_payloads(rows):
    return Counter((r["name"], r["orig"], r["dest"], clock(r["t"]), r["link"], r["x"], r["s"], r["v"]) for r in rows if r["link"] != "waiting_at_origin_node")


def payloads(df):
    return Counter(tuple(json.loads(r["value"])[n] for n in POSITION_FIELDS) for r in df.select("value").collect())


def test_messages_made_from_a_trajectory(spark, sf001):
    rows = read_table(spark, sf001, "trajectory").collect()
    assert payloads(trajectory_jobs.encode_events(spark, sf001)) == expected_payloads(rows)
    end = max(r["t"] for r in rows)
    published = trajectory_jobs.publish_positions(spark, sf001)
    assert payloads(published) == expected_payloads([r for r in rows if 0 <= r["t"] < end and r["t"] % 5 == 0])
    assert Counter(map(tuple, published.select(*POSITION_FIELDS).collect())) == payloads(published)


def test_lag_percentiles_equal_a_plain_sort(spark, sf001):
    decoded = decode_events(read_table(spark, sf001, "position_log"), keep=("timestamp",))
    local = F.expr(r"case when time rlike '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$' then unix_micros(try_cast(time || 'Z' as timestamp)) end")
    delays = defaultdict(list)
    for sent, event in decoded.select(F.unix_micros("timestamp"), local).where(local.isNotNull()).collect():
        delays[sent // 3_600_000_000].append((sent - event) / 1e6 + 7200)
    got = topic_jobs.message_lag_percentiles(spark, sf001).select((F.unix_seconds("hour") / 3600).cast("long").alias("hour"), "messages", "p50", "p95", "p99").collect()
    assert {r["hour"]: r["messages"] for r in got} == {hour: len(found) for hour, found in delays.items()}
    for r in got:
        found = sorted(delays[r["hour"]])
        for share, column in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert r[column] == pytest.approx(found[max(0, math.ceil(share * len(found)) - 1)], abs=1e-5)

"""Streaming service, keyed store, replay: stream results equal batch results."""

import os
import time

from pyspark.sql import functions as F

from roadflow.operators.events import decode_events, on_road
from roadflow.operators.links import link_stats
from roadflow.schemas import TRAJECTORY_SCHEMA
from roadflow.sources.tables import read_table
from roadflow.streaming import replay


def _mismatch(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def _land(df, folder, mtime):
    df.write.mode("overwrite").parquet(folder)
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (mtime, mtime))


def test_replay_emits_one_tick_per_trigger(spark, scratch):
    # Made-up trajectory for the test: three platoons over four ticks.
    rows = [(str(n), 5, "A", "B", t, f"L{n}" if t else "waiting_at_origin_node", 1.0, -1.0, 10.0 + t)
            for n in range(3) for t in (0, 5, 10, 15, 20)]
    traj = spark.createDataFrame(rows, TRAJECTORY_SCHEMA)
    ticks = replay.stage_ticks(traj, "2026-03-02 06:00:00", f"{scratch}/staging")
    assert ticks == 4
    replay.replay(spark, f"{scratch}/staging", ticks, f"{scratch}/topic", f"{scratch}/ck", pace="0 seconds")
    landed = sorted(d for d in os.listdir(f"{scratch}/topic") if d.startswith("tick="))
    assert landed == ["tick=0", "tick=1", "tick=2", "tick=3"]
    got = replay.read_replayed(spark, f"{scratch}/topic")
    assert got.count() == 9 and got.where(F.col("link").startswith("waiting")).count() == 0

"""Tables partitioned by event date. All messages are made up for the test."""

import json

from roadflow.operators.events import decode_events
from roadflow.streaming import dated

TIMES = ["2026-02-27 10:00:00", "2026-02-28 23:00:00", "2026-02-29 06:00:00", "2026-03-01 01:00:00", "2026-03-02 00:00:00",
         "27/02/2026 07:00:00", "2026-03", None]
RANGE = ("2026-02-28 22:00:00", "2026-03-01 01:59:59")


def _messages(spark, times, first=0):
    rows = [(0, first + i, json.dumps({"name": "v", "time": t, "link": "A", "speed": 1.0 + i}).encode()) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_history_keeps_all_and_adds_nothing_twice(spark, scratch):
    path = scratch + "/history"
    dated.append_history(spark, _messages(spark, TIMES[:4]), path)
    for _ in range(2):
        dated.append_history(spark, _messages(spark, TIMES), path)
    assert spark.read.parquet(path).count() == len(TIMES)
    got = {(str(r["event_date"]), r["time"]) for r in dated.history_in_range(spark, path, *RANGE).collect()}
    assert got == {("2026-02-28", TIMES[1]), ("None", TIMES[2]), ("2026-03-01", TIMES[3]), ("None", "2026-03")}


def test_a_question_reads_only_its_dates(spark, scratch):
    dated.write_link_stats(decode_events(_messages(spark, TIMES)), scratch + "/stats")
    found = dated.link_stats_in_range(spark, scratch + "/stats", *RANGE)
    assert sorted(r["time"] for r in found.collect()) == sorted([*TIMES[1:4], "2026-03"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(isnull(event_date" in plan
    dates = spark.read.parquet(scratch + "/stats").where("event_date = '2026-02-27'").inputFiles()
    assert dates and not set(dates) & {r[0] for r in found.selectExpr("_metadata.file_path").distinct().collect()}

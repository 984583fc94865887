"""Stays on links: arrival order, repeated batches and late messages, against one batch over all messages."""

from roadflow.streaming import visits

MESSAGE = "name string, time string, link string"
DAY = "2026-03-01 23:59:50", "2026-03-01 23:59:55", "2026-03-02 00:00:00", "2026-03-02 00:00:05", "2026-03-02 00:00:10"


def stored(spark, root):
    return sorted(map(tuple, visits.read_visits(spark, root).collect()))


def test_late_messages_revise_visits(spark, scratch):
    links = spark.createDataFrame([("A",), ("B",)], "link string")
    add = lambda batch_id, *rows: visits.update_visits(spark.createDataFrame(list(rows), MESSAGE), links, scratch, batch_id)
    assert stored(spark, scratch) == []
    add(0, ("v", DAY[0], "A"), ("v", DAY[2], "A"), ("v", DAY[2], "A"), ("v", DAY[4], "trip_end"), ("w", DAY[0], "B"))
    add(1, (None, DAY[0], "A"), ("v", "2026-02-30 00:00:00", "A"), ("v", DAY[1], " A"), ("v", None, "A"), ("v", DAY[1], None))
    assert stored(spark, scratch) == [("v", "A", DAY[0], DAY[4], 20, 2), ("w", "B", DAY[0], None, None, 1)]
    for _ in range(2):  # a batch that is run again changes nothing
        add(2, ("v", DAY[1], "B"), ("v", DAY[3], "A"))
    assert stored(spark, scratch) == [
        ("v", "A", DAY[0], DAY[1], 5, 1), ("v", "A", DAY[2], DAY[4], 10, 2), ("v", "B", DAY[1], DAY[2], 5, 1), ("w", "B", DAY[0], None, None, 1)]


def test_links_at_the_same_instant_follow_each_other_by_name(spark, scratch):
    links = spark.createDataFrame([("A",), ("B",)], "link string")
    rows = [("v", DAY[0], "B"), ("v", DAY[0], "A"), ("v", DAY[1], "A")]
    for batch_id, row in enumerate(rows):
        visits.update_visits(spark.createDataFrame([row], MESSAGE), links, scratch, batch_id)
    assert stored(spark, scratch) == [("v", "A", DAY[0], DAY[0], 0, 1), ("v", "A", DAY[1], None, None, 1), ("v", "B", DAY[0], DAY[1], 5, 1)]


def test_sightings_are_sorted_once(spark, scratch):
    links = spark.createDataFrame([("A",)], "link string")
    visits.update_visits(spark.createDataFrame([("v", DAY[0], "A")], MESSAGE), links, scratch, 0)
    plan = visits.read_visits(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1

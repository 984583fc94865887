"""Words that each source gives, when documents are trained on, and odd documents."""

import re

import pytest
from pyspark.sql import functions as F

from roadflow.llm.curriculum import in_training_order, mixed_curriculum, time_of
from roadflow.llm.document_jobs import source_curriculum


def shared_out(sizes, share):
    """Targets by handing what full sources leave to the others until none is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in order if s not in full)
        targets = {s: 2 * sizes[s] if s in full else rest * weights[s] / open_weight for s in order}
        above = {s for s in order if targets[s] > 2 * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("case", ["made up", "documents"])
def test_sources_give_their_targets(spark, sf001, tmp_path, case):
    folder = sf001
    if case == "made up":  # a large source, small ones, one without words and one without name
        folder = str(tmp_path)
        rows = [(i, "big", "w " * (i % 50)) for i in range(500)] + [(1000 + i, f"s{i % 4}", "one two\tthree") for i in range(40)]
        rows += [(2000, "none", None), (2001, "none", " \n"), (2002, None, "x " * 900), (2003, None, "y")]
        spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{folder}/documents.parquet")
    documents = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in documents.items()}
    sizes, taken = {}, {}
    for i, r in documents.items():
        sizes[r["source"]] = sizes.get(r["source"], 0) + words[i]
    targets = shared_out(sizes, 1.5)
    got = source_curriculum(spark, folder).collect()
    assert got == source_curriculum(spark, folder).collect() and sorted(r["doc_id"] for r in got) == sorted(documents)
    for r in got:
        source = documents[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[source]) and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 2 * r["size"] and r["times"] == sorted(r["times"]) and all(0 <= t <= 1 for t in r["times"])
        taken[source] = taken.get(source, 0) + r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    first = [r["times"][0] for r in got if r["times"]]
    assert first == sorted(first) and all(r["times"] for r in got[:len(first)])


def test_words_follow_the_schedules_over_time(spark):
    """The first half of training gets what the areas under both schedules say."""
    df = spark.createDataFrame([(i, s, "a b") for i in range(4000) for s in "xy"], "doc_id long, source string, text string")
    visits = in_training_order(mixed_curriculum(df, [(3.0, 1.0), (0.0, 0.0, 4.0)], share=0.5)).select(
        (F.col("source_size") * 0).alias("zero"), "target", F.explode("visits").alias("v"))
    early = {round(r["target"]): r["n"] for r in visits.where("v.time < 0.5").groupBy("target").agg(F.sum("v.words").alias("n")).collect()}
    assert early == {5333: pytest.approx(5333 * 0.625, abs=3)}  # the second schedule starts at half time


@pytest.mark.parametrize("schedule", [(1.0, 1.0), (0.0, 2.0), (2.0, 0.0), (0.0, 3.0, 0.0, 1.0)])
def test_time_inverts_the_area(spark, schedule):
    found = spark.range(0, 101).select((F.col("id") / 100).alias("share")).select("share", time_of(F.col("share"), schedule).alias("time")).collect()
    steps = len(schedule) - 1
    weight = lambda t: schedule[min(int(t * steps), steps - 1)] + (schedule[min(int(t * steps), steps - 1) + 1] - schedule[min(int(t * steps), steps - 1)]) * (t * steps - min(int(t * steps), steps - 1))
    fine = 20_000
    area = lambda t: sum(weight((i + 0.5) / fine * t) for i in range(fine)) * t / fine
    for row in found[::20]:
        assert area(row["time"]) == pytest.approx(row["share"] * area(1.0), abs=1e-4)


def test_odd_documents(spark):
    df = spark.createDataFrame([(None, "a", "x y"), (1, "a", "x y"), (1, "a", "x y")], "doc_id long, source string, text string").withColumns(
        {"size": F.lit("s"), "target": F.lit(0), "place": F.lit(None).cast("string")})
    got = mixed_curriculum(df, [(1.0, 1.0)], share=1.0).collect()
    assert len(got) == 3 and sum(v["words"] for r in got for v in r["visits"]) == 6
    assert mixed_curriculum(df.where("false"), [(1.0, 1.0)], share=1.0).count() == 0
    with pytest.raises(ValueError):
        mixed_curriculum(df, [(0.0, 0.0)], share=1.0)

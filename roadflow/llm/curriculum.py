"""Mixing sources to target weights that change in the course of training.

Every source has a schedule, its weight at equally spaced times. The area under
the schedule is the source's weight in the whole mix and sets how many words it
gives. A source's documents are lined up in a random but fixed order, and each
one is trained on when the source's demand for words, added up over time, reaches
its place in the line. Sorted by that time, the documents form the curriculum.

Words are added up for each slice of a source before single documents, so a
large source is not one task's work.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadflow.llm.tables import kept_table

SLICE_BITS = 12  # every source is cut into 2^12 slices by hash


def areas(schedule: Sequence[float]) -> list[float]:
    """Area under a schedule up to each of its times."""
    return [0.0, *accumulate((a + b) / 2 / (len(schedule) - 1) for a, b in pairwise(schedule))]


def time_of(share: Column, schedule: Sequence[float]) -> Column:
    """When, from 0 to 1, the given share of all that a schedule demands has been demanded."""
    reached, width = areas(schedule), 1 / (len(schedule) - 1)
    wanted, found = share * reached[-1], F.lit(1.0)
    for i in reversed(range(len(schedule) - 1)):
        slope, rest = (schedule[i + 1] - schedule[i]) / width, F.greatest(wanted - reached[i], F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(schedule[i] ** 2) + 2 * slope * rest, F.lit(0.0)))
        later = F.coalesce(F.try_divide(2 * rest, schedule[i] + root), F.lit(0.0))
        found = F.when(wanted < reached[i + 1], i * width + F.least(later, F.lit(width))).otherwise(found)
    return found


def _targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float, most: float) -> DataFrame:
    """``sizes`` (one row for each source) with ``turn``, the number of its schedule, and ``target``.

    A source that can't give its part is full, and the others share what it leaves by their weights. Sources
    fill up in the order of how many words they hold for their weight. The first that doesn't fill up sets the level
    for all that follow, and it is the highest level found, since a source after it counts that one as full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(areas(s)[-1]) for s in schedules])
    ordered = sizes.withColumn("turn", F.pmod(turn, F.lit(len(schedules)))).withColumn("weight", F.get(weights, F.col("turn")))
    line = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller, rest = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(fuller), F.lit(0))
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(rest)
    ordered = ordered.withColumn("level", F.when(level * F.col("weight") < most * F.col("source_size"), level))
    return ordered.select(
        "source", "source_size", "turn",
        F.least(most * F.col("source_size"), F.coalesce(F.max("level").over(everything) * F.col("weight"), most * F.col("source_size"))).alias("target"))


def mixed_curriculum(documents: DataFrame, schedules: Sequence[Sequence[float]], share: float, most: float = 2.0,
                     id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """For each document: id, ``size`` in words, ``source_size``, its source's ``target``, and ``visits``.

    Sources take the ``schedules`` in turn, in the order of their names (null last). Their targets add up to
    ``share`` times all words, but none is above ``most`` times what the source holds. ``visits`` lists when (0 to 1)
    the document is trained on and with how many words. The last document that a source needs is cut where the
    target is reached. Documents without words are never visited; rows that repeat are documents of their
    own; an empty table gives an empty result.
    """
    if min(min(s) for s in schedules) < 0 or min(areas(s)[-1] for s in schedules) <= 0:
        raise ValueError("every schedule needs two or more weights, none below 0 and not all 0")
    text = F.col(text_column)
    sized = kept_table(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column), text).alias("place")).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)), "document-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).select(
        F.col("source").alias("slice_source"), F.col("slice").alias("slice_number"), "slice_start")
    targets = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, share, most).withColumnRenamed("source", "name")
    within = Window.partitionBy("source", "slice").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined_up = (
        sized.join(slices, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_number")))
        .withColumn("start", F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("name"))))
    when = lambda y: F.coalesce(*[F.when(F.col("turn") == i, time_of(y, s)) for i, s in enumerate(schedules)])

    def visit(turn: Column) -> Column:
        start = turn * F.col("source_size") + F.col("start")
        words = F.least(F.col("size"), F.floor("target") - start)
        return F.struct(when(F.try_divide(start.cast("double"), F.col("target"))).alias("time"), words.cast("long").alias("words"))

    visits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), visit), lambda v: v["words"] > 0)
    return lined_up.select(F.col("id").alias(id_column), "size", "source_size", "target", visits.alias("visits"))


def in_training_order(curriculum: DataFrame) -> DataFrame:
    """``curriculum`` sorted by when a document is first trained on, then by id; those that never are come last."""
    return curriculum.orderBy(F.get("visits", F.lit(0))["time"].asc_nulls_last(), curriculum.columns[0])

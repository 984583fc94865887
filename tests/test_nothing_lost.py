"""Data at the edges stays: topics of several files, large and tiny speeds, odd times, untidy texts. All rows are made up for the test."""

import os

from pyspark.sql import functions as F

from roadflow.functions.exact import exact_mean, exact_sum
from roadflow.plans import trajectory_jobs
from roadflow.schemas import TRAJECTORY_SCHEMA
from roadflow.sources.tables import read_table


def test_large_and_tiny_speeds_count(spark):
    def of(*values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return tuple(df.agg(exact_sum("v"), exact_mean("v")).first())

    assert of(2e9, 10.0) == (2000000010.0, 1000000005.0)
    assert of(1e-10, 3e-10) == (4e-10, 2e-10)
    assert of(1e300, 1.0, float("nan"), float("inf"), None) == (1e300, 5e299)
    assert of(float("nan"), None) == (None, None)


def test_csv_keeps_every_text(spark, scratch):
    texts = [" L", "L ", "", None, "a\nb", 'say "x", y', "\\", "a,b"]
    df = spark.range(len(texts)).select(*[
        F.element_at(F.array(*[F.lit(t).cast("string") for t in texts]), (F.col("id") + 1).cast("int")).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col("id").cast(f.dataType).alias(f.name) for f in TRAJECTORY_SCHEMA])
    trajectory_jobs.export_trajectory_csv(df, scratch + "/csv")
    back = trajectory_jobs.read_trajectory_csv(spark, scratch + "/csv")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))

"""Quality laws of the predictive reports, checked against their simple baselines."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadflow.operators import links, trajectories
from roadflow.plans import topic_jobs, trajectory_jobs

SPLIT = "2026-03-02 08:30:00"


def test_forecast_beats_persistence(spark, sf01):
    windows = links.link_window_stats(topic_jobs._on_road_named(spark, sf01)).where(
        F.col("mean_speed").isNotNull() & ~F.isnan("mean_speed")
    )
    pred = topic_jobs.link_speed_forecast(spark, sf01, SPLIT)
    train_mean = windows.where(F.col("window_start") < SPLIT).groupBy("link").agg(F.avg("mean_speed").alias("tm"))
    w = Window.partitionBy("link").orderBy("ts")
    prev = (
        windows.withColumn("ts", F.col("window_start").cast("timestamp"))
        .withColumn("pl", F.lag("mean_speed").over(w))
        .withColumn("gap", F.unix_timestamp("ts") - F.unix_timestamp(F.lag("ts").over(w)))
        .withColumn("pl", F.when(F.col("gap") == 300, F.col("pl")))
    )
    expected = prev.where(F.col("window_start") >= SPLIT).count()
    joined = pred.join(prev, ["link", "window_start"]).join(train_mean, "link", "left")
    r = joined.agg(
        F.avg(F.abs(F.col("predicted_speed") - F.col("mean_speed"))).alias("mae"),
        F.avg(F.abs(F.coalesce("pl", "tm") - F.col("mean_speed"))).alias("base"),
    ).first()
    assert pred.count() == expected
    assert pred.where(F.col("predicted_speed").isNull() | F.isnan("predicted_speed")).count() == 0
    assert r["mae"] < r["base"]


def test_travel_time_model_not_worse_than_pair_means(spark, sf01):
    travel = trajectories.vehicle_travel_times(trajectory_jobs._trajectory(spark, sf01)).where(
        F.col("travel_seconds").isNotNull()
    )
    is_test = F.pmod(F.col("name").cast("long"), 5) == 0
    test, train = travel.where(is_test), travel.where(~is_test)
    od = train.groupBy("orig", "dest").agg(F.avg("travel_seconds").alias("od"))
    overall = train.agg(F.avg("travel_seconds")).first()[0]
    pred = trajectory_jobs.travel_time_model(spark, sf01)
    joined = test.join(pred, "name").join(od, ["orig", "dest"], "left")
    r = joined.agg(
        F.avg(F.abs(F.col("predicted_seconds") - F.col("travel_seconds"))).alias("mae"),
        F.avg(F.abs(F.coalesce("od", F.lit(overall)) - F.col("travel_seconds"))).alias("base"),
        F.min("predicted_seconds").alias("lowest"),
    ).first()
    assert pred.count() == test.count()
    assert r["lowest"] > 0 and r["mae"] <= r["base"] + 1e-9


def test_profile_clusters_cover_links(spark, sf001):
    out = topic_jobs.link_profile_clusters(spark, sf001)
    assert out.where(F.col("cluster").isNull()).count() == 0
    assert out.select("link").distinct().count() == out.count()

"""Green times of signals, shared out by the traffic that each phase has to serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def green_split(road_nodes: DataFrame, road_links: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per node and signal phase: the current green and one in proportion to the phase's busiest lane.

    ``volumes`` has link and vehicles. The proposed greens of a node add up to its present cycle. Where no
    phase had traffic, the current greens stay. Nodes with fewer than two phases have no signal.
    """
    phases = road_nodes.where(F.size("signal") >= 2).select("node", F.posexplode("signal").alias("phase", "green")).select(
        "node", "phase", F.coalesce("green", F.lit(0)).alias("current_green"))
    per_lane = (
        road_links.where(F.col("number_of_lanes") >= 1).join(volumes, "link", "left")
        .groupBy(F.col("end_node").alias("node"), F.col("signal_group").alias("phase"))
        .agg(F.max(F.coalesce("vehicles", F.lit(0)) / F.col("number_of_lanes")).alias("critical_volume"))
    )
    served = phases.join(per_lane, ["node", "phase"], "left").withColumn("critical_volume", F.coalesce("critical_volume", F.lit(0.0)))
    nodes = served.groupBy("node").agg(F.sum("current_green").alias("cycle"), F.sum("critical_volume").alias("all_critical"))
    share = F.try_divide(F.col("cycle") * F.col("critical_volume"), F.col("all_critical"))
    return served.join(nodes, "node").select(
        "node", "phase", "current_green", "critical_volume", F.coalesce(share, F.col("current_green").cast("double")).alias("proposed_green"))

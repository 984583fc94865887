"""Per-link statistics over decoded positions.

``link_stats`` is the table every range question reads: one row per instant
and link with the exact mean speed and the number of observations. The other
functions derive link-level reports from it or from the on-road events.

All groupings are plain ``groupBy`` aggregations, so Spark combines partial
aggregates before the shuffle: a hot link (one link may carry a large share of
all rows) sends one partial row per map task and key, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.exact import exact_mean, mean_from_parts, merged_mean, speed_parts
from roadflow.functions.timetext import hour_bucket, is_exact_time, window_start_text
from roadflow.operators.events import in_time_range
from roadflow.operators.extremes import tied_keys, top_k_with_ties, value_groups


def link_stats(on_road: DataFrame) -> DataFrame:
    """Mean speed and observation count per (time, link).

    ``num_vehicles`` counts rows (null and NaN speeds and re-sent copies count);
    ``avg_speed`` is the exact mean of the finite speeds, null when none.
    Works on a stream as well (update mode keeps running totals per key).
    """
    return on_road.groupBy("time", "link").agg(
        exact_mean("speed").alias("avg_speed"),
        F.count("link").alias("num_vehicles"),
    )


def link_stats_parts(on_road: DataFrame) -> DataFrame:
    """Mergeable per-(time, link) parts: sums and number of finite speeds, rows. Works on a stream as well."""
    return on_road.groupBy("time", "link").agg(*speed_parts(), F.count("link").alias("num_vehicles"))


def link_vehicle_totals(stats: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """Per link, the sum of ``num_vehicles`` over statistics in the range."""
    return (
        in_time_range(stats, start_time, end_time)
        .groupBy("link")
        .agg(F.sum("num_vehicles").cast("long").alias("total_vehicles"))
    )


def link_peak_speed(stats: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """Per link present in the range, its largest per-instant mean speed."""
    return (
        in_time_range(stats, start_time, end_time)
        .groupBy("link")
        .agg(F.max("avg_speed").alias("max_avg_speed"))
    )


def least_used_links(stats: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """One row: the smallest link total in the range and every link having it."""
    totals = link_vehicle_totals(stats, start_time, end_time)
    return tied_keys(totals, "total_vehicles", "link", lowest=True)


def fastest_links(stats: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """One row: the largest per-link peak mean speed and every link reaching it."""
    peaks = link_peak_speed(stats, start_time, end_time)
    return tied_keys(peaks, "max_avg_speed", "link", lowest=False)


def link_total_groups(stats: DataFrame, start_time: str, end_time: str) -> DataFrame:
    """One row per distinct link total: the links sharing it and their number."""
    totals = link_vehicle_totals(stats, start_time, end_time)
    return value_groups(totals, "total_vehicles", "link")


def top_links_by_observations(stats: DataFrame, start_time: str, end_time: str, k: int) -> DataFrame:
    """The k most observed links in the range, ties at the cut kept, with their rank."""
    totals = link_vehicle_totals(stats, start_time, end_time)
    return top_k_with_ties(totals, "total_vehicles", k).select("link", "total_vehicles", "rank")


def busiest_instants(stats: DataFrame) -> DataFrame:
    """Per link, every instant at which it carried its largest ``num_vehicles``."""
    peak = stats.groupBy("link").agg(F.max("num_vehicles").alias("num_vehicles"))
    return stats.join(peak, ["link", "num_vehicles"]).select("link", "time", "num_vehicles")


def null_speed_counts(on_road: DataFrame) -> DataFrame:
    """Per link: observations, those without a usable speed (null or NaN), their share."""
    unusable = F.col("speed").isNull() | F.isnan("speed")
    return (
        on_road.groupBy("link")
        .agg(F.count(F.lit(1)).alias("observations"), F.count(F.when(unusable, 1)).alias("null_speeds"))
        .withColumn("share", F.col("null_speeds") / F.col("observations"))
    )


def finite_speed(df: DataFrame) -> DataFrame:
    s = F.col("speed")
    return df.where(s.isNotNull() & ~F.isnan(s) & (F.abs(s) != F.lit(float("inf"))))


def speed_histogram(on_road: DataFrame, width: float = 5.0) -> DataFrame:
    """Observations per link and fixed-width speed bin (bin = floor(speed / width) * width)."""
    binned = finite_speed(on_road).withColumn(
        "bin", (F.floor(F.col("speed") / F.lit(width)) * F.lit(width)).cast("double")
    )
    return binned.groupBy("link", "bin").agg(F.count(F.lit(1)).alias("observations"))


def link_speed_percentiles(on_road: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per link: observation count and median and 85th-percentile speed.

    ``percentile_approx`` keeps a bounded summary per link and merges partial
    summaries across tasks; its rank error is at most n / ``accuracy``, and the
    reported values are speeds that occur for the link.
    """
    pct = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    return (
        finite_speed(on_road)
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("observations"), pct.alias("_p"))
        .select("link", "observations", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p85"))
    )


def _exact_time_rows(on_road: DataFrame) -> DataFrame:
    return on_road.where(is_exact_time("time"))


def link_hourly_profile(on_road: DataFrame) -> DataFrame:
    """Per link and hour: rows, distinct instants, exact mean speed, peak per-instant mean.

    Two aggregation levels: per (time, link) parts, then per (link, hour).
    """
    per_instant = link_stats_parts(_exact_time_rows(on_road))
    return (
        per_instant.withColumn("hour", hour_bucket("time"))
        .groupBy("link", "hour")
        .agg(
            F.sum("num_vehicles").cast("long").alias("observations"),
            F.count(F.lit(1)).alias("instants"),
            merged_mean().alias("mean_speed"),
            F.max(mean_from_parts(F.col("speed_sum"), F.col("speed_rest"), F.col("speed_count"))).alias("peak_instant_mean"),
        )
    )


def link_window_stats(on_road_named: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Per link and fixed window: rows, distinct non-null names, exact mean speed.

    Distinct names are counted exactly with a two-level aggregation (first per
    window, link and name), which shuffles deduplicated triples only.
    """
    rows = _exact_time_rows(on_road_named).withColumn(
        "window_start", window_start_text("time", width_seconds)
    )
    per_name = rows.groupBy("link", "window_start", "name").agg(F.count(F.lit(1)).alias("n"), *speed_parts())
    return per_name.groupBy("link", "window_start").agg(
        F.sum("n").cast("long").alias("observations"),
        F.count("name").alias("vehicles"),
        merged_mean().alias("mean_speed"),
    )


def distinct_vehicles_per_link_hour(on_road_named: DataFrame) -> DataFrame:
    """Distinct vehicle names per link and hour (exact, via a deduplicating first level)."""
    rows = _exact_time_rows(on_road_named).where(F.col("name").isNotNull())
    per_name = rows.groupBy("link", F.col("time").substr(1, 13).alias("_h"), "name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_name.groupBy("link", F.concat("_h", F.lit(":00:00")).alias("hour")).agg(
        F.count(F.lit(1)).alias("vehicles")
    )


def heavy_hitter_links(on_road: DataFrame, share: float) -> DataFrame:
    """Links carrying at least ``share`` of all on-road observations.

    Counts per link are exact (one partial-aggregated pass; the per-link table
    is as small as the link vocabulary) and the total is a scalar subquery
    over that same table.
    """
    counts = on_road.groupBy("link").agg(F.count(F.lit(1)).alias("observations"))
    total = counts.agg(F.sum("observations")).scalar()
    return counts.where(F.col("observations") >= F.lit(share) * total)


def link_congestion_index(
    stats: DataFrame, road_links: DataFrame, start_time: str, end_time: str
) -> DataFrame:
    """Per network link: mean of its per-instant means in the range against free flow."""
    per_link = (
        in_time_range(stats, start_time, end_time)
        .where(F.col("avg_speed").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("instants"), exact_mean("avg_speed").alias("mean_of_means"))
    )
    return per_link.join(road_links.select("link", "free_flow_speed"), "link").select(
        "link",
        "instants",
        "mean_of_means",
        "free_flow_speed",
        (F.col("mean_of_means") / F.col("free_flow_speed")).alias("speed_ratio"),
    )

"""Reports over simulator trajectory exports.

A trajectory holds one row per platoon (``name``) and recorded instant ``t``;
apart from exact repeats (an export appended twice) a platoon has one row per
``t``, so deduplicating on ``(name, t)`` removes exactly the repeated rows.

Ordered, per-platoon logic (link visits, stops) uses windows partitioned by
platoon. A platoon's rows are bounded by the number of recorded instants of
one simulation, not by the size of the table, so no window partition grows
with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.schemas import STATUS_CODES, TICK_SECONDS, TRAJECTORY_COLUMNS, TRIP_END


def _on_grid() -> Column:
    return F.pmod(F.col("t"), F.lit(TICK_SECONDS)) == 0


def on_road_link(c: Column | str = "link") -> Column:
    """True for a non-null link that is not one of the two status texts."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin(*STATUS_CODES)


def distinct_rows(trajectory: DataFrame) -> DataFrame:
    """Exact repeats removed (rows equal in ``name`` and ``t`` are copies)."""
    return trajectory.dropDuplicates(["name", "t"])


def trajectory_preview(trajectory: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by name, t, link, x, s, v, dn, orig, dest (nulls first).

    ``orderBy().limit(n)`` runs as a per-partition take-ordered of n rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("name", "t", "link", "x", "s", "v", "dn", "orig", "dest")]
    return trajectory.orderBy(*order).limit(n).select(*TRAJECTORY_COLUMNS)


def _per_platoon(trajectory: DataFrame) -> DataFrame:
    """Per (name, orig, dest): size, first instant, first trip end, first on-road instant.

    Aggregated per pair first (partial aggregates), then combined over all
    pairs of a platoon with a window over that small per-pair table.
    """
    per_pair = trajectory.groupBy("name", "orig", "dest").agg(
        F.max("dn").alias("size"),
        F.min("t").alias("first_t"),
        F.min(F.when(F.col("link") == F.lit(TRIP_END), F.col("t"))).alias("end_t"),
        F.min(F.when(on_road_link(), F.col("t"))).alias("depart_t"),
    )
    w = Window.partitionBy("name")
    return per_pair.select(
        "name",
        "orig",
        "dest",
        F.max("size").over(w).alias("size"),
        F.min("first_t").over(w).alias("first_t"),
        F.min("end_t").over(w).alias("end_t"),
        F.min("depart_t").over(w).alias("depart_t"),
    )


def trip_summary(trajectory: DataFrame) -> DataFrame:
    """Per origin and destination: trips, completed trips, size-weighted mean travel time."""
    p = _per_platoon(trajectory)
    done = F.col("end_t").isNotNull()
    completed = F.sum(F.when(done, F.col("size"))).cast("long")
    weighted = F.sum(F.when(done, F.col("size").cast("long") * (F.col("end_t") - F.col("first_t"))))
    return p.groupBy(F.col("orig").alias("origin"), F.col("dest").alias("destination")).agg(
        F.sum("size").cast("long").alias("trips"),
        F.coalesce(completed, F.lit(0).cast("long")).alias("completed_trips"),
        F.try_divide(weighted.cast("double"), completed.cast("double")).alias("avg_travel_seconds"),
    )


def vehicle_travel_times(trajectory: DataFrame) -> DataFrame:
    """Per platoon: departure, arrival, waiting and travel time."""
    per = trajectory.groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min("dest").alias("dest"),
        F.max("dn").alias("dn"),
        F.min("t").alias("first_t"),
        F.min(F.when(on_road_link(), F.col("t"))).alias("depart_t"),
        F.min(F.when(F.col("link") == F.lit(TRIP_END), F.col("t"))).alias("arrive_t"),
    )
    return per.select(
        "*",
        (F.col("depart_t") - F.col("first_t")).alias("wait_seconds"),
        (F.col("arrive_t") - F.col("depart_t")).alias("travel_seconds"),
    )


def trajectory_anomalies(trajectory: DataFrame) -> DataFrame:
    """Rows breaking each of five rules: off_grid, null_link, null_value, repeated, after_end."""
    simple = trajectory.agg(
        F.count(F.when(~_on_grid(), 1)).alias("off_grid"),
        F.count(F.when(F.col("link").isNull(), 1)).alias("null_link"),
        F.count(F.when(F.col("s").isNull() | F.col("v").isNull(), 1)).alias("null_value"),
    ).selectExpr("stack(3, 'off_grid', off_grid, 'null_link', null_link, 'null_value', null_value) AS (rule, rows)")
    repeated = (
        trajectory.groupBy(*TRAJECTORY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("repeated").alias("rule"), "rows")
    )
    ends = trajectory.where(F.col("link") == F.lit(TRIP_END)).groupBy("name").agg(F.min("t").alias("end_t"))
    after_end = (
        trajectory.join(ends, "name")
        .where(F.col("t") > F.col("end_t"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("after_end").alias("rule"), "rows")
    )
    return simple.select("rule", F.col("rows").cast("long")).unionByName(repeated).unionByName(after_end)


def link_density(trajectory: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per network link and recorded instant: platoons, vehicles, density and occupancy."""
    rows = distinct_rows(trajectory).where(_on_grid()).join(road_links, "link")
    per = rows.groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("platoons"),
        F.sum("dn").cast("long").alias("vehicles"),
        F.first("length").alias("length"),
        F.first("number_of_lanes").alias("lanes"),
        F.first("jam_density").alias("jam_density"),
    )
    density = F.col("vehicles") / (F.col("length") * F.col("lanes"))
    return per.select(
        "link", "t", "platoons", "vehicles", density.alias("density"), (density / F.col("jam_density")).alias("occupancy")
    )


def intersection_delay(trajectory: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per node: stopped rows on links ending there, stopped vehicle-seconds, approaches."""
    stopped = distinct_rows(trajectory).where(_on_grid() & (F.col("v") == 0)).join(
        road_links.select("link", "end_node"), "link"
    )
    return stopped.groupBy(F.col("end_node").alias("node")).agg(
        F.count(F.lit(1)).alias("stopped_records"),
        F.sum(F.col("dn").cast("long") * TICK_SECONDS).alias("stopped_vehicle_seconds"),
        F.countDistinct("link").alias("approaches"),
    )


def link_visits(trajectory: DataFrame) -> DataFrame:
    """Each platoon's stays on links: a maximal run of consecutive rows on one road link.

    Rows are deduplicated and null links dropped, then ordered by ``t`` per
    platoon. Status rows end runs (and give the exit instant) but are not visits.
    Platoons are brought together before copies are dropped, so that no task looks for
    copies in more than its share of the platoons.
    """
    rows = distinct_rows(trajectory.where(F.col("link").isNotNull()).repartition("name"))
    by_t = Window.partitionBy("name").orderBy("t")
    starts = rows.withColumn(
        "_new", F.coalesce(F.lag("link").over(by_t) != F.col("link"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_new").over(by_t))
    runs = starts.groupBy("name", "_run").agg(
        F.first("link").alias("link"), F.min("t").alias("enter_t"), F.count(F.lit(1)).alias("records")
    )
    by_run = Window.partitionBy("name").orderBy("_run")
    visits = runs.withColumn("exit_t", F.lead("enter_t").over(by_run)).where(on_road_link())
    by_enter = Window.partitionBy("name").orderBy("enter_t")
    return visits.select(
        "name",
        F.row_number().over(by_enter).cast("int").alias("seq"),
        "link",
        "enter_t",
        "exit_t",
        (F.col("exit_t") - F.col("enter_t")).alias("seconds"),
        "records",
    )


def link_mean_travel_time(visits: DataFrame) -> DataFrame:
    """Per link, over visits with a known exit: count, mean and largest duration."""
    done = visits.where(F.col("seconds").isNotNull())
    return done.groupBy("link").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def _platoon_sizes(trajectory: DataFrame) -> DataFrame:
    return trajectory.groupBy("name").agg(
        F.max("dn").cast("long").alias("dn"), F.min("orig").alias("orig"), F.min("dest").alias("dest")
    )


def turning_movements(visits: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Per (from link, to link): transitions between consecutive visits and vehicles moved."""
    by_seq = Window.partitionBy("name").orderBy("seq")
    moves = visits.select("name", F.col("link").alias("from_link"), F.lead("link").over(by_seq).alias("to_link"))
    moves = moves.where(F.col("to_link").isNotNull()).join(_platoon_sizes(trajectory).select("name", "dn"), "name")
    return moves.groupBy("from_link", "to_link").agg(
        F.count(F.lit(1)).alias("platoons"), F.sum("dn").cast("long").alias("vehicles")
    )


def link_inflow(visits: DataFrame, trajectory: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Visits starting per link and window: platoons, vehicles, hourly rate."""
    win = (F.floor(F.col("enter_t") / F.lit(width_seconds)) * F.lit(width_seconds)).cast("long")
    entries = visits.join(_platoon_sizes(trajectory).select("name", "dn"), "name")
    per = entries.groupBy("link", win.alias("window")).agg(
        F.count(F.lit(1)).alias("platoons"), F.sum("dn").cast("long").alias("vehicles")
    )
    return per.withColumn("hourly_rate", (F.col("vehicles") * F.lit(3600 // width_seconds)).cast("long"))


def od_route_choice(visits: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Per origin, destination and route (visited links in order): platoons and vehicles."""
    ordered = F.array_sort(F.collect_list(F.struct("seq", "link")))
    per_platoon = visits.groupBy("name").agg(
        F.array_join(F.transform(ordered, lambda e: e.getField("link")), ", ").alias("route")
    )
    joined = per_platoon.join(_platoon_sizes(trajectory), "name")
    return joined.groupBy("orig", "dest", "route").agg(
        F.count(F.lit(1)).alias("platoons"), F.sum("dn").cast("long").alias("vehicles")
    )


def vehicle_stops(trajectory: DataFrame) -> DataFrame:
    """Per platoon: number of stops (runs of zero speed) and seconds stopped."""
    rows = distinct_rows(trajectory).where(_on_grid() & on_road_link())
    by_t = Window.partitionBy("name").orderBy("t")
    zero = F.coalesce(F.col("v") == 0, F.lit(False))
    flagged = rows.withColumn("_zero", zero).withColumn(
        "_start", F.col("_zero") & ~F.coalesce(F.lag("_zero").over(by_t), F.lit(False))
    )
    return flagged.groupBy("name").agg(
        F.count(F.when(F.col("_start"), 1)).alias("stops"),
        (F.count(F.when(F.col("_zero"), 1)) * TICK_SECONDS).cast("long").alias("stopped_seconds"),
    )


def demand_vs_trips(od_demand: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Demand entered per origin and destination against the trips actually started.

    Each entry's demand times its slot length is summed exactly (as a decimal)
    so the total does not depend on the order entries arrive in.
    """
    times = F.col("times")
    slot = times.getField("end") - times.getField("start")
    demanded = (
        od_demand.where(times.isNotNull() & times.getField("start").isNotNull() & times.getField("end").isNotNull())
        .groupBy(F.col("start").alias("origin"), F.col("dest").alias("destination"))
        .agg(F.sum((F.col("demand") * slot).try_cast("decimal(38,18)")).cast("double").alias("demanded"))
    )
    p = _per_platoon(trajectory).where(F.col("depart_t").isNotNull())
    started = p.groupBy(F.col("orig").alias("origin"), F.col("dest").alias("destination")).agg(
        F.sum("size").cast("long").alias("started")
    )
    both = demanded.join(started, ["origin", "destination"], "full_outer")
    d = F.coalesce(F.col("demanded"), F.lit(0.0))
    s = F.coalesce(F.col("started"), F.lit(0).cast("long"))
    return both.select(
        "origin", "destination", d.alias("demanded"), s.alias("started"),
        F.when(d != 0, s / d).alias("ratio"),
    )

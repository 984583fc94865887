"""Jobs for traffic management: congestion, reliability of journeys, fit of simulations, signals.

They compare the current feed (``position_log``) with the week before (``position_archive``), with a
simulator run (``trajectory``) and with the road network. The ``*_SQL`` constants state the same results
in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import congestion, departures, journeys, signals, trajectories
from roadflow.operators.events import decode_events, position_events, sample_ticks
from roadflow.plans.common import ARCHIVED_POSITIONS_SQL, DEFAULT_SIMULATION_START, decoded_log, with_decoded
from roadflow.plans.network_jobs import free_flow_shortest_paths
from roadflow.plans.trajectory_jobs import LINK_INFLOW_SQL
from roadflow.schemas import OD_DEMAND_SCHEMA
from roadflow.session import fresh_run_folder, shared_work_root
from roadflow.sources.tables import read_table


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return decode_events(read_table(spark, folder, "position_archive"), keep=())


def congestion_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when links ran below 0.6 times their usual speed for the time of day, in windows of 15 minutes."""
    slow = congestion.slow_windows(decoded_log(spark, folder, keep=()), _archive(spark, folder), read_table(spark, folder, "road_links"))
    return congestion.congestion_incidents(slow)


def travel_time_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How dependable the journey between each origin and destination was over the week, and how much time to allow."""
    trips = journeys.completed_journeys(_archive(spark, folder), read_table(spark, folder, "road_links"))
    return journeys.travel_time_reliability(trips, free_flow_shortest_paths(spark, folder))


def simulation_vs_feed(spark: SparkSession, folder: str, start: str = DEFAULT_SIMULATION_START) -> DataFrame:
    """How well a simulator run reproduces the observed traffic on every link and in every hour."""
    simulated = position_events(sample_ticks(read_table(spark, folder, "trajectory")), start)
    return congestion.volume_comparison(simulated, decoded_log(spark, folder, keep=()), read_table(spark, folder, "road_links"))


def signal_green_split(spark: SparkSession, folder: str) -> DataFrame:
    """Green times for every signal from the traffic that each phase had to serve, within its present cycle."""
    trajectory = read_table(spark, folder, "trajectory")
    entries = trajectories.link_inflow(trajectories.link_visits(trajectory), trajectory)
    volumes = entries.groupBy("link").agg(F.sum("vehicles").alias("vehicles"))
    return signals.green_split(read_table(spark, folder, "road_nodes"), read_table(spark, folder, "road_links"), volumes)


def demand_from_feed(spark: SparkSession, folder: str, start: str = DEFAULT_SIMULATION_START) -> DataFrame:
    """Write demand entries for the next simulation run from the journeys in the feed, and list them by slot."""
    target = fresh_run_folder(spark, "demand") + "/od_demand.parquet"
    journeys.demand_entries(decoded_log(spark, folder, keep=()), read_table(spark, folder, "road_links"), start).write.parquet(target)
    entries = spark.read.schema(OD_DEMAND_SCHEMA).parquet(target)
    return entries.select("start", "dest", F.col("times.start").alias("slot_start"), F.col("times.end").alias("slot_end"), "demand")


def fastest_paths_by_departure(spark: SparkSession, folder: str) -> DataFrame:
    """The fastest way between all boundary nodes for every hour of departure, given how fast each link usually is then."""
    shared_work_root(spark)
    links = read_table(spark, folder, "road_links")
    profiles = departures.speed_profiles(links, congestion.usual_speeds(_archive(spark, folder), links))
    return departures.fastest_paths(read_table(spark, folder, "road_nodes"), profiles)


_REAL_TIME = r"""regexp_full_match("time", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime("time", '%Y-%m-%d %H:%M:%S') IS NOT NULL"""


def _windows_sql(source: str) -> str:
    return f"""SELECT link, time_bucket(INTERVAL 15 MINUTE, strptime("time", '%Y-%m-%d %H:%M:%S')) AS w, speed
      FROM {source} SEMI JOIN road_links USING (link) WHERE {_REAL_TIME} AND isfinite(speed)"""


CONGESTION_INCIDENTS_SQL = with_decoded(
    f""", {ARCHIVED_POSITIONS_SQL},
    usual AS (SELECT link, CAST(w AS TIME) AS tod, AVG(speed) AS usual FROM ({_windows_sql("archived_decoded")}) GROUP BY 1, 2),
    now AS (SELECT link, w, AVG(speed) AS mean, SUM(speed) AS total, COUNT(*) AS n FROM ({_windows_sql("decoded")}) GROUP BY 1, 2),
    slow AS (SELECT now.*, mean / usual AS ratio FROM now JOIN usual ON now.link = usual.link AND CAST(w AS TIME) = tod
             WHERE usual > 0 AND mean < 0.6 * usual),
    runs AS (SELECT *, w - INTERVAL 15 MINUTE * ROW_NUMBER() OVER (PARTITION BY link ORDER BY w) AS run FROM slow)
    SELECT link, strftime(MIN(w), '%Y-%m-%d %H:%M:%S') AS start_time, strftime(MAX(w) + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS end_time,
      COUNT(*) AS windows, CAST(SUM(n) AS BIGINT) AS observations, SUM(total) / SUM(n) AS mean_speed, MIN(ratio) AS lowest_ratio
    FROM runs GROUP BY link, run"""
)

SIMULATION_VS_FEED_SQL = with_decoded(
    f""", simulated AS (
      SELECT name, link, strftime(TIMESTAMP '{DEFAULT_SIMULATION_START}' + to_seconds(t), '%Y-%m-%d %H:%M:%S') AS "time", v AS speed
      FROM trajectory WHERE t >= 0 AND t < (SELECT MAX(t) FROM trajectory) AND t % 5 = 0),
    rows AS (SELECT 's' AS side, name, link, "time", speed FROM simulated UNION ALL SELECT 'o', name, link, "time", speed FROM decoded),
    per AS (SELECT link, "time"[:13] || ':00:00' AS hour,
              COUNT(DISTINCT name) FILTER (side = 's') AS s, COUNT(DISTINCT name) FILTER (side = 'o') AS o,
              AVG(speed) FILTER (side = 's' AND isfinite(speed)) AS sv, AVG(speed) FILTER (side = 'o' AND isfinite(speed)) AS ov
            FROM rows SEMI JOIN road_links USING (link) WHERE name IS NOT NULL AND {_REAL_TIME} GROUP BY 1, 2)
    SELECT link, hour, s, o, sv, ov, sqrt(2.0 * (s - o) * (s - o) / (s + o)) FROM per"""
)

DEMAND_FROM_FEED_SQL = with_decoded(
    f""", begun AS (SELECT name, origin, destination, MIN(epoch(strptime("time", '%Y-%m-%d %H:%M:%S') - TIMESTAMP '{DEFAULT_SIMULATION_START}')) AS s
      FROM decoded JOIN road_links ON decoded.link = road_links.link AND origin = start_node
      WHERE name IS NOT NULL AND destination IS NOT NULL AND {_REAL_TIME} GROUP BY 1, 2, 3)
    SELECT origin AS start, destination AS dest, CAST(FLOOR(s / 30) * 30 AS BIGINT) AS slot_start, CAST(FLOOR(s / 30) * 30 + 30 AS BIGINT) AS slot_end,
      5 * COUNT(*) / 30 AS demand FROM begun WHERE s >= 0 GROUP BY 1, 2, 3, 4"""
)

SIGNAL_GREEN_SPLIT_SQL = f"""WITH inflow AS ({LINK_INFLOW_SQL}),
volumes AS (SELECT link, SUM(vehicles) AS vehicles FROM inflow GROUP BY link),
phases AS (SELECT node, unnest(range(len(signal))) AS phase, signal FROM road_nodes WHERE len(signal) >= 2),
lanes AS (SELECT end_node AS node, signal_group AS phase, MAX(COALESCE(vehicles, 0) / number_of_lanes) AS critical
          FROM road_links LEFT JOIN volumes USING (link) WHERE number_of_lanes >= 1 GROUP BY 1, 2),
served AS (SELECT node, CAST(phase AS INTEGER) AS phase, COALESCE(signal[phase + 1], 0) AS green, COALESCE(critical, 0.0) AS critical
           FROM phases LEFT JOIN lanes USING (node, phase))
SELECT node, phase, green, critical, CASE WHEN SUM(critical) OVER n > 0 THEN SUM(green) OVER n * critical / SUM(critical) OVER n ELSE green END
FROM served WINDOW n AS (PARTITION BY node)"""

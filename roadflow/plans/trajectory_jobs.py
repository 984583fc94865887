"""Jobs over a simulator trajectory export (the folder's ``trajectory`` table).

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_frame
from roadflow.operators import events, links, models, trajectories
from roadflow.operators.events import decode_text_events
from roadflow.plans.common import DEFAULT_SIMULATION_START
from roadflow.schemas import POSITION_FIELDS, TRAJECTORY_COLUMNS, TRAJECTORY_SCHEMA
from roadflow.session import fresh_run_folder
from roadflow.sources.tables import read_table
from roadflow.sources.topic import write_topic
from roadflow.streaming import replay as replay_stream

START = DEFAULT_SIMULATION_START


def _trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trajectory")


def simulation_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Largest simulation time in the export; it bounds the ticks that get published."""
    return events.simulation_horizon(_trajectory(spark, folder))


SIMULATION_HORIZON_SQL = "SELECT MAX(t) AS horizon FROM trajectory"


def sample_ticks(spark: SparkSession, folder: str, step: int = 5) -> DataFrame:
    """Rows the producer publishes: on the step grid, at or after 0 and before the horizon."""
    return events.sample_ticks(_trajectory(spark, folder), step)


SAMPLE_TICKS_SQL = """SELECT * FROM trajectory
WHERE t >= 0 AND t < (SELECT MAX(t) FROM trajectory) AND t % 5 = 0"""


def position_events(spark: SparkSession, folder: str, start: str = START) -> DataFrame:
    """Trajectory rows as position events: waiting rows dropped, columns renamed, time stamped."""
    return events.position_events(_trajectory(spark, folder), start)


_POSITIONS_SQL = f"""SELECT name, orig AS origin, dest AS destination,
  strftime(TIMESTAMP '{START}' + to_seconds(t), '%Y-%m-%d %H:%M:%S') AS "time",
  link, x AS "position", s AS spacing, v AS speed
FROM trajectory WHERE link IS DISTINCT FROM 'waiting_at_origin_node'"""

POSITION_EVENTS_SQL = _POSITIONS_SQL


def encode_events(spark: SparkSession, folder: str, start: str = START) -> DataFrame:
    """Position events of the export with their JSON payload (nulls written as null)."""
    return events.encode_events(events.position_events(_trajectory(spark, folder), start))


def trajectory_link_stats(spark: SparkSession, folder: str, start: str = START, step: int = 5) -> DataFrame:
    """Per-instant link statistics straight from the export, as the producer would publish it."""
    published = events.position_events(events.sample_ticks(_trajectory(spark, folder), step), start)
    return links.link_stats(events.on_road(published))


TRAJECTORY_LINK_STATS_SQL = f"""WITH p AS (
  SELECT strftime(TIMESTAMP '{START}' + to_seconds(t), '%Y-%m-%d %H:%M:%S') AS "time", link, v AS speed
  FROM trajectory
  WHERE t >= 0 AND t < (SELECT MAX(t) FROM trajectory) AND t % 5 = 0
    AND link IS DISTINCT FROM 'waiting_at_origin_node' AND link IS NOT NULL AND link <> 'trip_end')
SELECT "time", link,
  CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE) / NULLIF(COUNT(TRY_CAST(speed AS DECIMAL(18,9))), 0) AS avg_speed,
  COUNT(*) AS num_vehicles
FROM p GROUP BY "time", link"""


def trajectory_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty rows in a fixed order, for a quick look at an export."""
    return trajectories.trajectory_preview(_trajectory(spark, folder))


TRAJECTORY_PREVIEW_SQL = """SELECT * FROM trajectory
ORDER BY name NULLS FIRST, t NULLS FIRST, link NULLS FIRST, x NULLS FIRST, s NULLS FIRST, v NULLS FIRST,
         dn NULLS FIRST, orig NULLS FIRST, dest NULLS FIRST
LIMIT 20"""


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, completed trips and mean travel time per origin and destination."""
    return trajectories.trip_summary(_trajectory(spark, folder))


TRIP_SUMMARY_SQL = """WITH per AS (
  SELECT name, MAX(dn) AS size, MIN(t) AS first_t, MIN(CASE WHEN link = 'trip_end' THEN t END) AS end_t
  FROM trajectory GROUP BY name),
pairs AS (SELECT DISTINCT name, orig, dest FROM trajectory)
SELECT orig AS origin, dest AS destination, CAST(SUM(size) AS BIGINT) AS trips,
  CAST(COALESCE(SUM(CASE WHEN end_t IS NOT NULL THEN size END), 0) AS BIGINT) AS completed_trips,
  CAST(SUM(CASE WHEN end_t IS NOT NULL THEN size * (end_t - first_t) END) AS DOUBLE)
    / SUM(CASE WHEN end_t IS NOT NULL THEN size END) AS avg_travel_seconds
FROM pairs JOIN per USING (name) GROUP BY orig, dest"""


def vehicle_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Departure, arrival, waiting and travel time of every platoon."""
    return trajectories.vehicle_travel_times(_trajectory(spark, folder))


VEHICLE_TRAVEL_TIMES_SQL = """WITH per AS (
  SELECT name, MIN(orig) AS orig, MIN(dest) AS dest, MAX(dn) AS dn, MIN(t) AS first_t,
    MIN(CASE WHEN link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end') THEN t END) AS depart_t,
    MIN(CASE WHEN link = 'trip_end' THEN t END) AS arrive_t
  FROM trajectory GROUP BY name)
SELECT *, depart_t - first_t AS wait_seconds, arrive_t - depart_t AS travel_seconds FROM per"""


def trajectory_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious rows per rule, counted before an export is published."""
    return trajectories.trajectory_anomalies(_trajectory(spark, folder))


TRAJECTORY_ANOMALIES_SQL = """
SELECT 'off_grid' AS rule, COUNT(*) FILTER (WHERE t % 5 <> 0) AS rows FROM trajectory
UNION ALL SELECT 'null_link', COUNT(*) FILTER (WHERE link IS NULL) FROM trajectory
UNION ALL SELECT 'null_value', COUNT(*) FILTER (WHERE s IS NULL OR v IS NULL) FROM trajectory
UNION ALL SELECT 'repeated', (SELECT COUNT(*) FROM trajectory) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trajectory))
UNION ALL SELECT 'after_end', COUNT(*) FROM trajectory tr
  JOIN (SELECT name, MIN(t) AS end_t FROM trajectory WHERE link = 'trip_end' GROUP BY name) e USING (name)
  WHERE tr.t > e.end_t"""


def link_density(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per metre per lane on each network link at each recorded instant."""
    return trajectories.link_density(_trajectory(spark, folder), read_table(spark, folder, "road_links"))


LINK_DENSITY_SQL = """WITH r AS (SELECT DISTINCT * FROM trajectory WHERE t % 5 = 0)
SELECT link, t, COUNT(*) AS platoons, CAST(SUM(dn) AS BIGINT) AS vehicles,
  SUM(dn) / (ANY_VALUE(length) * ANY_VALUE(number_of_lanes)) AS density,
  SUM(dn) / (ANY_VALUE(length) * ANY_VALUE(number_of_lanes)) / ANY_VALUE(jam_density) AS occupancy
FROM r JOIN road_links USING (link) GROUP BY link, t"""


def intersection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Time platoons spend stopped on the approaches to each node."""
    return trajectories.intersection_delay(_trajectory(spark, folder), read_table(spark, folder, "road_links"))


INTERSECTION_DELAY_SQL = """WITH r AS (SELECT DISTINCT * FROM trajectory WHERE t % 5 = 0 AND v = 0)
SELECT end_node AS node, COUNT(*) AS stopped_records, CAST(SUM(dn * 5) AS BIGINT) AS stopped_vehicle_seconds,
  COUNT(DISTINCT link) AS approaches
FROM r JOIN road_links USING (link) GROUP BY end_node"""


def link_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each platoon's stays on links: entry, exit, duration and rows."""
    return trajectories.link_visits(_trajectory(spark, folder))


_VISITS_SQL = """
r AS (SELECT DISTINCT * FROM trajectory WHERE link IS NOT NULL),
flagged AS (SELECT *, CASE WHEN LAG(link) OVER (PARTITION BY name ORDER BY t) IS DISTINCT FROM link THEN 1 ELSE 0 END AS new_run FROM r),
runs0 AS (SELECT *, SUM(new_run) OVER (PARTITION BY name ORDER BY t) AS run FROM flagged),
runs AS (SELECT name, run, ANY_VALUE(link) AS link, MIN(t) AS enter_t, COUNT(*) AS records FROM runs0 GROUP BY name, run),
visits AS (
  SELECT name, link, enter_t, LEAD(enter_t) OVER (PARTITION BY name ORDER BY run) AS exit_t, records FROM runs),
v AS (
  SELECT name, CAST(ROW_NUMBER() OVER (PARTITION BY name ORDER BY enter_t) AS INTEGER) AS seq, link, enter_t, exit_t,
         exit_t - enter_t AS seconds, records
  FROM visits WHERE link NOT IN ('waiting_at_origin_node', 'trip_end'))"""

LINK_VISITS_SQL = "WITH " + _VISITS_SQL.strip() + "\nSELECT * FROM v"


def link_mean_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Average time platoons need to traverse each link, from completed visits."""
    return trajectories.link_mean_travel_time(trajectories.link_visits(_trajectory(spark, folder)))


LINK_MEAN_TRAVEL_TIME_SQL = (
    "WITH " + _VISITS_SQL.strip()
    + "\nSELECT link, COUNT(*) AS visits, AVG(seconds) AS mean_seconds, MAX(seconds) AS max_seconds "
    "FROM v WHERE seconds IS NOT NULL GROUP BY link"
)


def turning_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Platoons moving from each link onto each next link."""
    traj = _trajectory(spark, folder)
    return trajectories.turning_movements(trajectories.link_visits(traj), traj)


TURNING_MOVEMENTS_SQL = (
    "WITH " + _VISITS_SQL.strip()
    + """, sizes AS (SELECT name, MAX(dn) AS dn FROM trajectory GROUP BY name),
m AS (SELECT name, link AS from_link, LEAD(link) OVER (PARTITION BY name ORDER BY seq) AS to_link FROM v)
SELECT from_link, to_link, COUNT(*) AS platoons, CAST(SUM(dn) AS BIGINT) AS vehicles
FROM m JOIN sizes USING (name) WHERE to_link IS NOT NULL GROUP BY from_link, to_link"""
)


def link_inflow(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles entering each link per five-minute window."""
    traj = _trajectory(spark, folder)
    return trajectories.link_inflow(trajectories.link_visits(traj), traj)


LINK_INFLOW_SQL = (
    "WITH " + _VISITS_SQL.strip()
    + """, sizes AS (SELECT name, MAX(dn) AS dn FROM trajectory GROUP BY name)
SELECT link, CAST(FLOOR(enter_t / 300) * 300 AS BIGINT) AS "window", COUNT(*) AS platoons,
  CAST(SUM(dn) AS BIGINT) AS vehicles, CAST(SUM(dn) * 12 AS BIGINT) AS hourly_rate
FROM v JOIN sizes USING (name) GROUP BY link, "window\""""
)


def od_route_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Routes platoons between each origin and destination actually took, and how often."""
    traj = _trajectory(spark, folder)
    return trajectories.od_route_choice(trajectories.link_visits(traj), traj)


OD_ROUTE_CHOICE_SQL = (
    "WITH " + _VISITS_SQL.strip()
    + """, sizes AS (SELECT name, MAX(dn) AS dn, MIN(orig) AS orig, MIN(dest) AS dest FROM trajectory GROUP BY name),
routes AS (SELECT name, string_agg(link, ', ' ORDER BY seq) AS route FROM v GROUP BY name)
SELECT orig, dest, route, COUNT(*) AS platoons, CAST(SUM(dn) AS BIGINT) AS vehicles
FROM routes JOIN sizes USING (name) GROUP BY orig, dest, route"""
)


def vehicle_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Number and duration of stops each platoon made on the road."""
    return trajectories.vehicle_stops(_trajectory(spark, folder))


VEHICLE_STOPS_SQL = """WITH r AS (
  SELECT DISTINCT * FROM trajectory
  WHERE t % 5 = 0 AND link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end')),
z AS (SELECT name, t, COALESCE(v = 0, false) AS zero FROM r),
f AS (SELECT *, zero AND NOT COALESCE(LAG(zero) OVER (PARTITION BY name ORDER BY t), false) AS start FROM z)
SELECT name, COUNT(*) FILTER (WHERE start) AS stops, CAST(COUNT(*) FILTER (WHERE zero) * 5 AS BIGINT) AS stopped_seconds
FROM f GROUP BY name"""


def demand_vs_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Demand entered per origin and destination against the trips the simulator started."""
    return trajectories.demand_vs_trips(read_table(spark, folder, "od_demand"), _trajectory(spark, folder))


DEMAND_VS_TRIPS_SQL = """WITH d AS (
  SELECT start AS origin, dest AS destination, SUM(demand * (times."end" - times.start)) AS demanded
  FROM od_demand WHERE times IS NOT NULL AND times.start IS NOT NULL AND times."end" IS NOT NULL
  GROUP BY 1, 2),
per AS (SELECT name, MAX(dn) AS size,
          MIN(CASE WHEN link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end') THEN t END) AS depart_t
        FROM trajectory GROUP BY name),
pairs AS (SELECT DISTINCT name, orig, dest FROM trajectory),
s AS (SELECT orig AS origin, dest AS destination, CAST(SUM(size) AS BIGINT) AS started
      FROM pairs JOIN per USING (name) WHERE depart_t IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(d.origin, s.origin) AS origin, COALESCE(d.destination, s.destination) AS destination,
  COALESCE(demanded, 0.0) AS demanded, COALESCE(started, 0) AS started,
  CASE WHEN COALESCE(demanded, 0.0) <> 0 THEN COALESCE(started, 0) / demanded END AS ratio
FROM d FULL OUTER JOIN s ON d.origin = s.origin AND d.destination = s.destination"""


CSV_FORMAT = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_trajectory_csv(trajectory: DataFrame, target: str) -> None:
    """Write an export as CSV part files with a header line and no index column.

    Nulls are written as ``\\N`` and spaces around a text stay, so reading back with
    ``read_trajectory_csv`` tells null, empty and padded texts apart.
    """
    trajectory.select(*TRAJECTORY_COLUMNS).write.mode("overwrite").options(**CSV_FORMAT).csv(target)


def read_trajectory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a trajectory CSV folder with the declared schema (no inference)."""
    return spark.read.schema(TRAJECTORY_SCHEMA).options(**CSV_FORMAT, multiLine=True, mode="FAILFAST").csv(path)


def trajectory_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the trajectory as CSV with a header and read it back with its schema."""
    target = fresh_run_folder(spark, "trajectory-csv") + "/trajectory"
    export_trajectory_csv(_trajectory(spark, folder), target)
    return read_trajectory_csv(spark, target)


TRAJECTORY_CSV_ROUNDTRIP_SQL = "SELECT * FROM trajectory"


def changed_in_transit(positions: DataFrame) -> DataFrame:
    """Positions that encoding and decoding changes, as ``sent`` and ``back``."""
    encoded = events.encode_events(positions).select(F.struct(*POSITION_FIELDS).alias("sent"), "value")
    back = decode_text_events(encoded, keep=("sent",)).select("sent", F.struct(*POSITION_FIELDS).alias("back"))
    return back.where(~F.col("sent").eqNullSafe(F.col("back")))


def message_roundtrip_check(spark: SparkSession, folder: str, start: str = START) -> DataFrame:
    """Encode the export's position events, decode them again, and count rows that differ.

    A position that comes back as it was is on both sides, so only the others are compared as a whole.
    """
    positions = events.position_events(_trajectory(spark, folder), start)
    sides = F.array(F.struct(F.lit(1).alias("surplus"), F.col("sent").alias("row")), F.struct(F.lit(-1).alias("surplus"), F.col("back").alias("row")))
    per_row = changed_in_transit(positions).select(F.inline(sides)).groupBy("row").agg(F.abs(F.sum("surplus")).alias("surplus"))
    return positions.agg(F.count(F.lit(1)).alias("events")).select(
        "events", per_row.agg(F.coalesce(F.sum("surplus"), F.lit(0))).scalar().alias("mismatched")
    )


MESSAGE_ROUNDTRIP_CHECK_SQL = (
    "SELECT COUNT(*) AS events, 0 AS mismatched FROM trajectory WHERE link IS DISTINCT FROM 'waiting_at_origin_node'"
)


def publish(spark: SparkSession, trajectory: DataFrame, start: str, step: int, servers: str | None = None,
            topic: str = "vehicle_positions", path: str | None = None) -> DataFrame:
    """Publish the producer's messages for an export: one keyless message per published row.

    Returns the published rows (the eight fields and the payload text).
    """
    published = events.publish_positions(trajectory, start, step)
    write_topic(events.as_topic_records(published, topic), servers=servers, topic=topic, path=path)
    return published


def publish_positions(spark: SparkSession, folder: str, start: str = START, step: int = 5) -> DataFrame:
    """Publish the export to a topic folder and return the messages read back from it."""
    target = fresh_run_folder(spark, "publish") + "/topic"
    publish(spark, _trajectory(spark, folder), start, step, path=target)
    landed = spark.read.parquet(target)
    messages = landed.select(F.col("value").cast("string"))
    return decode_frame(messages, keep=("value",), is_text=True).select(*POSITION_FIELDS, "value")


def replay_positions_stream(spark: SparkSession, folder: str, start: str = START, step: int = 5,
                            pace: str = "0 seconds") -> DataFrame:
    """Replay the export as a stream, one tick per trigger at ``pace``; return the messages emitted."""
    root = fresh_run_folder(spark, "replay")
    ticks = replay_stream.stage_ticks(_trajectory(spark, folder), start, f"{root}/staging", step)
    replay_stream.replay(spark, f"{root}/staging", ticks, f"{root}/topic", f"{root}/checkpoint", pace=pace)
    return replay_stream.read_replayed(spark, f"{root}/topic")


def travel_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test platoons' travel times (names divisible by 5) from origin, destination and departure."""
    travel = trajectories.vehicle_travel_times(_trajectory(spark, folder))
    is_test = F.pmod(F.col("name").try_cast("long"), F.lit(5)) == 0
    return models.travel_time_model(travel, F.coalesce(is_test, F.lit(False)))

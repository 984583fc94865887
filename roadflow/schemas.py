"""Schemas and fixed vocabulary of the road-traffic telemetry model.

Four shapes travel through the system:

* ``trajectory`` - the simulator export, one row per platoon per recorded instant;
* the topic record (``key``, ``value``, ``topic``, ``partition``, ``offset``, ...),
  the shape a Kafka source hands over and the shape landed topic files keep;
* ``positions`` - a decoded message, eight nullable fields;
* ``link_stats`` - per-instant, per-link mean speed and observation count.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Status texts the simulator writes into ``link`` instead of a road link.
WAITING = "waiting_at_origin_node"
TRIP_END = "trip_end"
STATUS_CODES = (WAITING, TRIP_END)

# Wall-clock format of message times and range bounds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Seconds between recorded simulator ticks that the producer publishes.
TICK_SECONDS = 5

# Message times are local wall clock, this many seconds ahead of UTC.
LOCAL_UTC_OFFSET_SECONDS = 2 * 3600

STRING_FIELDS = ("name", "origin", "destination", "time", "link")
DOUBLE_FIELDS = ("position", "spacing", "speed")
POSITION_FIELDS = STRING_FIELDS + DOUBLE_FIELDS

POSITION_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in STRING_FIELDS]
    + [T.StructField(n, T.DoubleType(), True) for n in DOUBLE_FIELDS]
)

TRAJECTORY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("dn", T.IntegerType(), True),
        T.StructField("orig", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("s", T.DoubleType(), True),
        T.StructField("v", T.DoubleType(), True),
    ]
)
TRAJECTORY_COLUMNS = tuple(f.name for f in TRAJECTORY_SCHEMA.fields)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LINK_STATS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("avg_speed", T.DoubleType(), True),
        T.StructField("num_vehicles", T.LongType(), True),
    ]
)

ROAD_LINKS_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("start_node", T.StringType(), True),
        T.StructField("end_node", T.StringType(), True),
        T.StructField("length", T.DoubleType(), True),
        T.StructField("free_flow_speed", T.DoubleType(), True),
        T.StructField("jam_density", T.DoubleType(), True),
        T.StructField("number_of_lanes", T.IntegerType(), True),
        T.StructField("signal_group", T.IntegerType(), True),
    ]
)

ROAD_NODES_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("signal", T.ArrayType(T.IntegerType(), True), True),
    ]
)

OD_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("start", T.StringType(), True),
        T.StructField("dest", T.StringType(), True),
        T.StructField(
            "times",
            T.StructType(
                [T.StructField("start", T.LongType(), True), T.StructField("end", T.LongType(), True)]
            ),
            True,
        ),
        T.StructField("demand", T.DoubleType(), True),
    ]
)

RANGE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
        T.StructField("query", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "trajectory": TRAJECTORY_SCHEMA,
    "position_log": TOPIC_SCHEMA,
    "position_archive": TOPIC_SCHEMA,
    "road_links": ROAD_LINKS_SCHEMA,
    "road_nodes": ROAD_NODES_SCHEMA,
    "od_demand": OD_DEMAND_SCHEMA,
    "range_requests": RANGE_REQUESTS_SCHEMA,
}

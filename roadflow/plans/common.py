"""Building blocks shared by the named jobs: decoded topic, statistics, defaults."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.events import decode_events, on_road, position_events
from roadflow.operators.links import link_stats
from roadflow.sources.tables import read_table

# Default question range: the 07:00-08:59 morning peak of the simulated day.
DEFAULT_START_TIME = "2026-03-02 07:00:00"
DEFAULT_END_TIME = "2026-03-02 08:59:59"

# Zoneless wall-clock instant at which the simulation starts.
DEFAULT_SIMULATION_START = "2026-03-02 06:00:00"

# Name of the position topic.
POSITION_TOPIC = "vehicle_positions"


def decoded_log(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The landed position topic, one decoded row per record."""
    return decode_events(read_table(spark, folder, "position_log"), keep)


def log_link_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-instant link statistics over the whole landed topic."""
    return link_stats(on_road(decoded_log(spark, folder, keep=())))


def trajectory_positions(spark: SparkSession, folder: str, start: str = DEFAULT_SIMULATION_START) -> DataFrame:
    return position_events(read_table(spark, folder, "trajectory"), start)


# DuckDB SQL that decodes the landed topic like the Spark codec: invalid UTF-8,
# non-JSON, truncated and non-object payloads give null fields; single-quoted
# JSON reads like its double-quoted form; string fields take a bare number's
# text; double fields take numbers (and NaN) only. Used by the reference SQL of
# the jobs below as a common table expression named ``decoded``.
DECODED_POSITIONS_SQL = """
payload AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS txt
  FROM position_log
),
parsed AS (
  SELECT *,
         CASE WHEN txt IS NULL THEN NULL
              WHEN json_valid(txt) THEN txt::JSON
              WHEN json_valid(replace(txt, '''', '"')) THEN replace(txt, '''', '"')::JSON
         END AS j
  FROM payload
),
obj AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM parsed
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
         o->>'$.name' AS name,
         o->>'$.origin' AS origin,
         o->>'$.destination' AS destination,
         o->>'$.time' AS "time",
         o->>'$.link' AS link,
         CASE WHEN json_type(o, '$.position') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (o->>'$.position')::DOUBLE END AS "position",
         CASE WHEN json_type(o, '$.spacing') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (o->>'$.spacing')::DOUBLE END AS spacing,
         CASE WHEN json_type(o, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (o->>'$.speed')::DOUBLE END AS speed
  FROM obj
)"""

# The archived topic decoded in the same way, as ``archived_decoded``.
ARCHIVED_POSITIONS_SQL = re.sub(r"\b(payload|parsed|obj|decoded)\b", r"archived_\1", DECODED_POSITIONS_SQL).replace(
    "FROM position_log", "FROM position_archive").strip()

# Per-instant link statistics in DuckDB, as a common table expression ``stats``
# following ``decoded``.
LINK_STATS_SQL = """
stats AS (
  SELECT "time", link,
         CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE)
           / NULLIF(COUNT(TRY_CAST(speed AS DECIMAL(18,9))), 0) AS avg_speed,
         COUNT(link) AS num_vehicles
  FROM decoded
  WHERE link IS NOT NULL AND link <> 'trip_end'
  GROUP BY "time", link
)"""


def with_decoded(body: str, stats: bool = False) -> str:
    """Prefix a DuckDB query with the ``decoded`` (and optionally ``stats``) CTEs."""
    ctes = DECODED_POSITIONS_SQL + ("," + LINK_STATS_SQL if stats else "")
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"

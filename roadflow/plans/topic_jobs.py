"""Jobs over the landed position topic (the folder's ``position_log`` table).

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import links, messages, models
from roadflow.operators.events import on_road
from roadflow.plans.common import DEFAULT_END_TIME, DEFAULT_START_TIME, decoded_log, log_link_stats, with_decoded
from roadflow.session import shared_work_root
from roadflow.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_log")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded against the eight-field schema, with its partition and offset."""
    return decoded_log(spark, folder)


DECODE_EVENTS_SQL = with_decoded(
    'SELECT "partition", "offset", name, origin, destination, "time", link, "position", spacing, speed FROM decoded'
)


def inspect_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each payload is a standard JSON object, its members, name text and speed type."""
    return messages.inspect_messages(_log(spark, folder))


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per first problem class, and their share of the topic."""
    return messages.message_quality_report(_log(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once, with their copy count and first position."""
    return messages.duplicate_messages(_log(spark, folder))


def dedup_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded positions with re-sent copies removed, keeping the first delivery."""
    return messages.dedup_positions(_log(spark, folder))


DEDUP_POSITIONS_SQL = with_decoded(
    """, firsts AS (
      SELECT MIN(("partition", "offset")) AS f FROM position_log WHERE value IS NOT NULL GROUP BY value)
    SELECT d."partition", d."offset", name, origin, destination, "time", link, "position", spacing, speed
    FROM decoded d JOIN firsts ON d."partition" = f[1] AND d."offset" = f[2]"""
)


def late_message_report(spark: SparkSession, folder: str, max_delay_seconds: float = 60.0) -> DataFrame:
    """Messages that reached the topic more than ``max_delay_seconds`` after their instant."""
    decoded = decoded_log(spark, folder, keep=("partition", "offset", "timestamp"))
    return messages.late_message_report(decoded, max_delay_seconds)


_DELAY_SQL = """, delays AS (
      SELECT *, epoch_us("timestamp") / 1e6
               - (epoch(try_strptime("time", '%Y-%m-%d %H:%M:%S')::TIMESTAMP) - 7200) AS delay_seconds
      FROM decoded WHERE regexp_full_match("time", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
        AND try_strptime("time", '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

LATE_MESSAGE_REPORT_SQL = with_decoded(
    _DELAY_SQL + """
    SELECT "partition", "offset", name, "time", link, delay_seconds FROM delays WHERE delay_seconds > 60"""
)


def message_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker hour: messages and the 50th, 95th and 99th percentile delay."""
    decoded = decoded_log(spark, folder, keep=("partition", "offset", "timestamp"))
    return messages.message_lag_percentiles(decoded)


def topic_partition_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, null payloads, bytes and offset range per topic partition and broker hour."""
    return messages.topic_partition_volume(_log(spark, folder))


TOPIC_PARTITION_VOLUME_SQL = """SELECT "partition", date_trunc('hour', "timestamp") AS hour, COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE value IS NULL) AS null_values, CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS bytes,
  MIN("offset") AS min_offset, MAX("offset") AS max_offset
FROM position_log GROUP BY 1, 2"""


def unknown_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link texts in the feed that are neither network links nor ``trip_end``."""
    decoded = decoded_log(spark, folder)
    return messages.unknown_links(decoded, read_table(spark, folder, "road_links"))


UNKNOWN_LINKS_SQL = with_decoded(
    """SELECT link, COUNT(*) AS messages, MIN(("partition", "offset"))[1] AS first_partition,
       MIN(("partition", "offset"))[2] AS first_offset
    FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' AND link NOT IN (SELECT link FROM road_links)
    GROUP BY link"""
)


def busiest_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Per link, the instants at which it carried the most vehicles, ties included."""
    return links.busiest_instants(log_link_stats(spark, folder))


BUSIEST_INSTANTS_SQL = with_decoded(
    """SELECT link, "time", num_vehicles FROM stats
    WHERE (link, num_vehicles) IN (SELECT (link, MAX(num_vehicles)) FROM stats GROUP BY link)""",
    stats=True,
)


def null_speed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per link: on-road observations, those without usable speed, and their share."""
    return links.null_speed_counts(on_road(decoded_log(spark, folder, keep=())))


NULL_SPEED_COUNTS_SQL = with_decoded(
    """SELECT link, COUNT(*) AS observations, COUNT(*) FILTER (WHERE speed IS NULL OR isnan(speed)) AS null_speeds,
       COUNT(*) FILTER (WHERE speed IS NULL OR isnan(speed)) / COUNT(*) AS share
    FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' GROUP BY link"""
)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Observed speeds per link in 5-unit bins."""
    return links.speed_histogram(on_road(decoded_log(spark, folder, keep=())))


SPEED_HISTOGRAM_SQL = with_decoded(
    """SELECT link, CAST(FLOOR(speed / 5) * 5 AS DOUBLE) AS bin, COUNT(*) AS observations
    FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' AND speed IS NOT NULL AND isfinite(speed)
    GROUP BY 1, 2"""
)


def link_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 85th-percentile observed speed per link."""
    return links.link_speed_percentiles(on_road(decoded_log(spark, folder, keep=())))


def _on_road_named(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decoded_log(spark, folder, keep=())
    return decoded.where(F.col("link") != F.lit("trip_end")).select("name", "time", "link", "speed")


def link_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume and speed profile of every link."""
    return links.link_hourly_profile(on_road(decoded_log(spark, folder, keep=())))


_EXACT_TIME = """regexp_full_match("time", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
        AND try_strptime("time", '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

LINK_HOURLY_PROFILE_SQL = with_decoded(
    f""", r AS (SELECT *, substr("time", 1, 13) || ':00:00' AS hour FROM decoded
               WHERE link IS NOT NULL AND link <> 'trip_end' AND {_EXACT_TIME}),
    inst AS (SELECT hour, link,
               CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE) / NULLIF(COUNT(TRY_CAST(speed AS DECIMAL(18,9))), 0) AS m
             FROM r GROUP BY "time", hour, link),
    peak AS (SELECT hour, link, MAX(m) AS peak_instant_mean FROM inst GROUP BY 1, 2),
    agg AS (SELECT link, hour, COUNT(*) AS observations, COUNT(DISTINCT "time") AS instants,
      CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE) / NULLIF(COUNT(TRY_CAST(speed AS DECIMAL(18,9))), 0) AS mean_speed
      FROM r GROUP BY 1, 2)
    SELECT link, hour, observations, instants, mean_speed, peak_instant_mean FROM agg JOIN peak USING (link, hour)"""
)


def link_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Link volume, distinct vehicles and mean speed in five-minute windows."""
    return links.link_window_stats(_on_road_named(spark, folder))


LINK_WINDOW_STATS_SQL = with_decoded(
    f""", r AS (SELECT * FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' AND {_EXACT_TIME}),
    w AS (SELECT *, strftime(time_bucket(INTERVAL 300 SECOND, strptime("time", '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d %H:%M:%S') AS window_start FROM r)
    SELECT link, window_start, COUNT(*) AS observations, COUNT(DISTINCT name) AS vehicles,
      CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE) / NULLIF(COUNT(TRY_CAST(speed AS DECIMAL(18,9))), 0) AS mean_speed
    FROM w GROUP BY 1, 2"""
)


def distinct_vehicles_per_link_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Different vehicles seen on each link in each hour."""
    return links.distinct_vehicles_per_link_hour(_on_road_named(spark, folder))


DISTINCT_VEHICLES_PER_LINK_HOUR_SQL = with_decoded(
    f"""SELECT link, substr("time", 1, 13) || ':00:00' AS hour, COUNT(DISTINCT name) AS vehicles
    FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' AND name IS NOT NULL AND {_EXACT_TIME}
    GROUP BY 1, 2"""
)


def heavy_hitter_links(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Links carrying at least ``share`` of all on-road observations."""
    return links.heavy_hitter_links(on_road(decoded_log(spark, folder, keep=())), share)


HEAVY_HITTER_LINKS_SQL = with_decoded(
    """, c AS (SELECT link, COUNT(*) AS observations FROM decoded WHERE link IS NOT NULL AND link <> 'trip_end' GROUP BY link)
    SELECT link, observations FROM c WHERE observations >= 0.05 * (SELECT SUM(observations) FROM c)"""
)


def link_congestion_index(spark: SparkSession, folder: str, start_time: str = DEFAULT_START_TIME,
                          end_time: str = DEFAULT_END_TIME) -> DataFrame:
    """How far below free-flow speed each network link runs over a time range."""
    return links.link_congestion_index(
        log_link_stats(spark, folder), read_table(spark, folder, "road_links"), start_time, end_time
    )


LINK_CONGESTION_INDEX_SQL = with_decoded(
    """, s AS (SELECT link, COUNT(*) AS instants, AVG(avg_speed) AS mean_of_means FROM stats
           WHERE "time" BETWEEN '2026-03-02 07:00:00' AND '2026-03-02 08:59:59' AND avg_speed IS NOT NULL GROUP BY link)
    SELECT link, instants, mean_of_means, free_flow_speed, mean_of_means / free_flow_speed AS speed_ratio
    FROM s JOIN road_links USING (link)""",
    stats=True,
)


def link_speed_forecast(spark: SparkSession, folder: str, split_at: str = "2026-03-02 08:30:00") -> DataFrame:
    """Forecast every link's next five-minute mean speed from its recent history (from ``split_at`` on)."""
    shared_work_root(spark)
    windows = links.link_window_stats(_on_road_named(spark, folder))
    return models.link_speed_forecast(windows.select("link", "window_start", "mean_speed"), split_at)


def link_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Group links whose hourly speed profiles look alike."""
    shared_work_root(spark)
    hourly = links.link_hourly_profile(on_road(decoded_log(spark, folder, keep=())))
    return models.link_profile_clusters(hourly.select("link", "hour", "mean_speed"), k)

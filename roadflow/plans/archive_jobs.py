"""Jobs that store the archived topic: tables by date, totals for range questions, and one clean history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.events import decode_events
from roadflow.operators import repairs
from roadflow.operators.links import fastest_links, least_used_links
from roadflow.plans.common import ARCHIVED_POSITIONS_SQL, with_decoded
from roadflow.session import fresh_run_folder
from roadflow.sources.tables import read_table
from roadflow.sources.topic import TopicSource
from roadflow.streaming import dated, totals
from roadflow.streaming.service import position_stream

# A night across the end of February.
START, END = "2026-02-28 22:00:00", "2026-03-01 01:59:59"


def raw_history_by_date(spark: SparkSession, folder: str, start_time: str = START, end_time: str = END) -> DataFrame:
    """Store every archived message by event date, then read those of a time range."""
    path = fresh_run_folder(spark, "history") + "/positions"
    dated.append_history(spark, read_table(spark, folder, "position_archive"), path)
    return dated.history_in_range(spark, path, start_time, end_time)


def link_stats_range_snapshot(spark: SparkSession, folder: str, start_time: str = START, end_time: str = END) -> DataFrame:
    """Store link statistics of the archive by date, then ask them for the least used and the fastest links."""
    path = fresh_run_folder(spark, "snapshot") + "/link_stats"
    dated.write_link_stats(decode_events(read_table(spark, folder, "position_archive"), keep=()), path)
    stats = dated.link_stats_in_range(spark, path, start_time, end_time)
    answers = {
        "least_used": least_used_links(stats, start_time, end_time).withColumnRenamed("total_vehicles", "value"),
        "fastest": fastest_links(stats, start_time, end_time).withColumnRenamed("max_avg_speed", "value"),
    }
    least, fastest = (
        found.select(F.lit(question).alias("question"), F.col("value").cast("double").alias("value"), "links")
        for question, found in answers.items()
    )
    return least.unionByName(fastest)


def maintain_range_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archive into totals by minute, hour and day, from which range questions are answered."""
    root = fresh_run_folder(spark, "range-totals")
    totals.start_totals(position_stream(spark, TopicSource.landed(folder, "position_archive")), root).awaitTermination()
    return totals.read_totals(spark, root)


def write_clean_history(messages: DataFrame, road_links: DataFrame, root: str) -> DataFrame:
    """Write the tables ``history`` and ``unusable`` under the new folder ``root`` and return the history.

    Messages are parsed once, into a table from which both are made.
    """
    spark = messages.sparkSession
    repaired = repairs.repaired_messages(messages, road_links)
    repaired.write.partitionBy("problem").parquet(f"{root}/messages")
    stored = spark.read.schema(repaired.schema).parquet(f"{root}/messages")
    is_usable = F.col("problem") == repairs.USABLE
    stored.where(~is_usable).select(*repairs.PLACE, "problem", "value").write.parquet(f"{root}/unusable")
    repairs.merged_copies(stored.where(is_usable)).write.parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def clean_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """One clean history from the archive and the current topic: repaired, without copies, unusable messages set aside."""
    logs = [read_table(spark, folder, table).select(F.lit(log).alias("log"), "partition", "offset", "value")
            for log, table in enumerate(("position_archive", "position_log"))]
    return write_clean_history(logs[0].unionAll(logs[1]), read_table(spark, folder, "road_links"), fresh_run_folder(spark, "clean-history"))


def _of_archive(sql: str) -> str:
    return sql.replace("FROM position_log", "FROM position_archive")


RAW_HISTORY_BY_DATE_SQL = _of_archive(with_decoded(
    f"""SELECT CASE WHEN regexp_full_match("time"[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST("time"[:10] AS DATE) END AS event_date,
      "partition", "offset", name, origin, destination, "time", link, "position", spacing, speed
    FROM decoded WHERE "time" BETWEEN '{START}' AND '{END}'"""
))

LINK_STATS_RANGE_SNAPSHOT_SQL = _of_archive(with_decoded(
    f""", per_link AS (
      SELECT link, CAST(SUM(num_vehicles) AS DOUBLE) AS total, MAX(avg_speed) AS peak
      FROM stats WHERE "time" BETWEEN '{START}' AND '{END}' GROUP BY link)
    SELECT 'least_used' AS question, total AS value, string_agg(link, ', ' ORDER BY link) AS links
    FROM per_link WHERE total = (SELECT MIN(total) FROM per_link) GROUP BY total
    UNION ALL
    SELECT 'fastest', peak, string_agg(link, ', ' ORDER BY link)
    FROM per_link WHERE peak = (SELECT MAX(peak) FROM per_link) GROUP BY peak""",
    stats=True,
))

MAINTAIN_RANGE_TOTALS_SQL = _of_archive(with_decoded(
    """, levels AS (SELECT unnest(['minute', 'hour', 'day']) AS level, unnest([16, 13, 10]) AS size)
    SELECT level, "time"[:size] AS period, 'link' AS kind, link AS subject, CAST(SUM(num_vehicles) AS BIGINT) AS observations, MAX(avg_speed) AS value
    FROM stats, levels WHERE "time" IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT level, "time"[:size], 'vehicle', name, COUNT(*), COALESCE(CAST(SUM(TRY_CAST(speed AS DECIMAL(18,9))) AS DOUBLE), 0.0)
    FROM decoded, levels WHERE "time" IS NOT NULL GROUP BY level, "time"[:size], name""",
    stats=True,
))

CLEAN_POSITION_HISTORY_SQL = with_decoded(
    f""", {ARCHIVED_POSITIONS_SQL},
    logs AS (SELECT 0 AS log, * FROM archived_decoded UNION ALL SELECT 1, * FROM decoded),
    stamped AS (SELECT *, CASE WHEN regexp_full_match("time", '(\\d{{4}}-\\d\\d-\\d\\d|\\d\\d/\\d\\d/\\d{{4}})[ T]\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?') THEN replace("time"[:19], 'T', ' ') END AS s FROM logs),
    timed AS (SELECT *, COALESCE(
        try_strptime(s, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']),
        try_strptime(CASE WHEN s[5:10] = '-02-29' THEN replace(s, '-02-29', '-02-28') WHEN s[:6] = '29/02/' THEN '28' || s[3:] END,
                     ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']) + INTERVAL 1 DAY) AS t FROM stamped),
    places AS (SELECT link FROM road_links UNION SELECT 'trip_end'),
    placed AS (SELECT timed.* EXCLUDE (link), COALESCE(
        (SELECT MIN(p.link) FROM places p WHERE p.link = trim(timed.link)),
        (SELECT MIN(p.link) FROM places p WHERE lower(p.link) = lower(trim(timed.link)))) AS link FROM timed),
    finite AS (SELECT log, "partition", "offset", name, strftime(t, '%Y-%m-%d %H:%M:%S') AS "time", origin, destination, link,
        CASE WHEN isfinite("position") THEN "position" END AS "position", CASE WHEN isfinite(spacing) THEN spacing END AS spacing,
        CASE WHEN isfinite(speed) THEN speed END AS speed
      FROM placed WHERE name IS NOT NULL AND t IS NOT NULL AND link IS NOT NULL)
    SELECT name, "time", origin, destination, link, "position", spacing, speed, COUNT(*) OVER (PARTITION BY name, "time") AS messages
    FROM finite QUALIFY ROW_NUMBER() OVER (PARTITION BY name, "time" ORDER BY
      (origin IS NULL)::INT + (destination IS NULL)::INT + ("position" IS NULL)::INT + (spacing IS NULL)::INT + (speed IS NULL)::INT,
      log, "partition", "offset") = 1"""
)

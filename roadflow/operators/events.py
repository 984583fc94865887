"""Transforms between the topic record, positions and trajectory rows.

Every function takes and returns a DataFrame and works the same on batch and
streaming input, so one definition serves the backfill job, the stream
processor and the range queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_frame, encode_position
from roadflow.schemas import POSITION_FIELDS, TICK_SECONDS, TRIP_END, WAITING
from roadflow.functions.timetext import stamp


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per topic record: the kept record columns plus the eight decoded fields.

    Malformed, empty and null payloads give all-null fields; nothing is dropped.
    """
    return decode_frame(messages, "value", keep)


def decode_text_events(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode payload text (one JSON document per row), e.g. lines read from files, after the kept columns."""
    return decode_frame(lines, column, keep, is_text=True)


def on_road(positions: DataFrame) -> DataFrame:
    """Events on a road link: drop null links and exactly ``trip_end``, keep time, link, speed.

    The comparison is exact, so ``TRIP_END`` or `` trip_end`` stay.
    """
    return positions.where(F.col("link") != F.lit(TRIP_END)).select("time", "link", "speed")


def in_time_range(df: DataFrame, start_time: str, end_time: str, column: str = "time") -> DataFrame:
    """Rows whose time text lies between the bounds, both inclusive, compared as text.

    Null times never match; a start after the end matches nothing.
    """
    return df.where(F.col(column).between(F.lit(start_time), F.lit(end_time)))


def simulation_horizon(trajectory: DataFrame) -> DataFrame:
    """One row: the largest ``t`` over all rows (null for an empty table)."""
    return trajectory.agg(F.max("t").cast("long").alias("horizon"))


def sample_ticks(trajectory: DataFrame, step: int = TICK_SECONDS) -> DataFrame:
    """Rows the producer publishes: ``0 <= t < horizon`` and ``t % step == 0``.

    The horizon is a scalar subquery: one aggregate over the table, evaluated
    once and used as a constant by the filter.
    """
    horizon = trajectory.agg(F.max("t")).scalar()
    t = F.col("t")
    return trajectory.where((t >= 0) & (t < horizon) & (F.pmod(t, F.lit(step)) == 0))


def drop_waiting(trajectory: DataFrame) -> DataFrame:
    """Drop platoons still waiting at their origin; a null link is kept."""
    return trajectory.where(~F.col("link").eqNullSafe(F.lit(WAITING)))


def to_positions(trajectory: DataFrame, start: str) -> DataFrame:
    """Rename trajectory columns to the event schema and stamp wall-clock time."""
    return trajectory.select(
        F.col("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        stamp(start, "t").alias("time"),
        F.col("link"),
        F.col("x").alias("position"),
        F.col("s").alias("spacing"),
        F.col("v").alias("speed"),
    )


def position_events(trajectory: DataFrame, start: str) -> DataFrame:
    """Trajectory rows as position events: waiting rows dropped, time stamped, ``dn`` gone."""
    return to_positions(drop_waiting(trajectory), start)


def encode_events(positions: DataFrame) -> DataFrame:
    """Carry the eight fields and add ``value``, their JSON payload with nulls kept."""
    return positions.select(*POSITION_FIELDS, encode_position().alias("value"))


def publish_positions(trajectory: DataFrame, start: str, step: int = TICK_SECONDS) -> DataFrame:
    """Everything the producer sends for a trajectory: sampled, filtered, stamped, encoded."""
    return encode_events(position_events(sample_ticks(trajectory, step), start))


def as_topic_records(encoded: DataFrame, topic: str) -> DataFrame:
    """Keyless topic records (``key``, ``value`` bytes, ``topic``) ready for a sink."""
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def payload_bytes(value: Column) -> Column:
    """Length of a binary payload in bytes, 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")

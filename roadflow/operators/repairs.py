"""One clean position history from several logs: repair what can be repaired, merge copies, set the rest aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.codec import decode_frame
from roadflow.functions.timetext import is_exact_time
from roadflow.schemas import DOUBLE_FIELDS, POSITION_FIELDS, TRIP_END

# A date, year first or day first, then a space or T, and a time of day whose decimal fraction is dropped.
LOOSE_TIME = r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{2})/(\d{2})/(\d{4}))[ T](\d{2}:\d{2}:\d{2})(?:\.\d+)?\z"
USABLE = "usable"
PLACE = ("log", "partition", "offset")


def repaired_time(time: Column | str) -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss``, or null if it isn't real.

    Some clocks expect a leap day in every year: their 29 February means 1 March.
    """
    part = lambda group: F.regexp_extract(time, LOOSE_TIME, group)
    date = F.concat_ws("-", F.concat(part(1), part(6)), F.concat(part(2), part(5)), F.concat(part(3), part(4)))
    no_leap_day = date.endswith("-02-29") & date.try_cast("date").isNull()
    text = F.concat(F.when(no_leap_day, F.concat(F.substring(date, 1, 4), F.lit("-03-01"))).otherwise(date), F.lit(" "), part(7))
    return F.when(is_exact_time(text), text)


def with_known_links(positions: DataFrame, road_links: DataFrame) -> DataFrame:
    """Positions whose link has the network's spelling, or that of the trip's end; null where it is neither.

    Spaces around it and its case don't matter. Of several spellings that differ in case only, the one
    written in the message counts, else the smallest.
    """
    places = road_links.select("link").unionAll(road_links.sparkSession.range(1).select(F.lit(TRIP_END))).where(F.col("link").isNotNull())
    spellings = places.groupBy(F.lower("link").alias("_key")).agg(F.collect_set("link").alias("_spellings"))
    written = F.trim("link")
    link = F.when(F.array_contains("_spellings", written), written).otherwise(F.array_min("_spellings"))
    return positions.withColumn("_key", F.lower(written)).join(spellings, "_key", "left").withColumn("link", link).drop("_key", "_spellings")


def repaired_messages(messages: DataFrame, road_links: DataFrame) -> DataFrame:
    """Every message once, decoded and repaired, with ``problem``: ``usable``, or what it lacks.

    ``messages`` has ``log, partition, offset`` and the payload ``value``, which only unusable messages keep.
    """
    decoded = decode_frame(messages, "value", keep=(*PLACE, "value"))
    finite = {n: F.when(~F.isnan(n) & (F.abs(n) != float("inf")), F.col(n)) for n in DOUBLE_FIELDS}
    repaired = with_known_links(decoded.withColumns({"time": repaired_time("time"), **finite}), road_links)
    problem = F.when(F.col("name").isNull(), "no name").when(F.col("time").isNull(), "no real time").when(
        F.col("link").isNull(), "unknown link").otherwise(USABLE)
    return repaired.withColumn("problem", problem).withColumn("value", F.when(F.col("problem") != USABLE, F.col("value")))


def merged_copies(usable: DataFrame) -> DataFrame:
    """One row for each vehicle and instant: the most complete message, and how many there are.

    Of equally complete ones the first by log, partition and offset counts.
    """
    fields = [n for n in POSITION_FIELDS if n not in ("name", "time")]
    nulls = sum((F.col(n).isNull().cast("int") for n in fields), F.lit(0))
    best = F.min_by(F.struct(*fields), F.struct(nulls, *PLACE))
    return usable.groupBy("name", "time").agg(best.alias("best"), F.count("*").alias("messages")).select("name", "time", "best.*", "messages")

"""Wall-clock time strings as column expressions.

Message times are zoneless ``yyyy-MM-dd HH:mm:ss`` text. Fixed-width text sorts
chronologically, so range filters compare strings as the stored statistics do;
arithmetic goes through ``TIMESTAMP_NTZ`` so the session time zone never shifts
a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schemas import LOCAL_UTC_OFFSET_SECONDS, TIME_FORMAT, TIME_PATTERN

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exact_time(c: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` with real calendar values."""
    c = _col(c)
    return F.coalesce(c.rlike(TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def wall_clock(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` of an exact time text; null for any other text."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def wall_clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of an exact wall-clock text, else null."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), wall_clock(c))


def local_text_to_epoch_seconds(c: Column | str) -> Column:
    """UTC epoch seconds of a local wall-clock text (local runs ahead of UTC)."""
    return wall_clock_seconds(c) - F.lit(LOCAL_UTC_OFFSET_SECONDS)


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds of a ``TIMESTAMP`` instant (time-zone free)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def hour_of_instant(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour, as ``TIMESTAMP``."""
    micros = F.unix_micros(_col(ts))
    hour_micros = micros - F.pmod(micros, F.lit(3_600_000_000))
    return F.timestamp_micros(hour_micros)


def format_wall_clock(ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a ``TIMESTAMP_NTZ``."""
    return F.date_format(ntz, TIME_FORMAT)


def stamp(start_ntz_text: str, seconds: Column | str) -> Column:
    """Text of the wall-clock instant ``seconds`` after the zoneless start."""
    start = F.lit(start_ntz_text).cast("timestamp_ntz")
    return format_wall_clock(F.timestamp_add("SECOND", _col(seconds), start))


def hour_bucket(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:00:00`` from the first 13 characters of a time text."""
    return F.concat(F.substring(_col(c), 1, 13), F.lit(":00:00"))


def window_start_text(c: Column | str, width_seconds: int) -> Column:
    """Time text truncated down to a multiple of ``width_seconds`` since midnight."""
    c = _col(c)
    secs = (
        F.substring(c, 12, 2).cast("int") * 3600
        + F.substring(c, 15, 2).cast("int") * 60
        + F.substring(c, 18, 2).cast("int")
    )
    w = secs - F.pmod(secs, F.lit(width_seconds))
    hh = F.lpad((w / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((w % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((w % 60).cast("string"), 2, "0")
    return F.concat(F.substring(c, 1, 11), hh, F.lit(":"), mm, F.lit(":"), ss)

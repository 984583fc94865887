"""Plain-Python statements of message rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re
from datetime import datetime

FIELDS = ("name", "origin", "destination", "time", "link", "position", "spacing", "speed")
STRING_FIELDS = FIELDS[:5]
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _reject_constant(token):
    raise ValueError(token)


def standard_object(value: bytes | None):
    """The payload as a dict when it is valid UTF-8 holding one standard JSON object, else None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def problem(value: bytes | None) -> str:
    if value is None:
        return "null_value"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    obj = standard_object(value)
    if obj is None:
        return "not_object"
    if any(f not in obj for f in FIELDS):
        return "missing_field"
    for f in FIELDS:
        v = obj[f]
        if v is None:
            continue
        if f in STRING_FIELDS and not isinstance(v, str):
            return "bad_type"
        if f not in STRING_FIELDS and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_type"
    t = obj["time"]
    if not isinstance(t, str) or not TIME_RE.fullmatch(t):
        return "off_format_time"
    try:
        datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "off_format_time"
    return "ok"

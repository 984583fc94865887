"""Message payload codec as column expressions.

Decoding follows the stream processor's rules: the payload bytes are read as
UTF-8 text and parsed leniently against the fixed eight-field schema. Anything
that is not one JSON object becomes a row of nulls; a field of the wrong type
becomes null while the other fields survive.

Encoding writes every field, nulls included, and writes non-finite doubles as
the bare tokens ``NaN``, ``Infinity`` and ``-Infinity`` (as Python's ``json``
module does), so that decoding returns the values bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadflow.schemas import DOUBLE_FIELDS, POSITION_FIELDS, POSITION_SCHEMA


def payload_text(value: Column) -> Column:
    """Payload bytes as text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def in_array(text: Column) -> Column:
    """A payload's text as the first of two array elements, the second one null.

    Spark's JSON readers stop after the first value, whatever follows. Read this
    way, text after the payload's object breaks the array or changes its length.
    """
    return F.concat(F.lit("["), text, F.lit(",null]"))


def only_element(array: Column) -> Column:
    """The value of a payload read through ``in_array``; null unless it held exactly one."""
    return F.when(F.size(array) == 2, F.get(array, F.lit(0)))


def number_literal(value: Column, text: Column, name: str) -> Column:
    """A member's text, where it is a bare number as the payload writes it (``7.10``, ``1e5``).

    The JSON readers return such numbers in their own notation (``7.1``, ``100000.0``);
    only values in that notation are looked up in the payload. Every such value is ``0`` or has
    a point, which is far cheaper to see than the pattern.
    """
    maybe_number = (value == F.lit("0")) | value.contains(".")
    written = F.regexp_extract(text, "[\"']" + name + "[\"']\\s*:\\s*(-?[0-9][0-9.eE+-]*)", 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(maybe_number & value.rlike(r"^(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)\z") & same, written).otherwise(value)


def _parse(text: Column) -> Column:
    return F.from_json(in_array(text), ArrayType(POSITION_SCHEMA))


def _fields(text: Column, parsed: Column) -> list[Column]:
    """The eight fields of a parsed payload.

    Spark's JSON reader accepts single quotes and the bare ``NaN`` token, and
    nulls a quoted number in a double field. It would also read a quoted
    ``"NaN"`` or ``"Infinity"`` as a double; a quoted value is text, so those
    become null here. That check only runs on non-finite results.
    """
    fields = []
    for name in POSITION_FIELDS:
        c = parsed.getField(name)
        if name in DOUBLE_FIELDS:
            quoted = text.rlike("[\"']" + name + "[\"']\\s*:\\s*[\"']")
            c = F.when(_non_finite(c) & quoted, F.lit(None).cast("double")).otherwise(c)
        else:
            c = number_literal(c, text, name)
        fields.append(c.alias(name))
    return fields


def decode_payload(value: Column, is_text: bool = False) -> Column:
    """Decode a payload to the eight-field position struct.

    ``value`` is the binary topic value, or text when ``is_text`` is set.
    """
    text = value if is_text else payload_text(value)
    return F.struct(*_fields(text, only_element(_parse(text))))


def decode_frame(df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), is_text: bool = False) -> DataFrame:
    """``keep`` columns plus the eight decoded fields, parsing each payload exactly once.

    The parsed struct leaves a generator with one row for each payload. Filters on
    decoded fields stay above it; below, they would parse the payload for themselves.
    """
    text = F.col(value) if is_text else payload_text(F.col(value))
    staged = (
        df.select(*keep, text.alias("_payload"))
        .select(*keep, "_payload", _parse(F.col("_payload")).alias("_parsed"))
        .select(*keep, "_payload", F.explode(F.array(only_element(F.col("_parsed")))).alias("_parsed"))
    )
    return staged.select(*keep, *_fields(F.col("_payload"), F.col("_parsed")))


# Spark's JSON writer quotes non-finite doubles ("NaN"); a quoted value would
# decode as text, so the members of the three double fields are unquoted.
_QUOTED_NON_FINITE = '"(' + "|".join(DOUBLE_FIELDS) + ')":"(NaN|Infinity|-Infinity)"'


def encode_position(*cols: Column) -> Column:
    """JSON object text holding exactly the eight position fields, nulls kept.

    ``cols`` default to the columns of the same names. Inside Spark's JSON
    output every quote within a string value is escaped, so the fix-up pattern
    can only match a double member itself.
    """
    if not cols:
        cols = tuple(F.col(n) for n in POSITION_FIELDS)
    body = F.struct(*[c.alias(n) for n, c in zip(POSITION_FIELDS, cols)])
    text = F.to_json(body, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_NON_FINITE, '"$1":$2')

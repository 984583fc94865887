"""Payload decoding and encoding edge cases."""

import math

import pytest

from pyspark.sql import functions as F

from roadflow.functions.codec import decode_payload, encode_position
from roadflow.operators.events import decode_events
from roadflow.plans.trajectory_jobs import message_roundtrip_check
from roadflow.schemas import POSITION_FIELDS, TRAJECTORY_SCHEMA

# Made-up payloads for the test, including deliberately broken ones.
PAYLOADS = [
    b'{"name":7,"link":"L","speed":30}',
    b'{"name":"a","link":"L","speed":"fast"}',
    b'{"name":"a","link":"L","speed":"30"}',
    b'{"name":"a","link":"L","speed":NaN}',
    b'{"name":"a","link":"L","speed":"NaN"}',
    b'{"name":"a","speed":1.5,"dn":5}',
    b"not json",
    b'[{"name":"a"}]',
    b"",
    None,
    b"{'name': 'a', 'link': 'L', 'speed': 2.5}",
    b'{"name": "a", "link": "L", "spe',
    b'{"name": "\xff\xfeab", "link": "L"}',
    b'{"Link": "x", "link": " L", "name": "\xc3\xa9"}',
]


def _decode(spark, payloads):
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset long, value binary")
    return {r["offset"]: r for r in decode_events(df).collect()}


def test_lenient_decoding_rules(spark):
    d = _decode(spark, PAYLOADS)
    assert d[0]["name"] == "7" and d[0]["speed"] == 30.0 and d[0]["link"] == "L"
    assert d[1]["speed"] is None and d[1]["name"] == "a" and d[1]["link"] == "L"
    assert d[2]["speed"] is None
    assert math.isnan(d[3]["speed"])
    assert d[4]["speed"] is None, "a quoted NaN is text, not a number"
    assert d[5]["link"] is None and d[5]["speed"] == 1.5
    for i in (6, 7, 8, 9, 11, 12):
        assert all(d[i][f] is None for f in POSITION_FIELDS), i
    assert d[10]["name"] == "a" and d[10]["speed"] == 2.5
    assert d[13]["link"] == " L" and d[13]["name"] == "é"


def test_one_row_per_record(spark):
    assert len(_decode(spark, PAYLOADS)) == len(PAYLOADS)


def test_encode_then_decode_is_exact(spark):
    rows = [
        ("a", "O", "D", "2026-03-02 06:00:00", "L1", 0.1, -1.0, 1e-7),
        (None, None, None, None, None, None, None, None),
        ('q"uo\\te', "é", "☃", "t", 'x":"NaN', float("nan"), float("inf"), float("-inf")),
        ("n", "o", "d", "t", "l", 5e-324, 1.7976931348623157e308, -0.0),
    ]
    schema = ", ".join(f"{n} {'double' if n in ('position', 'spacing', 'speed') else 'string'}" for n in POSITION_FIELDS)
    df = spark.createDataFrame(rows, schema)
    enc = df.select("*", encode_position().alias("value"))
    back = enc.select(*POSITION_FIELDS, decode_payload(F.col("value"), is_text=True).alias("d"))
    for r in back.collect():
        for f in POSITION_FIELDS:
            a, b = r[f], r["d"][f]
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b and (not isinstance(a, float) or math.copysign(1, a) == math.copysign(1, b)), (f, a, b)


def test_encoded_nulls_are_written(spark):
    df = spark.createDataFrame([(None,) * 8], ", ".join(f"{n} string" for n in POSITION_FIELDS[:5]) + ", position double, spacing double, speed double")
    text = df.select(encode_position().alias("v")).first()["v"]
    for f in POSITION_FIELDS:
        assert f'"{f}":null' in text


def test_round_trip_check_counts_what_comes_back_changed(spark, scratch):
    # Made-up export: the bytes of one name are no text on purpose, so they come back as the replacement character.
    rows = [(b"a", None, -0.0), (b"a", None, -0.0), (b"\xff", "L", 1.5), (b"\xff", "L", 1.5), ("�".encode(), "L", 1.5), (None, "L", math.nan)]
    made = spark.createDataFrame(rows, "name binary, link string, v double").select(
        F.col("name").cast("string"), F.lit(None).cast("double").alias("dn"), F.lit("1").alias("orig"), F.lit("2").alias("dest"),
        F.lit(5).cast("bigint").alias("t"), "link", F.lit(0.0).alias("x"), F.lit(-1.0).alias("s"), "v")
    made.select(*[F.col(f.name).cast(f.dataType) for f in TRAJECTORY_SCHEMA]).write.parquet(f"{scratch}/trajectory.parquet")
    assert tuple(message_roundtrip_check(spark, scratch).first()) == (6, 4)
    made.where("false").select(*[F.col(f.name).cast(f.dataType) for f in TRAJECTORY_SCHEMA]).write.mode("overwrite").parquet(f"{scratch}/trajectory.parquet")
    assert tuple(message_roundtrip_check(spark, scratch).first()) == (0, 0)

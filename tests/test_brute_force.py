"""Jobs without DuckDB SQL, checked against plain-Python statements of their rules."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from roadflow.plans import topic_jobs, trajectory_jobs
from tests.brute import FIELDS, problem, standard_object


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_message_quality_classes(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    values = pq.read_table(f"{folder}/position_log.parquet").column("value").to_pylist()
    expected = collections.Counter(problem(v) for v in values)
    got = {r["problem"]: r["messages"] for r in topic_jobs.message_quality_report(spark, folder).collect()}
    assert got == dict(expected)


def test_inspect_messages(spark, sf001):
    t = pq.read_table(f"{sf001}/position_log.parquet").to_pylist()
    got = {(r["partition"], r["offset"]): r for r in topic_jobs.inspect_messages(spark, sf001).collect()}
    for row in t:
        obj = standard_object(row["value"])
        g = got[(row["partition"], row["offset"])]
        assert g["valid"] == (obj is not None)
        if obj is not None:
            assert g["members"] == ",".join(sorted(obj))
            kind = "absent" if "speed" not in obj else (
                "null" if obj["speed"] is None else "string" if isinstance(obj["speed"], str) else "number")
            assert g["speed_kind"] == kind


def test_duplicate_messages(spark, sf001):
    t = pq.read_table(f"{sf001}/position_log.parquet").to_pylist()
    groups = collections.defaultdict(list)
    for row in t:
        if row["value"] is not None:
            groups[row["value"]].append(row)
    expected = {min((r["partition"], r["offset"]) for r in rows): len(rows) for rows in groups.values() if len(rows) > 1}
    got = {(r["first_partition"], r["first_offset"]): r["copies"] for r in topic_jobs.duplicate_messages(spark, sf001).collect()}
    assert got == expected


def test_csv_and_codec_round_trips(spark, odd):
    traj = trajectory_jobs._trajectory(spark, odd)
    back = trajectory_jobs.trajectory_csv_roundtrip(spark, odd)
    assert traj.exceptAll(back).count() == 0 and back.exceptAll(traj).count() == 0
    assert trajectory_jobs.message_roundtrip_check(spark, odd).first()["mismatched"] == 0


def test_fields_constant():
    assert len(FIELDS) == 8

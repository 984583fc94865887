"""Nearest vectors and chat transcripts against brute force, on tables and on rows made up for the test."""

import numpy as np
import pytest

from roadflow.llm import nearest_vectors as module
from roadflow.llm.conversations import render_conversations
from roadflow.llm.table_jobs import nearest_embeddings
from roadflow.llm.nearest_vectors import nearest_vectors


def brute_force(ids, vectors, nearest):
    for i in (i for i in range(len(ids)) if ids[i] % 20 == 0):
        scores = vectors.astype(float) @ vectors[i].astype(float)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:nearest]
        yield int(ids[i]), [int(ids[j]) for j in order]


def test_recall_on_the_embeddings(spark, sf01, monkeypatch):
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(module, "QUERY_BLOCK", 10)
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    expected = dict(brute_force(np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], np.float32), 20))
    got = {}
    for row in sorted(nearest_embeddings(spark, sf01).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(got[row["query_id"]])
    assert got.keys() == expected.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len(set(got[q]) & set(expected[q])) / 20 for q in expected]) > 0.99


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0, 1.0]), (1, [2.0, 0.0, 0.0]), (3, [1.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0]), (4, None), (5, [0.0] * 3), (6, [None, 1.0, 1.0]),
            (7, [float("nan"), 1.0, 1.0]), (8, [float("inf"), 1.0, 1.0]), (9, [1.0]), (None, [1.0] * 3), (20, [-1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_vectors(df, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 20, -1.0), (20, 1, 0, -1.0), (20, 2, 2, -1.0), (20, 3, 3, -1.0), (20, 4, 1, -2.0)]
    assert nearest_vectors(df.where("false"), lambda i: i % 20 == 0).count() == 0


def test_repeated_rows_are_candidates_of_their_own(spark):
    """A query's own row isn't, but a copy of it is."""
    rows = [(20, [1.0, 0.0])] * 3 + [(7, [0.5, 1.0])] * 25 + [(i, [0.25, float(i)]) for i in range(100, 110)] + [(20, [3.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = [tuple(r) for r in nearest_vectors(df, lambda i: i == 20, nearest=30).orderBy("rank").collect()]
    expected = [(20, 3.0), (20, 1.0), (20, 1.0)] + [(7, 0.5)] * 25 + [(100, 0.25), (101, 0.25)]
    assert got == [(20, i + 1, vec_id, score) for i, (vec_id, score) in enumerate(expected)]


def maximal(rows):
    logs = {}
    for conv, turn, role, text in rows:
        logs.setdefault(conv, []).append((turn, role, text))
    key = lambda x: tuple((v is not None, v) for v in x)
    plain = {c: [x[1:] for x in sorted(turns, key=key)] for c, turns in logs.items()}
    order = sorted(plain, key=lambda c: (c is None, c))
    for c in order:
        longer = any(len(o) > len(plain[c]) and o[:len(plain[c])] == plain[c] for o in plain.values())
        if not longer and not any(plain[o] == plain[c] for o in order[:order.index(c)]):
            yield c, len(plain[c])


@pytest.mark.parametrize("case", ["made up", "logged"])
def test_only_maximal_conversations_are_rendered(spark, sf01, case):
    if case == "logged":
        df = spark.read.parquet(f"{sf01}/conversations.parquet")
    else:  # made-up turns: snapshots, equal logs, nulls and repeated rows
        talk = [("user", "hi"), ("assistant", "yes?"), ("user", None), (None, "end")]
        rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1), (None, 3)) for t in range(n)]
        rows += [(5, 0, "user", "hi"), (5, 0, "user", "hi"), (6, None, "user", "hi"), (7, 0, "assistant", "hi")]
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = sorted(map(str, maximal([(r["conv_id"], r["turn"], r["role"], r["text"]) for r in df.collect()])))
    rows = render_conversations(df).collect()
    assert sorted(str((r["conv_id"], r["n_turns"])) for r in rows) == expected
    if case == "made up":
        assert {r["conv_id"]: r["text"] for r in rows}[2] == (
            "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes?<|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nend<|im_end|>\n")
        assert render_conversations(df.where("false")).count() == 0

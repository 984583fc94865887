"""Vector codes against plain assignment and averaging, and vectors that take no part."""

import math
from hashlib import sha256

import numpy as np
import pytest

from roadflow.llm import vector_codes as module
from roadflow.llm.table_jobs import compressed_embeddings
from roadflow.llm.vector_codes import encode_vectors, entry_distances, learn_codebooks, whole_vectors


def expected(rows):
    rows = sorted((r for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])), key=lambda r: r["vec_id"])
    parts = np.floor(4096 * np.array([r["embedding"] for r in rows], float)).astype(int).reshape(len(rows), 8, -1)
    entries = parts[:16].transpose(1, 0, 2).copy()
    distances = lambda: ((parts[:, :, None] - entries[None]) ** 2).sum(-1)
    for _ in range(6):
        nearest = distances().argmin(2)
        for p in range(8):
            for e in set(nearest[:, p]):
                own = parts[nearest[:, p] == e, p]
                entries[p, e] = own.sum(0) // len(own)
    codes, errors, labels = distances().argmin(2), distances().min(2).sum(1), {}
    for row, error in zip(rows, errors):
        labels[row["label"]] = labels.get(row["label"], 0) + int(error)
    digest = sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return [(r["vec_id"], "".join(f"{c:02x}" for c in code), int(e), labels[r["label"]], digest) for r, code, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("case", ["made up", "few", "embeddings"])
def test_codes_equal_plain_clustering(spark, sf01, tmp_path, monkeypatch, case):
    monkeypatch.setattr(module, "WALK", 70)
    folder = sf01 if case == "embeddings" else str(tmp_path)
    if case != "embeddings":  # few different components, so that parts share beginnings and distances tie
        values = np.random.default_rng(1).integers(-2, 3, (5 if case == "few" else 400, 16)) / 4
        rows = [(i, v.tolist(), None if i % 3 else i % 2) for i, v in enumerate(values)] + [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] + [0.0] * 15, 1), (-4, [], 1)]
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    got = compressed_embeddings(spark, folder).collect()
    assert sorted(map(tuple, got)) == expected(spark.read.parquet(f"{folder}/embeddings.parquet").collect())


def test_distances_of_a_walk():
    parts = np.unique(np.random.default_rng(2).integers(-3, 4, (500, 5)), axis=0)
    entries = np.random.default_rng(3).integers(-3, 4, (16, 5))
    plain = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    nearest, errors = entry_distances(parts, entries)
    assert (nearest == plain.argmin(1)).all() and (errors == plain.min(1)).all()


def test_odd_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0], "n"), (1, [1.0, 2.0, 3.0], "a"), (1, [1.0, 2.0, 3.0], "a"), (2, [1.0], "short"), (3, [1e30, 0.0, 0.0], "far")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, `error` string")
    vectors = whole_vectors(df, "vec_id", "embedding", 2)
    got = encode_vectors(vectors, learn_codebooks(vectors, parts=2)).collect()
    assert sorted(r["row"]["error"] for r in got) == ["a", "a", "far", "n"] and {r["error"] for r in got} == {0}
    none = whole_vectors(df.where("false"), "vec_id", "embedding", 2)
    assert encode_vectors(none, learn_codebooks(none, parts=2)).count() == 0

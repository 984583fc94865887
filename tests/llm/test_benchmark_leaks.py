"""Benchmark leaks against a comparison of every stretch, on documents and on texts made up for the test."""

import random

import numpy as np

from roadflow.llm import benchmark_leaks
from roadflow.llm.benchmark_leaks import Family, find_benchmark_leaks


def test_index_finds_every_fingerprint_within_the_radius():
    pick = np.random.default_rng(1)
    prints = pick.integers(0, 1 << 64, 300, dtype=np.uint64)
    others = prints[pick.integers(0, 300, 4000)].copy()
    for _ in range(9):
        others ^= np.uint64(1) << pick.integers(0, 64, 4000).astype(np.uint64)
    family = Family(4, 4, prints, np.arange(300), np.zeros(300, int))
    expected = {(i, j) for i in range(4000) for j in np.flatnonzero(np.bitwise_count(others[i] ^ prints) <= benchmark_leaks.RADIUS)}
    assert set(zip(*map(np.ndarray.tolist, family.within_radius(others)))) == expected and len(expected) > 500


def exact_copies(spark, folder):
    items = {r["item_id"]: " ".join(r["text"].lower().split()) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text = f" {' '.join(row['text'].lower().split())} "
        yield from ((row["doc_id"], i) for i, item in items.items() if f" {item} " in text)


def test_finds_all_copies_in_the_documents(spark, sf01):
    got = find_benchmark_leaks(spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/benchmark.parquet")).collect()
    found, copies = {(r["doc_id"], r["item_id"]) for r in got}, set(exact_copies(spark, sf01))
    assert copies <= found and copies
    assert len(found) < 2 * len(copies)


def test_edits_lengths_and_odd_rows(spark, monkeypatch):
    pick = random.Random(2)
    prose = lambda n: [("".join(pick.choice("aeioustrnl") for _ in range(6))) for _ in range(n)]
    items = [prose(n) for n in (1, 3, 6, 7, 8, 20, 45, 90, 200)]
    documents = []
    for number, item in enumerate(items):
        for offset in range(5):
            documents.append((number, " ".join(prose(11 + offset) + item + prose(13))))
    edited = list(items[7])
    edited[44] = "other"
    documents += [(7, " ".join(edited)), (None, None), (None, ""), (None, "x"), (None, " ".join(prose(300)))]
    df = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    similarities = []
    for at_once in (20_000, 3):
        monkeypatch.setattr(benchmark_leaks, "ITEMS_AT_ONCE", at_once)
        got = find_benchmark_leaks(df, benchmark).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in got) == sorted([(i, i) for i in range(9) for _ in range(5)] + [(7, 7)])
        similarities.append(sorted(r["similarity"] for r in got))
    assert similarities[0] == similarities[1] and min(similarities[0]) < 1  # groups of items share one weighting
    assert find_benchmark_leaks(df, benchmark.where("false")).count() == 0
    assert find_benchmark_leaks(df.where("false"), benchmark).count() == 0

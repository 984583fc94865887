"""The dataset manifest against a tree built in plain Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadflow.llm.document_jobs import document_manifest
from roadflow.llm.manifest import dataset_manifest, field_digest, folded

LOWER = {i: i + 32 for i in range(65, 91)}
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, alter=lambda text: text):
    values = [row[f] for f in FIELDS[:-1]] + [row["text"] and alter(row["text"])]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last node, and for each leaf the (left, right) neighbours of every level."""
    paths, cover = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in cover[node]:
                    paths[i].append(([nodes[j] for j in run if j < node], [nodes[j] for j in run if j > node]))
        nodes, cover = [digest(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in cover[j]] for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    trees = [tree([leaf(r) for r in groups[s]]) for s in order]
    root, rest = tree([top for top, _ in trees])
    for source, (top, paths), above in zip(order, trees, rest):
        for row, path in zip(groups[source], paths):
            chosen = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            node = leaf(row, lambda text: text.translate(LOWER)) if chosen else leaf(row)
            for left, right in path + above:
                node = digest(*left, node, *right)
            proof = digest(*[d for left, right in path + above for d in left + right])
            yield row["doc_id"], leaf(row), top, root, proof, node, node == root


def made_up():
    """17 groups, one of 300 rows, one of 17 and single ones, with nulls and repeated rows."""
    rows = [(i, "", "en", 1, f"Text {i} é") for i in range(300)] + [(i, None, None, None, None if i % 2 else "A") for i in range(17)]
    rows += [(i, f"S{i}", "en", -1, "") for i in range(15)] + [(5, "S3", "en", -1, "")] * 2 + [(None, "S4", "de", 3, "Abc"), (None, None, None, None, None)]
    return rows


@pytest.mark.parametrize("case", ["made up", "documents", "odd"])
def test_manifest_equals_a_plain_tree(spark, sf001, odd, tmp_path, case):
    folder = {"documents": sf001, "odd": odd}.get(case, str(tmp_path))
    if case == "made up":
        spark.createDataFrame(made_up(), "doc_id long, source string, lang string, n_chars long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = document_manifest(spark, folder).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))
    assert {r["verified"] for r in got} == {True, False}


def test_extra_columns_and_small_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "digest long, `group` string, low string")
    list_rows = lambda df: dataset_manifest(df, field_digest(F.col("low")), F.col("group"), F.col("digest")).select("*", folded(F.col("leaf"), F.col("path")).alias("found"))
    got = list_rows(rows).collect()
    assert {r["row"]["digest"] for r in got} == {1, 2} and {r["found"] for r in got} == {digest(digest("1:x"), digest("1:y"))}
    one = list_rows(rows.where("low = 'x'")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["found"] and one["path"] == []
    assert list_rows(rows.where("false")).count() == 0

"""Held-out accuracy of the language trees, their chances, and odd rows made up for the test."""

import numpy as np
import pyarrow as pa

from roadflow.llm.document_jobs import language_prediction
from roadflow.llm.language_id import ContextTrees, identify_languages, learn_languages
from roadflow.llm.texts import slices


def test_held_out_accuracy(spark, sf01):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = [r for r in language_prediction(spark, sf01).collect() if r["held_out"]]
    assert len(rows) > 100 and all(0 <= r["score"] <= 1 for r in rows)
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.97


def test_chances_add_up_and_lengths_are_sums():
    codes = np.array([5, 64 * 9 + 5, 64 ** 3 * 2 + 64 * 9 + 7, 64 ** 3 * 2 + 64 * 9 + 8])
    trees = ContextTrees(["x"], [(codes, np.array([3, 1, 2, 4]))])
    totals = np.exp2(-trees.bits.astype(float)).sum(1)
    assert np.allclose(totals, 1, atol=1e-4)
    whole = trees.code_lengths(next(slices(pa.array(["ab cé", "", "Zeh"]))))
    assert whole[1] == 0 and np.allclose(whole[2], trees.code_lengths(next(slices(pa.array(["Zeh"]))))[0])


def test_odd_rows(spark):
    df = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 9), (1, "the cat and the dog", "en", 9), (2, "le chat et le chien", "fr", 9), (None, None, None, 9), (4, "12 !", "en", 9), (5, "", None, 9)],
        "doc_id long, text string, lang string, score int")
    got = identify_languages(df, learn_languages(df)).collect()
    assert [r["lang_pred"] for r in got] == ["en", "en", "fr", "und", "und", "und"]
    assert [r["bits_per_byte"] is None for r in got] == [False] * 3 + [True] * 3
    assert learn_languages(df.where("false")) is None
    assert {r["lang_pred"] for r in identify_languages(df, None).collect()} == {"und"}
    assert identify_languages(df.where("false"), learn_languages(df)).count() == 0

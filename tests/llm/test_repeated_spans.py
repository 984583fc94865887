"""Removal of repeated strings against a search that compares every window. All texts are made up for the test."""

import random

from roadflow.llm.repeated_spans import merged_spans, remove_repeated_spans


def brute_force(texts, size):
    seen = {}
    for number, text in enumerate(texts):
        for start in range(len(text) - size + 1):
            seen.setdefault(text[start:start + size], []).append((number, start))
    gone = [bytearray(len(text)) for text in texts]
    for places in seen.values():
        for number, start in places if len(places) > 1 else ():
            gone[number][start:start + size] = b"\1" * size
    return [bytes(b for b, g in zip(text, mask) if not g) for text, mask in zip(texts, gone)]


def made_up_texts(seed):
    pick = random.Random(seed)
    letters = lambda n: "".join(pick.choice("abcdeé ") for _ in range(n))
    shared = [letters(n) for n in (39, 40, 41, 60, 150, 400)]
    texts = []
    for _ in range(60):
        pieces = [letters(pick.randrange(60))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(shared)
            cut = pick.randrange(len(passage) // 3)
            pieces += [passage[cut:], letters(pick.randrange(30))]
        texts.append("".join(pieces))
    return [*texts, texts[0], "a" * 300, "ab" * 200, "", None, texts[1] + "x"]


def test_equals_comparing_every_window(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, owner string").repartition(3)
        got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_spans(df, min_bytes=40).collect()}
        expected = brute_force([(t or "").encode() for t in texts], 40)
        assert got == dict(enumerate(expected))


def test_repeated_and_null_ids_are_separate_texts(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(90))
    df = spark.createDataFrame([(1, text), (1, text), (None, "short"), (None, None)], "doc_id long, text string")
    rows = remove_repeated_spans(df, min_bytes=40).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in rows) == [("1", b""), ("1", b""), ("None", b""), ("None", b"short")]


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spans_that_touch_become_one():
    import numpy as np

    assert merged_spans(np.array([5, 9, 0, 3, 3, 5, 12, 14])).tolist() == [0, 9, 12, 14]

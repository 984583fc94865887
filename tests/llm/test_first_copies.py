"""Line and chunk deduplication on texts made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa

from roadflow.llm.repeated_chunks import blocks, chunks, compared_chunks, core_hashes, remove_repeated_chunks, seed_hashes
from roadflow.llm.repeated_lines import remove_repeated_lines
from roadflow.llm.texts import Substrings, slices


def lines_by_comparison(texts, min_bytes):
    """Delete, by comparing every run of lines with all earlier ones, those of ``min_bytes`` bytes or more."""
    lines = [t.split("\n") for t in texts]
    solid = [[i for i, x in enumerate(own) if x.strip()] for own in lines]
    first, gone = {}, [set() for _ in texts]
    for d, own in enumerate(solid):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(lines[d][i] for i in own[a:b])
                if sum(len(x.encode()) for x in run) >= min_bytes:
                    if run in first:
                        gone[d].update(own[a:b])
                    first.setdefault(run, (d, a))
    return ["\n".join(x for i, x in enumerate(own) if i not in gone[d]) for d, own in enumerate(lines)]


def test_lines_equal_comparing_all_runs(spark):
    pick = random.Random(5)
    pool = ["a", "bb", "cé", "dddd", "", "  ", "eeeeee", "a long line that counts alone"]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randrange(12))) for _ in range(80)]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, id long").repartition(3)
    got = remove_repeated_lines(df, min_bytes=12).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(lines_by_comparison(texts, 12)))
    assert all(r["id"] == r["doc_id"] for r in got)


def test_short_lines_between_unique_ones_count_alone(spark):
    texts = [f"opening {i} of this text\nRead more\n\nclosing {i} of this text" for i in range(5)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(df).collect()}
    assert got == {i: t if i == 0 else t.replace("Read more\n", "") for i, t in enumerate(texts)}


def test_chunks_remove_later_copies_and_leave_the_rest(spark):
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choice("aeiouéstrnl") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    passage = prose(60)
    texts = [prose(150) for _ in range(30)]
    for i in range(10):
        texts[3 * i] = prose(20 + i) + " " + passage + " " + prose(40)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(98, ""), (99, None)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in remove_repeated_chunks(df).collect()}
    assert got[99]["text"] is None and got[98]["text"] == "" and got[99]["removed_bytes"] == 0
    for i, text in enumerate(texts):
        if i % 3 or i == 0:
            assert got[i]["text"] == text and got[i]["removed_bytes"] == 0
        else:
            lost = len(text.encode()) - len(got[i]["text"].encode())
            assert lost == got[i]["removed_bytes"] and 100 <= lost <= len(passage.encode())


def passages_by_comparison(texts, size):
    """Delete strings of ``size`` bytes with an earlier copy, but no parts of words and no white space around them."""
    seen, kept = set(), []
    for text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start:start + size] in seen:
                gone[start:start + size] = b"\1" * size
            seen.add(data[start:start + size])
        left, at = b"", 0
        for run in re.finditer(b"\1+", gone):
            start, end = run.span()
            inner = [m.span() for m in re.finditer(rb"\S+", data)]
            if start:
                start = next((a for a, _ in inner if start <= a <= start + 32), next(i for i in range(start, end) if data[i] & 0xC0 != 0x80))
            if end < len(data):
                end = next((b for _, b in reversed(inner) if end - 32 <= b <= end), next(i for i in range(end, 0, -1) if data[i] & 0xC0 != 0x80))
            left, at = left + data[at:start], end
        kept.append((left + data[at:]).decode())
    return kept


def test_passages_go_from_their_first_word_to_their_last(spark):
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choice("abcdeéè ") for _ in range(n))
    shared = [letters(n) for n in (80, 90, 100, 130, 200, 500)]
    texts = []
    for _ in range(150):
        pieces = [letters(pick.randrange(150))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(shared)
            pieces += [passage[pick.randrange(len(passage) // 3):], letters(pick.randrange(60))]
        texts.append("".join(pieces))
    texts += [texts[0], "a" * 300, "ab" * 200, "é" * 90 + texts[4], "è" + "é" * 90, texts[1] + "x", "", letters(99)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeated_chunks(df).collect()}
    assert {i: r["text"] for i, r in got.items()} == dict(enumerate(passages_by_comparison(texts, 100)))
    assert all(r["removed_bytes"] == len(texts[i].encode()) - len(r["text"].encode()) for i, r in got.items())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    line = "one line of forty bytes or somewhat more than that"
    df = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, None)], "doc_id long, text string")
    for remove in (remove_repeated_lines, remove_repeated_chunks):
        rows = remove(df).collect()
        assert len(rows) == 5 and remove(df.where("false")).count() == 0
    assert sorted(str(r["text"]) for r in remove_repeated_lines(df).collect()) == ["", "", "None", line, line]


def test_only_windows_near_the_end_of_a_passage_are_compared():
    pick = random.Random(6)
    letters = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    passage = letters(400)
    texts = [letters(300) + passage + letters(300) for _ in range(2)]
    part = next(slices(pa.array(texts)))
    first, last, seeds = chunks(part, 100)
    hashes, rows = Substrings(part.data), part.owners(first)
    seed, whole = seed_hashes(hashes, seeds), hashes.hashes(first, last + 100) | np.uint64(1)
    owners, cores = blocks(first, last, seeds)
    told = [{}, {}]
    for values, held in ((seed, rows), (whole, rows), (core_hashes(hashes, cores, 100), rows[owners])):
        found, at, times = np.unique(values, return_index=True, return_counts=True)
        for value, row, n in zip(found.view(np.int64), held[at], times):
            told[row][int(value)] = int(n)
    lists = lambda values, kind: pa.array([[int(x) for x in values[rows == row]] for row in (0, 1)], pa.list_(kind))
    shared = {name: lists(values - part.bounds[rows], pa.int32()) for name, values in (("first", first), ("last", last), ("seed", seeds))}
    shared |= {"hash": pa.array([list(x) for x in told], pa.list_(pa.int64())), "times": pa.array([list(x.values()) for x in told], pa.list_(pa.int64()))}
    spans, windows = compared_chunks(part, hashes, shared, 100)
    near = np.concatenate([np.arange(start + 300 - 16, start + 600 + 16) for start in part.bounds[:-1]])
    assert len(windows) and np.isin(windows, near).all()
    decided = set(windows) | {x for a, b in spans for x in range(a, b - 99)}
    assert set(range(part.bounds[1] + 300, part.bounds[1] + 601)) <= decided

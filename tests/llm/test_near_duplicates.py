"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random
import re

from roadflow.llm import near_duplicates
from roadflow.llm.components import connected_components
from roadflow.llm.near_duplicates import near_duplicate_groups
from roadflow.llm.tables import kept_table


def by_all_pairs(rows):
    sets = []
    for _, text in rows:
        found = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def made_up_rows():
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(pick.choice([3, 6, 12, 60, 120]))]
        if pick.random() < 0.5:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(pick.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = word()
            base = copy if pick.random() < 0.6 else base
            texts.append(pick.choice([" ", "\n", "  "]).join(copy))
    return list(enumerate(texts + [texts[0], texts[0].upper(), "", None, "  ", "one", "One"]))


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = by_all_pairs(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 20
    for block in (near_duplicates.BLOCK_SHINGLES, 300):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        assert sorted(map(tuple, near_duplicate_groups(df).collect())) == expected


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "A b  c"), (None, None), (5, "x")], "doc_id long, text string")
    rows = near_duplicate_groups(df).collect()
    assert sorted(map(str, map(tuple, rows))) == ["(4, 1, 4)", "(4, 1, 4)", "(5, 1, 5)", "(None, 0, None)", "(None, 1, 4)"]
    assert near_duplicate_groups(df.where("false")).count() == 0


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def plans(monkeypatch, capsys):
    """Plans of the tables that are kept on the way, by purpose."""
    found = {}

    def kept(df, purpose):
        capsys.readouterr()
        df.explain()
        found[purpose] = capsys.readouterr().out
        return kept_table(df, purpose)

    monkeypatch.setattr(near_duplicates, "kept_table", kept)
    return found


def test_texts_and_shingles_are_shuffled_once(spark, monkeypatch, capsys):
    found = plans(monkeypatch, capsys)
    rows = [(i, f"a b c d e f g h {i % 2}") for i in range(6)] + [(0, "a b c d e f g h 0")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).count() == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found["shingle-sets"].count("Exchange hashpartitioning(node#") == 1  # for the choice of candidates
    assert found["first-shingles"].count("Exchange hashpartitioning(shingle#") == 1

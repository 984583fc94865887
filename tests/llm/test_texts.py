"""Words and shingles of byte slices against the same rules in plain Python, on texts made up for the test."""

import re

import pyarrow as pa

from roadflow.llm.texts import shingles, slices, words


def test_shingle_sets_follow_the_word_rule():
    texts = ["A b c d e f", "a B c", "", None, "\t x\x0b\x0cy  z w v u t\n", "été à l'Été  NBSP x", "one", "one two three four five", "one two three four five"]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    plain = [[w for w in re.split("[\x20\x09-\x0d]+", t) if w] for t in lower]
    expected = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in plain]
    found = []
    for part in slices(pa.array(texts), size=20):
        own = words(part)
        assert [w for w in own.bounds[1:] - own.bounds[:-1]] == [len(plain[i]) for i in range(part.first, part.last)]
        values, rows = shingles(own)
        found += [set(values[rows == i]) for i in range(part.last - part.first)]
    assert [len(s) for s in found] == [len(s) for s in expected]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len(found[i] & found[j]) == len(expected[i] & expected[j])

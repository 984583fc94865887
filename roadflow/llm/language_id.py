"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three symbols long, is counted
over a bounded sample of labelled texts and then frozen. The code length of a
text under a language is the sum over its bytes of -log2 of the probability in
the longest known context; a byte unseen there costs an escape and is coded in
the next shorter context, without the bytes that the longer one already rules
out. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import in_small_batches, row_key
from roadflow.llm.texts import Slice, slices

SYMBOLS = 64
UNDETERMINED = "und"


def byte_symbols() -> np.ndarray:
    """Symbol of each byte: 0 for ASCII other than letters, 1-26 letters, 27-58 continuation bytes, 59-63 lead bytes."""
    symbols = np.zeros(256, np.int32)
    symbols[65:91] = symbols[97:123] = np.arange(1, 27)
    symbols[0x80:0xC0] = 27 + np.arange(64) % 32
    symbols[0xC0:] = 59 + np.searchsorted([0xC3, 0xC4, 0xD0, 0xE0], np.arange(0xC0, 0x100), side="right")
    return symbols


BYTE_SYMBOLS = byte_symbols()


def histories(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's symbol and the code of the three symbols before it; a text starts after white space."""
    symbols = BYTE_SYMBOLS[part.data]
    history = np.zeros(len(symbols), np.int32)
    for back in (1, 2, 3):
        before = np.zeros(len(symbols), np.int32)
        before[back:] = symbols[:-back]
        for step in range(back):
            places = part.bounds[:-1] + step
            before[places[places < part.bounds[1:]]] = 0
        history |= before << (6 * (back - 1))
    return symbols, history


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            symbols, history = histories(part)
            code = history.astype(np.int64) * SYMBOLS + symbols
            langs = batch.column("lang").slice(part.first, part.last - part.first).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = np.repeat(langs == lang, np.diff(part.bounds))
                codes, times = np.unique(code[own], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "times": times})


class ContextTrees:
    """Frozen code lengths: ``bits[node[history], symbol, language]``."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language the codes (history and symbol) that occur, and how often."""
        self.languages = languages
        seen = np.unique(np.concatenate([codes // SYMBOLS for codes, _ in counts]))
        self.node = np.arange(SYMBOLS ** 3, dtype=np.int32) % SYMBOLS ** 2
        self.node[seen] = SYMBOLS ** 2 + np.arange(len(seen))
        self.bits = np.empty((SYMBOLS ** 2 + len(seen), SYMBOLS, len(languages)), np.float32)
        for number, (codes, times) in enumerate(counts):
            chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
            for length in range(4):
                if length < 3:
                    table = np.bincount(codes % SYMBOLS ** (length + 1), times, SYMBOLS ** (length + 1)).reshape(-1, SYMBOLS)
                    shorter = np.tile(chance, (len(table) // len(chance), 1))
                else:
                    table = np.zeros((len(seen), SYMBOLS))
                    table[np.searchsorted(seen, codes // SYMBOLS), codes % SYMBOLS] = times
                    shorter = chance[seen % SYMBOLS ** 2]
                chance = self._with_escape(table, shorter)
                if length == 2:
                    self.bits[:SYMBOLS ** 2, :, number] = -np.log2(chance)
            self.bits[SYMBOLS ** 2:, :, number] = -np.log2(chance)

    @staticmethod
    def _with_escape(table: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Chances in a context: by its counts, or an escape and the shorter context's chances of the other symbols."""
        total, distinct = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
        left = np.where(table > 0, 0, shorter).sum(1, keepdims=True)
        whole = np.maximum(total + distinct, 1)
        escaped = np.where(total > 0, distinct / whole, 1) * shorter / np.maximum(left, 1e-300)
        return np.where(table > 0, table / whole, escaped)

    def code_lengths(self, part: Slice) -> np.ndarray:
        """Bits of each row of a slice under each language."""
        symbols, history = histories(part)
        costs = self.bits.reshape(-1, len(self.languages))[self.node[history] * SYMBOLS + symbols]
        bits = np.zeros((len(part.bounds) - 1, len(self.languages)))
        filled = np.diff(part.bounds) > 0
        if filled.any():
            bits[filled] = np.add.reduceat(costs, part.bounds[:-1][filled], axis=0, dtype=np.float64)
        return bits


def learn_languages(labelled: DataFrame, sample_texts: int = 300) -> ContextTrees | None:
    """Context trees from up to ``sample_texts`` whole texts of each language; input: text, lang.

    The texts with the smallest hashes are taken. Rows without text or label don't
    count. Returns None if there is nothing to learn from.
    """
    labelled = labelled.where("text is not null and text != '' and lang is not null").withColumn("key", row_key("text"))
    ranked = labelled.groupBy("lang", "key").agg(F.count("*").alias("copies")).withColumn(
        "place", F.expr("row_number() over (partition by lang order by key)")).where(f"place <= {sample_texts}")
    # At most sample_texts rows for each language, so this side may be broadcast.
    sample = labelled.join(F.broadcast(ranked.select("lang", "key")), ["lang", "key"], "left_semi").dropDuplicates(["lang", "key"])
    # The sample is small whatever the input is, so few tasks count it, each for many texts at once.
    found = (sample.select("lang", "text").coalesce(4).mapInArrow(_count, "lang string, code bigint, times bigint")
             .groupBy("lang", "code").agg(F.sum("times").alias("times")).toArrow())
    langs = found.column("lang").to_numpy()
    if not len(langs):
        return None
    names = sorted(set(langs))
    codes, times = found.column("code").to_numpy(), found.column("times").to_numpy()
    return ContextTrees(names, [(codes[langs == x], times[langs == x]) for x in names])


def identify_languages(documents: DataFrame, trees: ContextTrees | None, text_column: str = "text") -> DataFrame:
    """The input columns, ``lang_pred`` (string), ``score`` (double, 0 to 1) and ``bits_per_byte`` (double); columns of these names are replaced.

    The score is the winner's share of the chances that the trees give to the
    whole text. A null text, one without letters and every text when ``trees`` is
    None are ``und`` with score 0. Ties go to the language first in the alphabet.

    ``bits_per_byte`` is the length of the winner's code, null for ``und``. The score only compares
    the learnt languages with each other; a text in another one has a far longer code.
    """
    if trees is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})

    @F.arrow_udf("struct<lang:string,score:double,rate:double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [(trees.code_lengths(part), np.diff(part.bounds)) for part in slices(texts)]
        bits = np.concatenate([lengths for lengths, _ in parts] or [np.zeros((0, len(trees.languages)))])
        rate = bits.min(1) / np.maximum(np.concatenate([sizes for _, sizes in parts] or [np.zeros(0)]), 1)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(trees.languages, object)[best], pa.string()), pa.array(score), pa.array(rate)], ["lang", "score", "rate"])

    told = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    guessed = in_small_batches(documents).select("*", F.struct(predict(F.col(text_column)).alias("guess"), told.alias("told")).alias("__language"))
    return guessed.withColumns({
        "lang_pred": F.when(F.col("__language.told"), F.col("__language.guess.lang")).otherwise(UNDETERMINED),
        "score": F.when(F.col("__language.told"), F.col("__language.guess.score")).otherwise(0.0),
        "bits_per_byte": F.when(F.col("__language.told"), F.col("__language.guess.rate"))}).drop("__language")

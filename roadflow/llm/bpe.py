"""Byte-pair encoding of texts, and decoding, with the vocabulary file of a public tokenizer.

Merges are not replayed. All tokens inside a word are found in one pass of an
Aho-Corasick automaton. From the left the longest one is taken, and two
neighbours may stand together only if merging would have left the border
between them alone; otherwise the next shorter token is tried. The result is
exactly that of the merges, in time linear in the word. Each worker remembers
the words that it has met lately.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadflow.llm.tables import in_small_batches

REMEMBERED_WORDS = 200_000  # of each of the two halves of what a worker remembers
REMEMBERED_PAIRS = 500_000
END = "\n"  # stands for the end-of-word mark while matching; no word holds a line feed
WHITE_SPACE = re.compile("[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
ASCII_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files of byte-level tokenizers."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary(dict):
    """Ids, as int32 bytes, of every word asked for; made from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}  # words met before those in this dictionary
        self.fitting: dict[tuple[int, int], bool] = {}  # of pairs of neighbours met so far
        parsed = json.loads(definition)
        model = parsed["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.rank, self.halves, self.joined = {}, {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            whole, pair = ids[left + right], (ids[left], ids[right])
            self.rank[whole], self.halves[whole], self.joined[pair] = rank, pair, rank
        self.automaton = ahocorasick.Automaton()
        for token, number in ids.items():
            marked = token.removesuffix(suffix) + END if token.endswith(suffix) and token != suffix else token
            self.automaton.add_word(marked, (len(marked) - 1, number))
        marked_ids = {text: number for text, (_, number) in self.automaton.items()}
        self.lengths = {number: len(text) for text, number in marked_ids.items()}
        # For each token the longest other one that it begins with.
        self.shorter = {number: next((marked_ids[text[:end]] for end in range(len(text) - 1, 0, -1) if text[:end] in marked_ids), None)
                        for text, number in marked_ids.items()}
        self.automaton.make_automaton()
        self.byte_of = dict(enumerate(byte_characters()))
        self.words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens ends with just these two.

        The merges inside both are undone from the last to the first. The border
        would have been merged over if the pieces that touch it at some time had a
        merge of their own that comes before the merges that consumed them.
        """
        left_until = right_until = len(self.joined)
        while True:
            across = self.joined.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            left_made, right_made = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_until, left = left_made, self.halves[left][1]
            else:
                right_until, right = right_made, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        plain = word.isascii() and word.isprintable()
        text = (word if plain else "".join(map(self.byte_of.__getitem__, word.encode()))) + END
        # Matches come by their ends, so a longer one replaces a shorter one that begins at the same place.
        longest = {last - before: number for last, (before, number) in self.automaton.iter(text)}
        lengths, shorter, fitting, size = self.lengths, self.shorter, self.fitting, len(text)
        chosen, at, dead = [], 0, set()
        number = longest.get(0)
        while at < size:
            if number is None:
                dead.add(at)
                if not chosen:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                number = chosen.pop()
                at -= lengths[number]
                number = shorter[number]
                continue
            end = at + lengths[number]
            if end not in dead:
                fits = not chosen or fitting.get((chosen[-1], number))
                if fits is None:
                    if len(fitting) >= REMEMBERED_PAIRS:
                        fitting.clear()
                    fits = fitting[chosen[-1], number] = self.compatible(chosen[-1], number)
                if fits:
                    chosen.append(number)
                    at = end
                    number = longest.get(at)
                    continue
            number = shorter[number]
        return chosen

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = array("i", self.encode_word(word)).tobytes()
        self[word] = found
        return found

    def split(self, text: str) -> list[str]:
        """The words of a text after normalisation: composed, in lower case, without white space.

        White space other than a space becomes one; spaces themselves are never part of a word.
        """
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = WHITE_SPACE.sub(" ", text).lower()
        return (ASCII_WORDS if text.isascii() else self.words).findall(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as int32 bytes; special tokens written out in it count as such."""
        if self.cuts is None or "<" not in text:
            return b"".join(map(self.__getitem__, self.split(text)))
        pieces = self.cuts.split(text)
        return b"".join(np.int32(self.special[x]).tobytes() if i % 2 else b"".join(map(self.__getitem__, self.split(x)))
                        for i, x in enumerate(pieces))


class TokenTexts:
    """All tokens' texts in one byte array, each followed by a space, with the offset of each id."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        tokens = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        texts = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self.offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.data[places].tobytes()[:-1]


@lru_cache(1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(1)
def _token_texts(definition: str) -> TokenTexts:
    return TokenTexts(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file, read by Spark if the driver can't open it itself."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(texts: pa.Array, definition: str) -> pa.ListArray:
    vocabulary = _vocabulary(definition)
    ids = [vocabulary.encode(t.as_py() or "") for t in texts]
    offsets = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _texts_of(ids: pa.ListArray, definition: str) -> pa.Array:
    table = _token_texts(definition)
    flat, edges = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    return pa.array([table.decode(flat[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()).cast(pa.string())


def encoded(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text column; a null text counts as an empty one."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(texts, definition)

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """Text of a column of token ids: the tokens as the vocabulary writes them, with single spaces between."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return _texts_of(column, definition)

    return decode(ids)


def round_trip(text: Column, definition: str) -> Column:
    """A struct of a text's token ids (``ids``) and the text decoded from them (``decoded``), encoded once for both."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _id_lists(texts, definition)
        return pa.StructArray.from_arrays([ids, _texts_of(ids, definition)], ["ids", "decoded"])

    return both(text)


def encode_texts(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids``, the tokens of each whole text; one row per input row, other columns ignored.

    Null and empty texts have no tokens; null and repeated ids are kept as they are.
    """
    return in_small_batches(documents).select(id_column, encoded(F.col(text_column), definition).alias("ids"))

"""Documents that contain benchmark items, found by SimHash fingerprints of item-sized windows.

A fingerprint has 64 bits, each the majority vote of the window's word hashes.
Document windows start at every fourth word. An item is represented by windows
that start at four neighbouring words, at its beginning and at its end, so a
copy meets one of them in step wherever it stands, and an edit in one half
leaves the other half's windows alone.

Fingerprints within ``RADIUS`` bits are found through an index of four 16-bit
blocks: with at most seven bits different, at least one block differs in at most one
bit. Every fingerprint within the radius is found. Each candidate is then compared
with the item by its five-word shingles, weighted by how rare they are among items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import in_small_batches, kept_table, row_key
from roadflow.llm.texts import Words, mix, powers, slices, words

RADIUS = 7
STEP = 4
BLOCKS = 4
ITEMS_AT_ONCE = 20_000
WIDTHS = np.array(sorted({STEP * k << p for k in (1, 3) for p in range(20)} - {STEP * 3 << 19}))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    factors = powers(MULTIPLIER, size)
    count = len(hashes) - size + 1
    return mix(sum((hashes[i:i + count] * factors[i] for i in range(size)), np.zeros(count, np.uint64)))


class Votes:
    """Fingerprints of word windows that start at multiples of ``step``."""

    def __init__(self, hashes: np.ndarray, step: int):
        self.step, count = step, len(hashes) // step
        bits = np.unpackbits(hashes[:count * step].view(np.uint8)).reshape(count, step, 64)
        self.sums = np.zeros((count + 1, 64), np.int32)
        np.cumsum(bits.sum(1, dtype=np.int32), axis=0, out=self.sums[1:])

    def fingerprints(self, width: int) -> np.ndarray:
        size = width // self.step
        votes = self.sums[size:] - self.sums[:-size]
        return np.packbits(2 * votes > width).view(np.uint64)


@dataclass
class Family:
    """Item windows of one width: their fingerprints, items and places, indexed by 16-bit blocks."""

    width: int
    step: int
    prints: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def __post_init__(self):
        near = np.append(0, 1 << np.arange(16)).astype(np.uint16)
        self.index = []
        for block in range(BLOCKS):
            values = (self.prints.view(np.uint16).reshape(-1, BLOCKS)[:, block, None] ^ near).reshape(-1)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << 16) + 1))
            self.index.append((starts[:-1], np.diff(starts), order // len(near)))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item window) at most ``RADIUS`` bits apart."""
        windows, found = [], []
        for block, (starts, counts, entries) in enumerate(self.index):
            values = prints.view(np.uint16).reshape(-1, BLOCKS)[:, block]
            hit = np.flatnonzero(counts[values])
            times = counts[values[hit]]
            window = np.repeat(hit, times)
            entry = entries[np.arange(len(window)) + np.repeat(starts[values[hit]] - np.cumsum(times) + times, times)]
            close = np.bitwise_count(prints[window] ^ self.prints[entry]) <= RADIUS
            windows.append(window[close])
            found.append(entry[close])
        return np.concatenate(windows), np.concatenate(found)


class Items:
    """Benchmark items ready to be looked for.

    ``known`` has their shingles in ascending order, ``used`` how many of all ``count`` items have each.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array, size: int, known: np.ndarray, used: np.ndarray, count: int):
        self.ids, self.size, self.words = ids, size, []
        for part in slices(texts):
            found = words(part)
            self.words += [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        self.shingles = [np.unique(runs(w, size)) if len(w) else np.zeros(0, np.uint64) for w in self.words]
        self.known, self.weights = known, np.append(np.log1p(count / used), np.log1p(count))
        windows: dict[tuple[int, int], list] = {}
        for item, own in enumerate(self.words):
            length = len(own)
            if length >= 2 * STEP - 1:
                width = int(WIDTHS[WIDTHS <= length - STEP + 1][-1])
                places = {*range(STEP), *range(length - width - STEP + 1, length - width + 1)}
                windows.setdefault((width, STEP), []).extend((item, place) for place in places)
            elif length:
                windows.setdefault((length, 1), []).append((item, 0))
        self.families = []
        for (width, step), entries in windows.items():
            prints = np.array([Votes(self.words[i][p:p + width], width).fingerprints(width)[0] for i, p in entries])
            self.families.append(Family(width, step, prints, *np.array(entries).T))

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle; one that no item has weighs as much as one that a single item has."""
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return self.weights[np.where(self.known[place] == shingles, place, len(self.known))]

    def similarity(self, item: int, hashes: np.ndarray) -> float:
        """Weighted overlap of an item's shingles with those of a stretch of text, as a share of their union."""
        other = np.unique(runs(hashes, self.size))
        common = np.intersect1d(self.shingles[item], other, assume_unique=True)
        shared = self.weight(common).sum()
        return float(shared / (self.weight(self.shingles[item]).sum() + self.weight(other).sum() - shared))

    def search(self, found: Words) -> Iterator[tuple[int, int, float]]:
        """(row, item, similarity) of the candidates in a slice, the best place of each."""
        rows = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        votes = {step: Votes(found.hashes, step) for step in {f.step for f in self.families}}
        candidates = set()
        for family in self.families:
            if len(found.hashes) // family.step * family.step < family.width:
                continue
            windows, entries = family.within_radius(votes[family.step].fingerprints(family.width))
            starts = windows * family.step
            inside = rows[starts] == rows[starts + family.width - 1]
            candidates.update(zip(rows[starts[inside]].tolist(), family.items[entries[inside]].tolist(),
                                  (starts - family.places[entries])[inside].tolist()))
        best: dict[tuple[int, int], float] = {}
        for row, item, start in candidates:
            low, high = found.bounds[row], found.bounds[row + 1]
            stretch = found.hashes[max(low, start):min(high, start + len(self.words[item]))]
            best[row, item] = max(best.get((row, item), 0.0), self.similarity(item, stretch))
        return ((row, item, value) for (row, item), value in best.items())


def _item_shingles(items: DataFrame, size: int) -> DataFrame:
    """Distinct shingles of each item's text, one a row."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = words(part)
                for a, b in zip(found.bounds[:-1], found.bounds[1:]):
                    if a < b:
                        yield pa.RecordBatch.from_arrays([pa.array(np.unique(runs(found.hashes[a:b], size)).view(np.int64))], ["shingle"])

    return items.select("text").mapInArrow(emit, "shingle bigint")


def find_benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text", size: int = 5,
                         least: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with their ``similarity`` (double).

    A pair is returned if some stretch of the document, as long as the item, shares
    ``least`` or more of their weighted shingles of ``size`` words. Returns the two id
    columns and ``similarity``, one row for each pair (repeated rows repeat theirs).

    Null and empty texts contain nothing and are contained in nothing; null ids are
    returned as they are. Items are looked for in groups of bounded size, each in
    one pass over the documents. A shingle weighs more the fewer of all items have it.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, id_column), (benchmark, item_column)))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null")
    source = in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    count = items.count()
    groups = max(1, -(-count // ITEMS_AT_ONCE))
    usage = kept_table(_item_shingles(items, size).groupBy("shingle").agg(F.count("*").alias("used")), "item-shingles")

    def search(group: Items):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch.column("text")):
                    hits = sorted(hit for hit in group.search(words(part)) if hit[2] >= least)
                    rows, numbers, values = zip(*hits) if hits else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([part.first + r for r in rows], pa.int64())),
                         group.ids.take(pa.array(numbers, pa.int64())), pa.array(values, pa.float64())], ["id", "item", "similarity"])

        return found

    result = None
    for number in range(groups):
        own = items.where(F.pmod(row_key("item", "text"), F.lit(groups)) == number)
        table, told = own.toArrow(), usage.join(_item_shingles(own, size).distinct(), "shingle").toArrow()
        known, used = told.column("shingle").to_numpy().view(np.uint64), told.column("used").to_numpy()
        order = np.argsort(known)
        group = Items(*(pa.concat_arrays(table.column(c).chunks or [pa.array([], table.schema.field(c).type)]) for c in ("item", "text")),
                      size, known[order], used[order], count)
        leaks = source.mapInArrow(search(group), f"id {id_type}, item {item_type}, similarity double")
        result = leaks if result is None else result.unionAll(leaks)
    return result.withColumnsRenamed({"id": id_column, "item": item_column})

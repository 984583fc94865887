"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learnt by repeated assignment and averaging, in whole numbers, so
results don't depend on how rows are spread. Only distinct parts take part, each
with the number of times it occurs.

Sorted, the distinct parts are the leaves of a trie in the order of a depth-first
walk. Parts that begin alike share a node, and a node's distances to all entries
are its parent's plus those of one more component. So each shared beginning is
compared once, and leaves only look for their smallest sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import kept_table

SCALE = 4096
LARGEST = 1 << 27  # of a scaled component, so that squared distances of 64 components fit into 64 bits
WALK = 1 << 16  # leaves of the trie that are looked at together


def entry_distances(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; ``parts`` are sorted, ties go to the lower number.

    A stretch of the walk is taken at a time, all its nodes of a depth together.
    """
    nearest, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), WALK):
        leaves = parts[first:first + WALK]
        opens = np.zeros(len(leaves), bool)  # where a new node of the current depth begins
        opens[0] = True
        sums, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(leaves), np.int64)
        for depth in range(parts.shape[1]):
            opens[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            starts = np.flatnonzero(opens)
            sums = sums[node[starts]] + (leaves[starts, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(opens) - 1
        best = sums.argmin(1)
        nearest[first:first + WALK], errors[first:first + WALK] = best[node], sums[np.arange(len(best)), best][node]
    return nearest, errors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part: part, entry, component."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 (hex) of all components in order, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, parts: int) -> DataFrame:
    """``row`` (all columns as a struct), ``id`` and ``vector`` in whole numbers, floor(4096 * x), of the usable vectors.

    Vectors that are null or empty, hold null or non-finite components, or differ in length from
    most others take no part. Components beyond 32768 count as that. Vectors are filled
    up with zeros to a length that divides into ``parts``.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    bounded = lambda x: F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
    return usable.where(F.size(vector) == length).select(
        F.struct("*").alias("row"), F.col(id_column).alias("id"),
        F.concat(F.transform(vector, lambda x: F.floor(bounded(x)).cast("int")), F.array_repeat(F.lit(0), -length % parts)).alias("vector"))


def learn_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks of ``whole_vectors``, starting from the ``size`` first vectors by id (null last).

    With fewer vectors there are fewer entries. An entry that no part is nearest to stays as it is.
    Only one sum for each entry and part comes to the driver.
    """
    first = [r["vector"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(size).collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    entries = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    width = entries.shape[2]
    distinct = kept_table(
        vectors.select(F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("vector", i * width + 1, width))).alias("part", "values"))
        .groupBy("part", "values").count().sortWithinPartitions("part", "values"), "vector-parts")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
        for batch in batches:
            part, times, values = batch.column("part").to_numpy(), batch.column("count").to_numpy(), _matrix(batch.column("values"))
            for p in np.unique(part):
                own = part == p
                nearest, _ = entry_distances(values[own], entries[p])
                np.add.at(counts[p], nearest, times[own])
                np.add.at(sums[p], nearest, values[own] * times[own, None])
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p), pa.array(e), pa.array(counts[p, e]), pa.array(list(sums[p, e]), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    exact = lambda c: F.sum(c.cast("decimal(20,0)"))
    for _ in range(rounds):
        found = distinct.mapInArrow(totals, "part bigint, entry bigint, count bigint, sums array<bigint>").groupBy("part", "entry").agg(
            F.sum("count").alias("count"), F.array(*[exact(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")).collect()
        entries = entries.copy()
        for row in found:
            entries[row["part"], row["entry"]] = [int(s) // row["count"] for s in row["sums"]]
    return Codebooks(entries)


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``whole_vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance to what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column("vector")).reshape(batch.num_rows, len(books.entries), -1)
            codes, errors = np.zeros(values.shape[:2], np.uint8), np.zeros(len(values), np.int64)
            for p, entries in enumerate(books.entries):
                order = np.lexsort(values[:, p].T[::-1])
                codes[order, p], error = entry_distances(values[order, p], entries)
                errors[order] += error
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["row", "code", "error"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.select("row", "vector").mapInArrow(encode, f"row {row}, code string, error bigint")

"""Nearest vectors by inner product, through randomly rotated one-bit codes.

A vector is centred and rotated, and only the signs of its components are kept,
one bit each, with its length and a correction factor. From these an inner
product is estimated without bias, with a known error. Only vectors whose
estimate could reach the nearest ones within that error are compared exactly.

Queries and candidates meet in blocks of bounded size, every query with every
candidate, so the work of a task doesn't depend on the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ERRORS = 3.0  # standard errors by which an estimate may miss
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


def one_bit_codes(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each vector, the factor that turns sums of signs into inner products, and its error."""
    turned = (vectors - centre).astype(np.float32) @ rotation(vectors.shape[1])
    length, total = np.linalg.norm(turned, axis=1), np.abs(turned).sum(1)
    factor = length ** 2 / np.maximum(total, 1e-30)
    cosine = np.minimum(total / np.maximum(length * vectors.shape[1] ** 0.5, 1e-30), 1)
    error = length * np.sqrt(1 - cosine ** 2) / np.maximum(cosine, 1e-30) / max(vectors.shape[1] - 1, 1) ** 0.5
    return np.packbits(turned > 0, axis=1), factor, error


def estimates(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], centre: np.ndarray):
    """Estimated inner products (query, candidate) and the error that each may have."""
    bits, factor, error = codes
    signs = np.unpackbits(bits, axis=1, count=queries.shape[1]).astype(np.float32) * 2 - 1
    products = (queries @ rotation(queries.shape[1])).astype(np.float32) @ signs.T
    return products * factor + (queries @ centre)[:, None], ERRORS * np.linalg.norm(queries, axis=1)[:, None] * error


def _search(nearest: int, centre: np.ndarray):
    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids = table.column("id").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        candidates, order = vectors[~is_query], np.argsort(ids[~is_query], kind="stable")
        candidates, known = candidates[order], ids[~is_query][order]
        queries, asked = vectors[is_query], ids[is_query]
        codes = one_bit_codes(candidates, centre)
        exact = candidates.astype(np.float64)
        from_id, to_id = np.searchsorted(known, asked), np.searchsorted(known, asked, side="right")
        rows = []
        for start in range(0, len(queries), 256):
            part = queries[start:start + 256]
            middle, error = estimates(part, codes, centre)
            own = np.zeros((len(part), len(known)), bool)
            for number in range(len(part)):  # the query's row is one of those with its id; its copies may be found
                same = np.arange(from_id[start + number], to_id[start + number])
                own[number, same[(candidates[same] == part[number]).all(1)][:1]] = True
            lowest = np.where(own, -np.inf, middle - error)
            limit = np.partition(lowest, -nearest, axis=1)[:, -nearest] if len(known) > nearest else np.full(len(part), -np.inf)
            possible = (middle + error >= limit[:, None]) & ~own
            for number in range(len(part)):
                chosen = np.flatnonzero(possible[number])
                scores = exact[chosen] @ part[number].astype(np.float64)
                best = np.argsort(-scores, kind="stable")[:nearest]
                rows.append((np.full(len(best), asked[start + number]), known[chosen[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest_vectors(vectors: DataFrame, is_query: Callable[[Column], Column], id_column: str = "vec_id", vector_column: str = "embedding",
                    nearest: int = 20) -> DataFrame:
    """For each query its ``nearest`` other vectors: query_id, rank (from 1), vec_id, score (inner product in double precision).

    ``is_query`` tells from the id whether a vector is one of the queries. Nearest come first, ties go to the
    smaller id. Vectors that are null, zero, hold null or non-finite components or
    differ in length from most others take no part, nor do rows with a null id. Rows
    that repeat an id are candidates of their own, for a query with that id too. Only
    the query's own row isn't, the smallest vector with its id. An empty table gives an
    empty result.
    """
    kind = "array<double>" if vectors.schema[vector_column].dataType.simpleString() == "array<double>" else "array<float>"
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"))
              .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists("vector", lambda x: x != 0)))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    usable = usable.where(F.size("vector") == size)
    means = usable.agg(*[F.avg(F.get("vector", F.lit(i))).alias(f"m{i}") for i in range(size)]).first()
    centre = np.array([m or 0.0 for m in means], np.float32)
    queries = usable.where(is_query(F.col("id"))).groupBy("id").agg(F.min("vector").alias("vector"))
    query_blocks, blocks = -(-max(1, queries.count()) // QUERY_BLOCK), -(-max(1, count) // CANDIDATE_BLOCK)
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(place(query_blocks).alias("query_block"), every(blocks).alias("block"), "id", "vector", F.lit(True).alias("is_query"))
    stored = usable.select(every(query_blocks).alias("query_block"), place(blocks).alias("block"), "id", "vector", F.lit(False).alias("is_query"))
    found = asked.unionAll(stored).groupBy("query_block", "block").applyInArrow(
        _search(nearest, centre), "query_id bigint, vec_id bigint, score double")
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")).where(
        f"rank <= {nearest}").select("query_id", "rank", "vec_id", "score")

"""Which copy of a repeated piece of text stays: the first, by id and then by place in the text.

Pieces (hash, id) are reduced to one row for each hash before anything returns
to the texts, and each text learns only which pieces it is first to hold. A
piece with very many copies therefore costs one row for each task, not a join
on a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import in_small_batches
from roadflow.llm.texts import Slice, mix, slices


def with_first_copies(documents: DataFrame, id_column: str, text_column: str,
                      pieces: Callable[[Slice], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``documents`` as a struct ``document`` beside ``firsts``, the hashes that each one is first to hold.

    ``pieces`` gives the hashes and rows of the pieces of a slice.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values, rows = pieces(part)
                _, once = np.unique(in_row(values, rows), return_index=True)
                ids = batch.column("id").take(pa.array(part.first + rows[once]))
                yield pa.RecordBatch.from_arrays([pa.array(values[once].view(np.int64)), ids], ["hash", "id"])

    firsts = (in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .mapInArrow(emit, f"hash bigint, id {id_type}")
              .groupBy("hash").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_list("hash").alias("firsts")))
    whole = documents.select(F.struct("*").alias("document"))
    return (whole.join(firsts, F.col(f"document.{id_column}").eqNullSafe(F.col("id")), "left")
            .select("document", F.coalesce("firsts", F.array().cast("array<bigint>")).alias("firsts")))


def in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that also tell the rows of a slice apart."""
    return mix(values + mix(rows.astype(np.uint64) + np.uint64(1)))


def later_copies(values: np.ndarray, rows: np.ndarray, part: Slice, firsts: pa.Array) -> np.ndarray:
    """True for pieces, in text order, of which an earlier copy exists in another text or in the same one."""
    own = firsts.slice(part.first, part.last - part.first)
    told = in_row(own.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())))
    marked = in_row(values, rows)
    later = ~np.isin(marked, told)
    _, once = np.unique(marked, return_index=True)
    again = np.ones(len(values), bool)
    again[once] = False
    return later | again

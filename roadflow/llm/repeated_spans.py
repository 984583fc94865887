"""Removal of byte strings that occur more than once in a corpus.

A *window* is a string of ``min_bytes`` bytes inside one text. Every byte that
lies in a window which also starts anywhere else in the corpus is removed.

Sorting all suffixes of a large corpus would move many times its size, so the
suffixes are sampled and their order is refined recursively, as induced sorting
does. Each window is represented by one sampled suffix, its *anchor*: the place
in the window's first half whose next bytes have the smallest hash. Equal
windows have equal anchors at equal distances, and neighbouring windows share
theirs, so one tuple stands for about seventy windows (a *cell*). For each cell
two hashes are counted over the corpus with Spark's external shuffle:

* *common*, the text that all its windows share: if unique, no window repeats;
* *spanning*, the text from the first window's start to the last one's end: if
  it repeats, every window repeats.

Cells that neither decides lie at the edges of repeated passages. They are cut
into narrower cells, and at last into single windows, which are always decided.
Of the cells with one spanning text, a single one goes on with them, so that
the undecided still find their match.

Each hash is answered to one text only, its sole or first owner; silence means
"repeats". So a passage with very many copies never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.tables import in_small_batches, kept_table, row_key
from roadflow.llm.texts import Slice, Substrings, mix, slices

ANCHOR_BYTES = 16
NARROWER = (32, 1)


def anchored_cells(part: Slice, hashes: Substrings, min_bytes: int) -> np.ndarray:
    """Rows (first window, last window, anchor) for all windows of a slice, in text order."""
    reach = min_bytes // 2 - ANCHOR_BYTES + 1
    length = len(part.data)
    if length < min_bytes:
        return np.zeros((0, 3), np.int64)
    places = np.arange(length - ANCHOR_BYTES + 1)
    order = hashes.hashes(places, places + ANCHOR_BYTES)
    order = (order & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    least, width = order, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = length - min_bytes + 1
    least = np.minimum(least[:count], least[reach - width:reach - width + count])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(length + 2, np.int32)
    roomy = np.diff(part.bounds) >= min_bytes
    inside[part.bounds[:-1][roomy]] += 1
    np.subtract.at(inside, part.bounds[1:][roomy] - min_bytes + 1, 1)
    inside = np.cumsum(inside)[:count] > 0
    change = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    last = np.append(first[1:], count) - 1
    used = inside[first]
    return np.column_stack([first[used], last[used], anchors[first[used]]])


def narrower_cells(cells: np.ndarray, width: int) -> np.ndarray:
    """Cut cells at distances from their anchors that are multiples of ``width``."""
    far, near = (cells[:, 2] - cells[:, 0]) // width, (cells[:, 2] - cells[:, 1]) // width
    pieces = far - near + 1
    source = np.repeat(np.arange(len(cells)), pieces)
    step = np.repeat(far, pieces) - (np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    anchor = cells[source, 2]
    first = np.maximum(cells[source, 0], anchor - step * width - width + 1)
    last = np.minimum(cells[source, 1], anchor - step * width)
    return np.column_stack([first, last, anchor])


def cell_hashes(cells: np.ndarray, hashes: Substrings, width: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Common and spanning hash of each cell; common ones are even, spanning ones odd."""
    first, last, anchor = cells.T
    nearest = anchor - (anchor - last) // width * width
    common = hashes.hashes(nearest, nearest - width + 1 + min_bytes)
    common = mix(common + ((anchor - last) // width).astype(np.uint64))
    spanning = hashes.hashes(first, last + min_bytes)
    return (common & ~np.uint64(1)).view(np.int64), (spanning | np.uint64(1)).view(np.int64)


def _cells_of(part: Slice, hashes: Substrings, stored, width: int, min_bytes: int) -> np.ndarray:
    """The cells to decide now: all windows at first, later those that a table row keeps as open."""
    if stored is None:
        return anchored_cells(part, hashes, min_bytes)
    rows = stored.slice(part.first, part.last - part.first)
    counts = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy().astype(np.int64).reshape(-1, 3)
    return narrower_cells(flat + np.repeat(part.bounds[:-1], counts // 3)[:, None], width)


def _emit(width: int, min_bytes: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column("owner").to_numpy()
            stored = batch.column("open") if "open" in batch.schema.names else None
            for part in slices(batch.column("text")):
                hashes = Substrings(part.data)
                cells = _cells_of(part, hashes, stored, width, min_bytes)
                if not len(cells):
                    continue
                owner = pa.array(owners[part.first + part.owners(cells[:, 0])])
                for values in cell_hashes(cells, hashes, width, min_bytes)[:1 if width == 1 else 2]:
                    yield pa.RecordBatch.from_arrays([pa.array(values), owner], ["hash", "owner"])

    return keys


def _decide(width: int, min_bytes: int):
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = batch.column("open") if "open" in batch.schema.names else None
            sole, led = batch.column("sole"), batch.column("led")
            removed, still_open = [], []
            for part in slices(batch.column("text")):
                hashes = Substrings(part.data)
                cells = _cells_of(part, hashes, stored, width, min_bytes)
                rows = part.owners(cells[:, 0]) if len(cells) else np.zeros(0, np.int64)
                edges = np.searchsorted(rows, np.arange(part.last - part.first + 1))
                common, spanning = cell_hashes(cells, hashes, width, min_bytes)
                told = sole.slice(part.first, part.last - part.first).flatten().to_numpy()
                matched = ~np.isin(common, told)
                if width == 1:
                    repeats, undecided = matched, np.zeros(len(cells), bool)
                else:
                    repeats = matched & ~np.isin(spanning, told)
                    leads = np.isin(spanning, led.slice(part.first, part.last - part.first).flatten().to_numpy())
                    undecided = matched & (~repeats | leads)
                local = cells - part.bounds[rows][:, None]
                for row in range(part.last - part.first):
                    own = slice(edges[row], edges[row + 1])
                    spans = local[own][repeats[own]][:, :2] + [0, min_bytes]
                    removed.append(spans.reshape(-1))
                    still_open.append(local[own][undecided[own]].reshape(-1))
            columns = {name: batch.column(name) for name in ("id", "text", "owner")}
            before = batch.column("removed").to_pylist() if "removed" in batch.schema.names else None
            if before:
                removed = [np.append(np.array(a, np.int64), b) for a, b in zip(before, removed)]
            columns["removed"] = pa.array([merged_spans(x) for x in removed], pa.list_(pa.int64()))
            columns["open"] = pa.array(still_open, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return decide


def merged_spans(flat: np.ndarray) -> np.ndarray:
    """Spans (start, end, start, end, ...) in order, with those that touch or overlap made one."""
    if not len(flat):
        return flat.astype(np.int64)
    spans = flat.reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    fresh = np.append(True, spans[1:, 0] > reach[:-1])
    return np.column_stack([spans[fresh, 0], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(spans) - 1)]]).reshape(-1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        removed = batch.column("removed").to_pylist()
        for part in slices(batch.column("text")):
            for row in range(part.last - part.first):
                text = part.data[part.bounds[row]:part.bounds[row + 1]]
                spans = removed[part.first + row]
                edges = [0, *spans, len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_pydict(
            {"id": batch.column("id"), "removed": batch.column("removed"), "kept": pa.array(kept, pa.binary())})


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_bytes: int = 400) -> DataFrame:
    """Texts without the bytes covered by any ``min_bytes``-byte string that starts more than once.

    Returns one row per input row: the id column, ``removed`` (array of long:
    start and end of each maximal removed run, in bytes of the UTF-8 text, ends
    exclusive) and ``kept`` (binary: the remaining bytes in order).

    A null text counts as an empty one. Rows that repeat, ids that repeat and
    null ids are separate texts, so equal texts of ``min_bytes`` bytes or more lose
    everything. An empty table gives an empty result. Other columns are ignored.
    Strings are told apart by 64-bit hashes.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    source = in_small_batches(documents).select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    state = source.withColumn("owner", row_key("id", "text"))
    row_schema = f"id {id_type}, text string, owner bigint, removed array<bigint>, open array<bigint>"
    finished = []
    for width in (min_bytes // 2 - ANCHOR_BYTES + 1, *NARROWER):
        carried = [c for c in state.columns if c != "id"]
        answers = (state.select(*carried).mapInArrow(_emit(width, min_bytes), "hash bigint, owner bigint")
                   .groupBy("hash").agg(F.count("*").alias("times"), F.min("owner").alias("owner"))
                   .where("times = 1 or hash & 1 = 1").groupBy("owner")
                   .agg(F.collect_list(F.when(F.col("times") == 1, F.col("hash"))).alias("sole"),
                        F.collect_list(F.when(F.col("times") > 1, F.col("hash"))).alias("led")))
        nothing = F.array().cast("array<bigint>")
        decided = (state.join(answers, "owner", "left")
                   .withColumns({c: F.coalesce(c, nothing) for c in ("sole", "led")})
                   .mapInArrow(_decide(width, min_bytes), row_schema))
        decided = kept_table(decided, "repeated-spans")
        finished.append(decided.where(F.size("open") == 0))
        state = decided.where(F.size("open") > 0)
    everything = reduce(DataFrame.unionAll, finished).select("id", "text", "removed")
    return (everything.mapInArrow(_cut, f"id {id_type}, removed array<bigint>, kept binary")
            .withColumnRenamed("id", id_column))

"""Removal of repeated runs of lines.

The corpus is read as one sequence of line ids. What matters of its suffix array
is where suffixes agree over a run that is heavy enough, so suffixes are named
by prefix doubling: the name of 2^(k+1) lines is made from the names of its two
halves, and two overlapping names identify a run of any length. Suffixes with
equal names form one interval of common prefix; its first member stays, and the
runs of the others are deleted.

For each line, the shortest heavy run that starts there and the shortest that
ends there are looked up. Together these runs cover exactly the lines of all
heavy runs that repeat, however long those are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.first_copies import later_copies, with_first_copies
from roadflow.llm.texts import WHITE, Slice, Substrings, mix, slices


def line_spans(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (without the line feed) and row of every line of a slice."""
    feeds = np.flatnonzero(part.data == 10)
    starts = np.sort(np.concatenate([part.bounds[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, part.bounds[1:]]))
    rows = np.repeat(np.arange(len(part.bounds) - 1), 1 + np.diff(np.searchsorted(feeds, part.bounds)))
    return starts, ends, rows


def heavy_runs(part: Slice, min_bytes: int):
    """Lines of a slice and its shortest runs of at least ``min_bytes`` bytes.

    Returns line starts, ends and rows, the lines that are not blank, and for each run its
    first and last such line (exclusive) and its name. Blank lines take no part.
    """
    starts, ends, rows = line_spans(part)
    solid = np.append(0, np.cumsum(~WHITE[part.data]))
    used = np.flatnonzero(solid[ends] > solid[starts])
    row, names = rows[used], [Substrings(part.data).hashes(starts[used], ends[used])]
    weight = np.append(0, np.cumsum(ends[used] - starts[used]))
    begin, finish = np.searchsorted(row, row), np.searchsorted(row, row, side="right")
    places = np.arange(len(used))
    last = np.searchsorted(weight, weight[:-1] + min_bytes)
    first = np.searchsorted(weight, weight[1:] - min_bytes, side="right") - 1
    forward, backward = last <= finish, first >= begin
    runs = np.concatenate([np.column_stack([places, last])[forward], np.column_stack([first, places + 1])[backward]])
    runs = np.unique(runs, axis=0) if len(runs) else runs.reshape(0, 2)
    length = runs[:, 1] - runs[:, 0]
    level = np.frexp(length.astype(float))[1] - 1
    while len(names) <= level.max(initial=0):
        step = 1 << (len(names) - 1)
        following = np.append(names[-1][step:], np.zeros(min(step, len(used)), np.uint64))
        names.append(mix(names[-1] + mix(following)))
    table = np.array(names)
    name = mix(table[level, runs[:, 0]] + mix(table[level, runs[:, 1] - (1 << level)] + length.astype(np.uint64)))
    return (starts, ends, rows), used, runs, name


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_bytes: int = 1) -> DataFrame:
    """``documents`` with every repeated run of lines deleted from the text, except for its first copy.

    A run is one or more consecutive lines with at least ``min_bytes`` bytes in
    all. By default every line that is not blank counts alone, however short, so
    short boilerplate between unique lines goes too. With a larger value short
    lines count only within a longer passage, which suits code and verse. The copy
    in the smallest id stays, or the earliest one within a text.

    Returns the input columns, whatever their names, and one row per input row.
    A text that loses every line becomes empty; a null text stays null. Rows with
    equal ids (or null ids) do not delete each other's lines. Line feeds separate
    lines, blank lines stay, and an empty table gives an empty result.
    """

    def pieces(part: Slice):
        (_, _, rows), used, runs, name = heavy_runs(part, min_bytes)
        return name, rows[used[runs[:, 0]]]

    @F.arrow_udf("string")
    def kept_lines(texts: pa.Array, firsts: pa.Array) -> pa.Array:
        kept = []
        for part in slices(texts):
            (starts, ends, rows), used, runs, name = heavy_runs(part, min_bytes)
            gone = runs[later_copies(name, rows[used[runs[:, 0]]], part, firsts)]
            depth = np.zeros(len(used) + 1, np.int64)
            np.add.at(depth, gone[:, 0], 1)
            np.subtract.at(depth, gone[:, 1], 1)
            stays = np.ones(len(starts), bool)
            stays[used] = np.cumsum(depth)[:-1] == 0
            edges = np.searchsorted(rows, np.arange(part.last - part.first + 1))
            for row in range(part.last - part.first):
                own = slice(edges[row], edges[row + 1])
                if stays[own].all():
                    kept.append(part.data[part.bounds[row]:part.bounds[row + 1]].tobytes())
                else:
                    spans = zip(starts[own][stays[own]], ends[own][stays[own]])
                    kept.append(b"\n".join(part.data[a:b].tobytes() for a, b in spans))
        return pa.array(kept, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())

    found = with_first_copies(documents, id_column, text_column, pieces)
    # Not to be computed again for a filter on the result.
    text = kept_lines.asNondeterministic()(F.col(f"document.`{text_column}`"), F.col("firsts"))
    return found.withColumn("kept", text).select(
        *[F.col("kept" if c == text_column else f"document.`{c}`").alias(c) for c in documents.columns])

"""Removal of repeated passages by content-defined chunks.

A *window* is a string of ``min_bytes`` bytes inside one text, and a passage
repeats where its windows have earlier copies. A gear hash rolls over 32 bytes;
each window belongs to the place in it where that hash is smallest, its *seed*.
Neighbouring windows with one seed form a chunk. Seeds depend on the window's
bytes alone, so copies of a window fall into chunks with equal seeds wherever
they stand, and every repeated passage has at least one.

Most seeds occur once, and so do all windows of their chunks. The other chunks
are compared whole; those whose seed occurs in differing chunks lie at the ends
of passages, and are compared window by window to find where those begin and end.
A *block* spares most of these comparisons: the windows of a chunk that begin at
much the same distance from the seed share most of their bytes, the block's *core*,
and where that occurs once, so do they.

Each hash is answered only to the text that is first to hold it; silence means
that an earlier copy exists. So a passage with very many copies never gathers
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.first_copies import in_row, later_copies
from roadflow.llm.tables import in_small_batches, kept_table
from roadflow.llm.texts import WHITE, Slice, Substrings, slices

GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, dtype=np.uint32)
GEAR_BYTES = 32
BLOCK = 16
CHUNK = ("first", "last", "seed")


def chunks(part: Slice, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and seed of every chunk of a slice, in text order."""
    count = len(part.data) - min_bytes + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    rolled, width = GEAR[part.data], 1
    while width < GEAR_BYTES:
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint32(width)
        rolled, width = longer, 2 * width
    rolled = rolled[GEAR_BYTES - 1:].astype(np.uint64)
    least, width, reach = rolled << np.uint64(32) | np.arange(len(rolled), dtype=np.uint64), 1, min_bytes - GEAR_BYTES + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[reach - width:reach - width + count])
    seeds = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = part.owners(np.arange(count))
    inside = np.arange(count) + min_bytes <= part.bounds[rows + 1]
    first = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])))
    last = np.append(first[1:], count) - 1
    used = inside[first]
    return first[used], last[used], seeds[first[used]]


def seed_hashes(hashes: Substrings, seeds: np.ndarray) -> np.ndarray:
    """Hashes of seeds; they are multiples of 4, those of cores are 2 more than one, and those of whole chunks are odd."""
    return hashes.hashes(seeds, seeds + GEAR_BYTES) & ~np.uint64(3)


def core_hashes(hashes: Substrings, cores: np.ndarray, min_bytes: int) -> np.ndarray:
    return hashes.hashes(cores, cores + min_bytes - BLOCK + 1) & ~np.uint64(3) | np.uint64(2)


def blocks(first: np.ndarray, last: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk and start of the core of every block.

    Blocks are counted from the seed, so that equal windows lie in blocks with equal cores. A block's
    last window starts with the core, and its first one ``BLOCK`` - 1 bytes before.
    """
    nearest = (seeds - last) // BLOCK
    counts = (seeds - first) // BLOCK - nearest + 1
    owners = np.repeat(np.arange(len(seeds)), counts)
    return owners, seeds[owners] - BLOCK * (np.arange(len(owners)) + np.repeat(nearest - np.cumsum(counts) + counts, counts))


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of runs that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def flat(column: pa.Array, part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column for the rows of a slice, and the row of each."""
    own = column.slice(part.first, part.last - part.first)
    return own.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))


def shared_hashes(part: Slice, hashes: Substrings, shared: dict[str, pa.Array], min_bytes: int):
    """First windows, last windows, seeds and rows of a slice's shared chunks, and hashes of their seeds and of them as a whole."""
    first, rows = flat(shared["first"], part)
    start = part.bounds[rows]
    first, last, seeds = (start + x for x in (first, flat(shared["last"], part)[0], flat(shared["seed"], part)[0]))
    return first, last, seeds, rows, seed_hashes(hashes, seeds), hashes.hashes(first, last + min_bytes) | np.uint64(1)


def compared_chunks(part: Slice, hashes: Substrings, shared: dict[str, pa.Array], min_bytes: int):
    """Spans with an earlier copy, and the starts of windows that whole chunks leave undecided.

    ``shared`` has the chunks whose seeds occur more than once, and ``hash`` and ``times`` of the
    seeds and chunks that each text is first to hold, and of the cores that it alone holds once.
    """
    first, last, seeds, rows, seed, whole = shared_hashes(part, hashes, shared, min_bytes)
    known, owners = flat(shared["hash"], part)
    told = in_row(known.view(np.uint64), owners)
    order = np.argsort(told)
    told, times = np.append(told[order], np.uint64(0)), np.append(flat(shared["times"], part)[0][order], 0)

    def count(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        marked = in_row(values, rows)
        place = np.searchsorted(told[:-1], marked)
        return np.where(told[place] == marked, times[place], 0)

    later = later_copies(whole, rows, part, shared["hash"])
    mixed = np.flatnonzero(~later & (count(seed, rows) != count(whole, rows)))
    owners, cores = blocks(first[mixed], last[mixed], seeds[mixed])
    again = count(core_hashes(hashes, cores, min_bytes), rows[mixed][owners]) != 1
    owners, cores = mixed[owners[again]], cores[again]
    starts = np.maximum(first[owners], cores - BLOCK + 1)
    windows = np.sort(runs(starts, np.minimum(last[owners], cores) - starts + 1))
    return np.column_stack([first, last + min_bytes])[later], windows


def whole_words(part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the passages that spans make up, without parts of words and outer white space.

    Ends of the text stay ends. Where no word begins or ends within 32 bytes, as in scripts
    without spaces, the passage is cut between characters.
    """
    length = len(part.data)
    depth = np.zeros(length + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    gone = np.append(np.cumsum(depth)[:-1] > 0, False)
    edge = np.zeros(length + 1, bool)
    edge[part.bounds] = True
    before = np.append(False, gone[:-1])
    starts, ends = np.flatnonzero(gone & (edge | ~before)), np.flatnonzero(before & (edge | ~gone))
    solid = np.append(~WHITE[part.data], False)
    after = np.append(False, solid[:-1])
    heads = np.append((part.data & 0xC0) != 0x80, True)
    character, word = (np.append(np.flatnonzero(x), 2 * length + GEAR_BYTES) for x in (heads, solid & (edge | ~after)))
    near = word[np.searchsorted(word, starts)]
    starts = np.where(edge[starts], starts, np.where(near - starts <= GEAR_BYTES, near, character[np.searchsorted(character, starts)]))
    character, word = (np.append(-GEAR_BYTES - 1, np.flatnonzero(x)) for x in (heads, after & (edge | ~solid)))
    near = word[np.searchsorted(word, ends, side="right") - 1]
    ends = np.where(edge[ends], ends, np.where(ends - near <= GEAR_BYTES, near, character[np.searchsorted(character, ends, side="right") - 1]))
    return starts, ends


def _first_holders(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("hash").agg(F.count("*").alias("times"), F.min("id").alias("id"))


def _kept(df: DataFrame) -> DataFrame:
    """Write ``df``, and free the disk that its shuffles took as soon as it is written."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return kept_table(df, "repeated-passages")
    finally:
        conf.set(key, before)


def remove_repeated_chunks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_bytes: int = 100) -> DataFrame:
    """``documents`` without the passages of which an earlier copy exists, and the bytes each text lost.

    A passage is any string of at least ``min_bytes`` bytes (32 or more), and goes
    from its first whole word to its last, so that the words around it neither lose
    letters nor run together; shorter repeats are left as ordinary phrasing. The
    copy in the smallest id stays, or the earliest one within a text; of a pattern
    repeated without a break, one period stays.

    Returns the input columns and ``removed_bytes`` (long; it replaces a column of
    that name), one row per input row. A null text stays null and loses 0 bytes.
    Rows with equal ids (or null ids) do not delete each other's text. An empty
    table gives an empty result. Strings are told apart by 64-bit hashes.
    """
    if min_bytes < GEAR_BYTES:
        raise ValueError(f"min_bytes must be {GEAR_BYTES} or more")
    id_type = documents.schema[id_column].dataType.simpleString()
    id_field, text_field = F.col(f"document.`{id_column}`"), F.col(f"document.`{text_column}`")

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                seeds = chunks(part, min_bytes)[2]
                ids = batch.column("id").take(pa.array(part.first + part.owners(seeds)))
                yield pa.RecordBatch.from_arrays([pa.array(seed_hashes(Substrings(part.data), seeds).view(np.int64)), ids], ["hash", "id"])

    @F.arrow_udf("struct<first:array<int>,last:array<int>,seed:array<int>>")
    def shared_chunks(texts: pa.Array, sole: pa.Array) -> pa.Array:
        found, sizes = [np.zeros((3, 0), np.int32)], [np.zeros(1, np.int64)]
        for part in slices(texts):
            first, last, seeds = chunks(part, min_bytes)
            hashes, rows = Substrings(part.data), part.owners(first)
            known, owners = flat(sole, part)
            shared = ~np.isin(in_row(seed_hashes(hashes, seeds), rows), in_row(known.view(np.uint64), owners))
            start = part.bounds[rows]
            found.append(np.array([first - start, last - start, seeds - start], np.int32)[:, shared])
            sizes.append(np.bincount(rows[shared], minlength=part.last - part.first))
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(x)) for x in np.concatenate(found, axis=1)], CHUNK)

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = {c: batch.column(c) for c in CHUNK}
            for part in slices(batch.column("text")):
                hashes = Substrings(part.data)
                first, last, seeds, rows, seed, whole = shared_hashes(part, hashes, shared, min_bytes)
                owners, cores = blocks(first, last, seeds)
                for values, held in ((seed, rows), (whole, rows), (core_hashes(hashes, cores, min_bytes), rows[owners])):
                    ids = batch.column("id").take(pa.array(part.first + held))
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), ids], ["hash", "id"])

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("document")
            shared = {c: batch.column(c) for c in (*CHUNK, "hash", "times")}
            for part in slices(document.field(text_column)):
                hashes = Substrings(part.data)
                windows = compared_chunks(part, hashes, shared, min_bytes)[1]
                ids = document.field(id_column).take(pa.array(part.first + part.owners(windows)))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.hashes(windows, windows + min_bytes).view(np.int64)), ids], ["hash", "id"])

    @F.arrow_udf("struct<text:string,removed:bigint>")
    def without_copies(texts: pa.Array, first: pa.Array, last: pa.Array, seed: pa.Array,
                       known: pa.Array, times: pa.Array, firsts: pa.Array) -> pa.Array:
        shared = dict(zip((*CHUNK, "hash", "times"), (first, last, seed, known, times)))
        kept, removed = [], []
        for part in slices(texts):
            hashes = Substrings(part.data)
            spans, windows = compared_chunks(part, hashes, shared, min_bytes)
            again = windows[later_copies(hashes.hashes(windows, windows + min_bytes), part.owners(windows), part, firsts)]
            starts, ends = whole_words(part, np.append(spans[:, 0], again), np.append(spans[:, 1], again + min_bytes))
            depth = np.zeros(len(part.data) + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.subtract.at(depth, ends, 1)
            stays = np.cumsum(depth)[:-1] == 0
            for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                kept.append(part.data[a:b][stays[a:b]].tobytes())
                removed.append(b - a - len(kept[-1]))
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary(), mask=missing).cast(pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])

    nothing = F.array().cast("array<bigint>")
    sole = (_first_holders(in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                           .mapInArrow(emit_seeds, f"hash bigint, id {id_type}"))
            .where("times = 1").groupBy("id").agg(F.collect_list("hash").alias("sole")))
    # Not to be computed again for a filter on the result.
    compared = _kept(documents.select(F.struct("*").alias("document")).join(sole, id_field.eqNullSafe(F.col("id")), "left")
                     .select("document", shared_chunks.asNondeterministic()(text_field, F.coalesce("sole", nothing)).alias("chunk")))
    repeated = compared.where(F.size("chunk.first") > 0)
    told = _kept(_first_holders(repeated.select(id_field.alias("id"), text_field.alias("text"), "chunk.*")
                                .mapInArrow(emit_chunks, f"hash bigint, id {id_type}"))
                 .where("times = 1 or (hash & 3) != 2")
                 .groupBy("id").agg(F.collect_list(F.struct("hash", "times")).alias("told")))
    repeated = repeated.join(told, id_field.eqNullSafe(F.col("id")), "left").select(
        "document", "chunk.*", F.coalesce("told.hash", nothing).alias("hash"), F.coalesce("told.times", nothing).alias("times"))
    # Whole documents go in, as below, so that both uses share one shuffle of the texts.
    firsts = (_first_holders(repeated.mapInArrow(emit_windows, f"hash bigint, id {id_type}"))
              .groupBy("id").agg(F.collect_list("hash").alias("firsts")))
    result = without_copies.asNondeterministic()(text_field, *CHUNK, "hash", "times", F.coalesce("firsts", nothing))
    cut = repeated.join(firsts, id_field.eqNullSafe(F.col("id")), "left").select("document", result.alias("result"))
    whole = compared.where(F.size("chunk.first") == 0).select(
        "document", F.struct(text_field.alias("text"), F.lit(0).cast("long").alias("removed")).alias("result"))
    return whole.unionAll(cut).select(
        *[F.col("result.text" if c == text_column else f"document.`{c}`").alias(c) for c in documents.columns if c != "removed_bytes"],
        F.col("result.removed").alias("removed_bytes"))

"""Groups of near-duplicate texts: an exact similarity join on sets of word n-grams.

Two texts link when their sets of five-word shingles overlap by 75 % or more.
The join finds every link that matters for the groups, in steps that each leave
less to do and never lose a pair:

1. Take every text's smallest shingles by hash: a quarter of them, which a partner
   may lack, and ``SURE`` more, which it must have. If fewer than ``SURE`` of them
   occur in another text too, the text can't have a partner. Shingles travel packed,
   32 bits each, in ranges of their hash.
2. Equal texts go on as one. The rest are few, and their shingles are put in one
   global order, rarest first. A pair that links shares a shingle among the first
   quarter of both, so components of shared first quarters never cut a link.
3. In each component one central set is compared with all others. Most groups
   of copies are settled by that.
4. The sets that it didn't reach are stored in prefix trees, in blocks of bounded
   size, and the component's sets are looked up there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.prefix_tree import PrefixTree
from roadflow.llm.tables import in_small_batches, kept_table, row_key
from roadflow.llm.texts import Slice, shingles, slices, words

RANGE_BYTES = 16 << 20
RANGE_BITS = 8  # at least; a text has few shingles in one of 256 ranges, so more ranges hardly add rows
SURE = 64
BLOCK_SHINGLES = 1 << 20


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row of a slice, ascending, and their rows."""
    values, rows = shingles(words(part), size)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    fresh = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))[:len(values)]
    return values[fresh], rows[fresh]


def least_common(count, percent: int):
    """How many of ``count`` shingles a set must share to be similar to another one."""
    return -(-percent * count // 100)


def _pack(size: int, percent: int, bits: int):
    """The smallest shingles of each text by the first ``bits`` bits of their hash, with the number that it has there.

    ``whole`` is the size of a text's whole set in the range of its smallest shingle, and 0 in the others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column("owner").to_numpy()
            for part in slices(batch.column("text")):
                values, rows = shingle_sets(part, size)
                counts = np.bincount(rows, minlength=1)
                place = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
                whole = np.where(place == 0, counts[rows], 0)
                smallest = place < (counts - least_common(counts, percent) + SURE)[rows]
                values, rows, whole = values[smallest], rows[smallest], whole[smallest]
                ranges = (values >> np.uint64(64 - bits)).astype(np.int32)
                order = np.argsort(ranges, kind="stable")
                values = (values[order] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                rows, whole, ranges = rows[order], whole[order], ranges[order]
                edges = np.searchsorted(ranges, np.arange((1 << bits) + 1))
                for number in range(1 << bits):
                    own = slice(edges[number], edges[number + 1])
                    if own.start == own.stop:
                        continue
                    starts = np.flatnonzero(np.append(True, rows[own][1:] != rows[own][:-1]))
                    yield pa.RecordBatch.from_pydict({
                        "range": pa.array([number], pa.int32()),
                        "owners": pa.array([owners[part.first + rows[own][starts]]]),
                        "sizes": pa.array([np.diff(np.append(starts, own.stop - own.start)).astype(np.int32)]),
                        "whole": pa.array([np.add.reduceat(whole[own], starts).astype(np.int32)]),
                        "shingles": pa.array([values[own]])})

    return pack


def _count_shared(table: pa.Table) -> pa.Table:
    """How many of each text's shingles in one range of hashes another text has too; texts with nothing to tell are left out."""
    flat = {name: table.column(name).combine_chunks().flatten().to_numpy() for name in ("owners", "sizes", "whole", "shingles")}
    order = np.argsort(flat["shingles"], kind="stable")
    same = np.diff(flat["shingles"][order]) == 0
    shared = np.zeros(len(order), np.int32)
    shared[order] = np.append(False, same) | np.append(same, False)
    starts = np.cumsum(flat["sizes"]) - flat["sizes"]
    shared = np.add.reduceat(shared, starts).astype(np.int32)
    told = (shared > 0) | (flat["whole"] > 0)
    return pa.table({"owner": flat["owners"][told], "whole": flat["whole"][told], "shared": shared[told]})


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values, rows = shingle_sets(part, size)
                edges = np.searchsorted(rows, np.arange(part.last - part.first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(part.first, part.last - part.first),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(values.view(np.int64)))], ["node", "shingles"])

    return sets


def _look_up(percent: int):
    def look_up(table: pa.Table) -> pa.Table:
        """Links between the stored sets of one block and the sets looked up in it, without those that close a ring."""
        nodes, stored = table.column("node").to_pylist(), table.column("stored").to_pylist()
        column = table.column("shingles").combine_chunks()
        flat, counts = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
        _, code, times = np.unique(flat, return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
        sets = [np.sort(x).tolist() for x in np.split(rank[code], np.cumsum(counts)[:-1])]
        tree = PrefixTree([(tuple(x), node) for x, node, kept in zip(sets, nodes, stored) if kept])
        root: dict[int, int] = {}

        def find(node: int) -> int:
            while root.setdefault(node, node) != node:
                root[node] = node = root[root[node]]
            return node

        links = []
        for x, node, kept in zip(sets, nodes, stored):
            for other in () if kept else tree.similar(set(x), percent):
                if find(node) != find(other):
                    root[find(node)] = find(other)
                    links.append((node, other))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return look_up


def _similar(common, one, other, percent: int):
    return 100 * common >= percent * (one + other - common)


def links_between(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the same ``node``s as all pairs of similar sets do; input: node, shingles."""
    sized = sets.withColumn("size", F.size("shingles"))
    single = sized.select("node", "size", F.explode("shingles").alias("shingle"))
    # A set has a shingle once, so even one that all sets share is a small part of the rows.
    common = single.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1")
    # Shingles of one set alone come first in the global order and match nothing.
    first = F.expr(f"size - cast(ceil({percent} * size / 100.0) as int) + 1 - (size - size(ranked))")
    ordered = (common.groupBy("node", "size")
               .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("ranked"))
               .select("node", (F.col("size") - F.size("ranked")).alias("alone"),
                       F.explode(F.slice("ranked", F.lit(1), F.greatest(first, F.lit(0)))).alias("entry")))
    ordered = kept_table(ordered.select("node", "alone", F.col("entry.shingle").alias("shingle")), "first-shingles")
    groups = connected_components(ordered.select(F.col("node").alias("a"), F.xxhash64("shingle").alias("b")))
    members = kept_table(sized.join(groups, "node").join(ordered.select("node", "alone").distinct(), "node"), "members")
    centres = (members.groupBy("component").agg(F.min_by("node", F.struct("alone", "node")).alias("centre")))
    central = members.join(centres, (members.node == centres.centre) & (members.component == centres.component), "left_semi")
    central = kept_table(central.dropDuplicates(["node"]).select(
        "component", F.col("node").alias("centre"), F.col("shingles").alias("central"), F.col("size").alias("central_size")), "centres")
    compared = members.join(central, "component").select("component", "node", "centre", _similar(
        F.size(F.array_intersect("shingles", "central")), F.col("size"), F.col("central_size"), percent).alias("linked"))
    compared = kept_table(compared, "compared")
    stored = members.join(compared.where("not linked"), ["component", "node"], "left_semi")
    blocks = kept_table(
        members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("slices"))
        .join(stored.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")), "component"), "blocks")
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kept = stored.join(blocks, "component").select("component", place("blocks").alias("block"), every("slices").alias("slice"), "node", "shingles", F.lit(True).alias("stored"))
    looked = members.join(blocks, "component").select("component", every("blocks").alias("block"), place("slices").alias("slice"), "node", "shingles", F.lit(False).alias("stored"))
    found = kept.unionAll(looked).groupBy("component", "block", "slice").applyInArrow(_look_up(percent), "a bigint, b bigint")
    return compared.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b")).unionAll(found)


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = 5, percent: int = 75) -> DataFrame:
    """For each row its id, ``n_shingles`` (long) and ``component_id``, the smallest id it is linked to.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a text's set holds its distinct shingles of ``size`` words, or its whole
    sequence if it has fewer. Texts link when ``percent`` or more of the union of
    their sets is shared, and links carry on from text to text.

    A null text or one without words has no shingles, links with nothing and is
    its own component. Repeated rows are equal texts. A null id is the component
    only of texts that link with no other id. An empty table gives an empty result.
    """
    source = in_small_batches(documents).select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    source = source.withColumn("owner", row_key("id", "text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(RANGE_BITS, math.ceil(math.log2(max(1, total / RANGE_BYTES))))
    packed = source.select("owner", "text").mapInArrow(
        _pack(size, percent, bits), "range int, owners array<bigint>, sizes array<int>, whole array<int>, shingles array<int>")
    counted = (packed.groupBy("range").applyInArrow(_count_shared, "owner bigint, whole int, shared int")
               .groupBy("owner").agg(F.max("whole").alias("size"), F.sum("whole").alias("whole"), F.sum("shared").alias("shared")))
    # Repeated rows share an owner, so both sums count each of them.
    needed = F.expr(f"least({SURE}, ceil({percent} * size / 100.0))")
    rows = kept_table(
        source.select("id", "owner", F.xxhash64("text").alias("node")).join(counted, "owner", "left").select(
            "id", "owner", "node", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("n_shingles"),
            F.coalesce(F.col("shared") * F.col("size") >= needed * F.col("whole"), F.lit(False)).alias("candidate")), "shingle-counts")
    candidates = rows.where("candidate").groupBy("node").agg(F.min("owner").alias("owner"))
    # Repeated rows are dropped where the join has brought them together.
    texts = source.join(candidates, "owner").select("owner", "node", "text").dropDuplicates(["owner", "node"])
    sets = kept_table(texts.select("node", "text").mapInArrow(_sets(size), "node bigint, shingles array<bigint>"), "shingle-sets")
    linked = connected_components(links_between(sets, percent))
    grouped = rows.where("candidate").groupBy("node").agg(F.min("id").alias("least")).join(linked, "node", "left")
    smallest = grouped.groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("least").alias("component_id"))
    classes = kept_table(grouped.select("node", F.coalesce("component", "node").alias("component")).join(
        smallest, "component").select("node", "component_id"), "classes")
    alone = rows.where("not candidate").select("id", "n_shingles", F.col("id").alias("component_id"))
    together = rows.where("candidate").join(classes, "node").select("id", "n_shingles", "component_id")
    return together.unionAll(alone).withColumnRenamed("id", id_column)

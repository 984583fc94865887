"""Merkle manifest of a dataset: a digest for every row, group and the whole, and a proof for every row.

The rows of a group are its leaves, in order. Every ``FAN`` consecutive nodes
become one node above them, until one is left, and the groups' last nodes form a
tree of their own in the same way. A node is labelled with the interval of leaf
ranks that it covers. Its ancestors are the nodes whose intervals contain its
own, found through the bucket of ranks that they share, and its siblings are what
remains of the parent's interval without its own.

Levels shrink by ``FAN`` each, no task gets more than ``FAN`` nodes of one key,
and only digests are shuffled, never the rows' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadflow.llm.tables import kept_table

FAN = 16


def field_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of fields, each as its length in bytes, a colon and its text; a null is a dash."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``low``, their rank within the group from 0, and ``total``, the size of the group.

    The table is sorted by ranges and ranks are counted range by range, so a large group is not one task's work.
    """
    placed = kept_table(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("place", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    whole = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("count").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (earlier - F.col("first")).alias("shift"), F.sum("count").over(whole).alias("total"))
    return placed.join(parts, [group, "part"]).withColumn("low", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _with_parents(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """``nodes`` with ``path``, the digests left and right of them on every level above, and ``top``, the last node."""
    above = parents.select(
        F.col("group").alias("above_group"), F.col("low").alias("above_low"), F.col("high").alias("above_high"),
        F.col("children").alias("siblings"), F.col("path").alias("above_path"), "top")
    inside = (
        (F.col("group") == F.col("above_group")) & (F.floor(F.col("low") / span) == F.floor(F.col("above_low") / span))
        & (F.col("low") >= F.col("above_low")) & (F.col("high") <= F.col("above_high")))
    step = F.struct(
        _joined(F.filter("siblings", lambda c: c["high"] <= F.col("low"))).alias("left"),
        _joined(F.filter("siblings", lambda c: c["low"] >= F.col("high"))).alias("right"))
    return nodes.join(above, inside, "left").select(
        *nodes.columns,
        F.when(F.col("above_low").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(step), "above_path")).alias("path"),
        F.coalesce("top", "digest").alias("top"))


PATH = "array<struct<left:string,right:string>>"


def _proved(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, low, total, digest and more) with ``path`` and ``top`` of their group's tree."""
    leaves = leaves.withColumn("high", F.col("low") + 1)
    largest = leaves.agg(F.max("total")).first()[0] or 0
    levels, nodes, span = [], leaves, 1
    while span < largest:
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        nodes = nodes.where(F.col("total") > span).groupBy("group", "total", F.floor(F.col("low") / (span * FAN)).alias("bucket")).agg(children.alias("children"))
        nodes = kept_table(nodes.select(
            "group", "total", F.element_at("children", 1)["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.sha2(_joined(F.col("children")), 256).alias("digest"), "children"), "manifest-nodes")
        span *= FAN
        levels.append((span, nodes))
    if not levels:
        return leaves.withColumns({"path": F.array().cast(PATH), "top": F.col("digest")})
    above = levels[-1][1].withColumns({"path": F.array().cast(PATH), "top": F.col("digest")})
    for (span, _), below in zip(levels[::-1], [nodes for _, nodes in levels[-2::-1]] + [leaves]):
        above = _with_parents(below, above, span)
    return above


def dataset_manifest(rows: DataFrame, leaf: Column, group: Column, *order: Column) -> DataFrame:
    """``row`` (all columns of ``rows`` as a struct), ``leaf``, ``subroot`` of its group, ``root``, and ``path``.

    ``leaf`` is the row's digest, ``group`` a text and ``order`` the order in a group. Groups are ordered
    bytewise, null first. ``path`` holds the digests left and right of the row's branch on every level, from
    the row's own to the root. Null order values come first and ties are ordered by digest, so repeated rows
    get places side by side. A group of one row has that row's digest; an empty table gives an empty result.
    """
    names = [f"order{i}" for i in range(len(order))]
    leaves = kept_table(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("group"), *[o.alias(n) for o, n in zip(order, names)],
        leaf.alias("digest"), F.struct("*").alias("row")), "manifest-leaves")
    proved = _proved(ranked(leaves, "group", *names, "digest"))
    tops = kept_table(proved.where("low = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest")), "manifest-groups")
    groups = _proved(ranked(tops, "group", "name")).select(F.col("name").alias("group"), F.col("path").alias("rest"), F.col("top").alias("root"))
    return proved.join(groups, "group").select(
        "row", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all digests in a path, from the row's level upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)

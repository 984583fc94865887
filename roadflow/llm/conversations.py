"""Chat transcripts from logged turns, without the snapshots that longer logs contain.

A service that logs a conversation after every turn leaves many rows of
conversations that are beginnings of others. Each turn gets hashes of all turns
up to it. A conversation is dropped if its last turn's hashes are those of an
earlier turn in a longer conversation; what remains is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PREFIX = ["place", "hash_1", "hash_2"]


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place, their conversation's length and two hashes of all turns so far.

    The hashes are sums of the hashes of each turn and its place, so a running
    window makes them however long a conversation is.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("place", F.row_number().over(ordered))
    for seed in (1, 2):
        turn = F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), F.col("text").isNull(), "role", "text")
        placed = placed.withColumn(f"hash_{seed}", F.sum(turn.cast("decimal(20,0)")).over(running))
    return placed.withColumn("turns", F.count("*").over(Window.partitionBy("conv_id")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that no other one continues; of equal ones the smallest id."""
    hashed = with_prefix_hashes(turns)
    whole = hashed.where("place = turns").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    begun = hashed.where("place < turns").select(*PREFIX).distinct()
    return whole.join(begun, PREFIX, "left_anti").select("conv_id")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each maximal conversation: conv_id, n_turns (long) and text.

    Input: conv_id, turn, role, text; other columns are ignored. Turns are put in
    order of turn, role and text, and each is written as its role and its text
    between ``<|im_start|>`` and ``<|im_end|>``. Repeated rows are repeated turns. A
    null role is written as ``unknown``, a null text as an empty one; rows with a null
    id form one conversation. An empty table gives an empty result.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    written = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    return (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", written.alias("written")))).alias("all"))
            .select("conv_id", F.size("all").cast("long").alias("n_turns"), F.array_join("all.written", "").alias("text")))

"""Collapse logged snapshots of growing conversations and render what is left.

A chat service that logs the whole conversation after each turn leaves many copies,
each a beginning of the next. Every turn gets a hash of all turns up to it. A
conversation whose last hash is also an earlier one of a longer conversation is a
snapshot of that one and goes; of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1000


def _turns(chats: DataFrame) -> DataFrame:
    """Turns with their block, two hashes each and repeated rows once; a missing turn number goes first."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    content = [turn, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashes = [F.xxhash64(F.lit(k), *content).alias(f"h{k}") for k in (1, 2)]
    return chats.select("conv_id", turn.alias("turn"), F.floor(turn / BLOCK).alias("block"), *hashes).distinct()


def turn_prefixes(chats: DataFrame) -> DataFrame:
    """``(conv_id, turns, p1, p2)``: for each turn, how many turns there are up to it and their joint hashes.

    Blocks of turns are hashed apart and then chained, so a very long conversation
    is spread over many tasks.
    """
    turns = _turns(chats)
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "h1").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(c) for f, c in ((F.sum, "n"), (F.bit_xor, "b1"), (F.bit_xor, "b2"))))
    own = turns.select("conv_id", "block", F.count("*").over(inside).alias("m"), F.bit_xor("h1").over(inside).alias("x1"), F.bit_xor("h2").over(inside).alias("x2"))
    return own.join(blocks, ["conv_id", "block"]).select("conv_id", (F.col("m") + F.col("n")).alias("turns"), F.expr("x1 ^ b1").alias("p1"), F.expr("x2 ^ b2").alias("p2"))


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """``(conv_id, turns, copies)``: conversations that begin no longer one, each with its number of equals."""
    name = ["turns", "p1", "p2"]
    whole = _turns(chats).groupBy("conv_id").agg(F.count("*").alias("turns"), F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    kept = whole.groupBy(*name).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    prefixes = turn_prefixes(chats).join(whole.select("conv_id", F.col("turns").alias("all_turns")), "conv_id")
    return kept.join(prefixes.where("turns < all_turns").select(*name).distinct(), name, "left_anti").select("conv_id", "turns", "copies")


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def format_chats(chats: DataFrame) -> DataFrame:
    """Render the conversations that are left in ChatML: ``(conv_id, part, turns, copies, text)``.

    ``chats`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is cut into parts of
    ``BLOCK`` turn numbers, which follow each other in ``part``. Repeated rows count once,
    a null role or text as empty, and rows without a ``conv_id`` are left out.
    """
    chats = chats.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    rows = chats.join(maximal_conversations(chats), "conv_id").select("conv_id", F.floor(turn / BLOCK).alias("part"), "turns", "copies", F.struct(turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    parts = rows.groupBy("conv_id", "part", "turns", "copies").agg(F.array_sort(F.collect_set("said")).alias("said"))
    return parts.select("conv_id", "part", "turns", "copies", F.array_join(F.transform("said", _rendered), "").alias("text"))

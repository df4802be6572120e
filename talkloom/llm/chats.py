"""Chat transcripts without the snapshots that longer ones contain.

Chat logs often hold a conversation again after every turn.  A running hash over
the turns stands for each beginning of a conversation.  One whose whole hash is a
beginning of a longer conversation is a snapshot and goes; of equal conversations
the one with the least id stays.  All this works on hashes of turns; texts are
shuffled once, to render what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import stored

#: Turn numbers in a block.  Longer conversations are numbered, hashed and rendered
#: in several blocks; only the rendered blocks meet in one row.
BLOCK = 1000


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, block, place, count, beginning) for distinct rows of (conv_id, block,
    turn, role, own): the place of the turn from 1, the number of turns in the
    conversation, and a hash of all its turns up to this one."""
    inside = Window.partitionBy("conv_id", "block")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = turns.groupBy("conv_id", "block").count().select(
        "conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("count"))
    placed = turns.withColumn("place", F.row_number().over(inside.orderBy("turn", "role", "own"))).join(ahead, ["conv_id", "block"])
    placed = placed.withColumn("place", F.col("place") + F.col("ahead"))
    placed = stored(placed.select("conv_id", "block", "place", "count", F.xxhash64("place", "own").alias("own")), "turns")
    totals = placed.groupBy("conv_id", "block").agg(F.bit_xor("own").alias("total")).select(
        "conv_id", "block", F.coalesce(F.bit_xor("total").over(before), F.lit(0)).alias("earlier"))
    running = F.bit_xor("own").over(inside.orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("here", running).join(totals, ["conv_id", "block"]).select(
        "conv_id", "block", "place", "count", F.col("here").bitwiseXOR(F.col("earlier")).alias("beginning"))


def whole_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): the conversations that no longer one contains,
    each turn as ``<|role|>``, its text and ``<|end|>``.

    Turns follow in the order of turn, then role, then a hash of the text, NULLs
    first; rows that repeat exactly count once.  A NULL role is written as unknown, a
    NULL text as empty.  Rows without conv_id are left out."""
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62)))
    own = F.xxhash64(F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))
    turns = conversations.where(conversations["conv_id"].isNotNull()).select(
        "conv_id", block.alias("block"), "turn", "role", own.alias("own"), "text")
    hashed = stored(beginnings(turns.drop("text").distinct()), "beginnings")
    whole = hashed.where("place = count").groupBy("place", "beginning").agg(F.min("conv_id").alias("conv_id"))
    starts = hashed.where("place < count").select("place", "beginning").distinct()
    kept = whole.join(starts, ["place", "beginning"], "left_anti").select("conv_id")
    turn = lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("<|end|>\n"))
    blocks = turns.join(kept, "conv_id", "left_semi").groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "own", "text"))).alias("turns")).select(
        "conv_id", "block", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", turn), "").alias("text"))
    return blocks.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sort_array(F.collect_list(F.struct("block", "text"))).alias("blocks")).select(
        "conv_id", "n_turns", F.array_join("blocks.text", "").alias("text"))

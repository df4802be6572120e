"""The tree of shared beginnings of conversations that branch off one another.

A branched conversation is stored as a reference: the first turns of a base
conversation, then its own.  The tree shows how much text a cache of prefixes
would save.  The rebuilt texts are never written out:

* A sequence of turns has a fingerprint, a polynomial in the digests of its turns
  modulo a prime.  Fingerprints of two sequences give that of both in a row, and
  those of a sequence and its beginning give that of the rest.
* So each stored conversation is fingerprinted once, block by block, and a rebuilt
  beginning is the base's head combined with a part of the conversation's own.
* Equal fingerprints form a node.  Each row refers to its stored last turn by digest
  and to its parent, and a node whose members disagree in either raises an error.

Sums over subtrees need no walk of the tree.  The conversation with the least id in
a node stands for it, from some depth on for all its nodes, so each conversation
adds what it repeats of others once to every node on its path.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import row_number_by
from .quality import words_of
from .texts import map_rows, stored

PRIME = 2**127 - 1
_BASE = 0x5DEECE66D1A2B3C4D5E6F708192A3B4C
#: Turns that one task fingerprints in a row.
BLOCK = 1000


@lru_cache(maxsize=2 * BLOCK)
def _power(n: int) -> int:
    return pow(_BASE, n, PRIME)


def joined(first: int, second: int, n: int) -> int:
    """Fingerprint of a sequence followed by another one of ``n`` turns."""
    return (first * _power(n) + second) % PRIME


def rest(whole: int, first: int, n: int) -> int:
    """Fingerprint of the last ``n`` turns of a sequence that begins with ``first``."""
    return (whole - first * _power(n)) % PRIME


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def beginnings(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, before, here, words_before, n_words, turn_ref) for each turn:
    fingerprints of the turns before it and up to it, and words alike."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(100)).alias("opening"), F.size(words_of(text)).cast("long").alias("n_words"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn_ref"))
    placed = row_number_by(turns, ["conv_id"], ["turn", "role", "opening", "turn_ref"], "place")
    blocks = stored(placed.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn_ref", "n_words"))).alias("turns")), "blocks")

    def totals(batches):
        for b in batches:
            products = []
            for turns in b["turns"]:
                product = 0
                for t in turns:
                    product = joined(product, _number(t["turn_ref"][:16]), 1)
                products.append(_bytes(product))
            yield {"conv_id": b["conv_id"], "block": b["block"], "n": list(map(len, b["turns"])), "product": products,
                   "n_words": [sum(t["n_words"] for t in turns) for turns in b["turns"]]}

    def ahead(batches):
        for b in batches:
            out = {"conv_id": [], "block": [], "ahead": [], "words_ahead": []}
            for conv_id, blocks in zip(b["conv_id"], b["blocks"]):
                product = words = 0
                for part in blocks:
                    for name, value in zip(out, (conv_id, part["block"], _bytes(product), words)):
                        out[name].append(value)
                    product = joined(product, _number(part["product"]), part["n"])
                    words += part["n_words"]
            yield out

    def running(batches):
        for b in batches:
            out = {c: [] for c in ("conv_id", "place", "before", "here", "words_before", "n_words", "turn_ref")}
            for conv_id, turns, product, words in zip(b["conv_id"], b["turns"], b["ahead"], b["words_ahead"]):
                product, words = _number(product), words or 0
                for t in turns:
                    here = joined(product, _number(t["turn_ref"][:16]), 1)
                    for name, value in zip(out, (conv_id, t["place"], _bytes(product), _bytes(here), words, t["n_words"], t["turn_ref"])):
                        out[name].append(value)
                    product, words = here, words + t["n_words"]
            yield out

    several = blocks.join(blocks.where("block > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    parts = map_rows(several, totals, "conv_id long, block long, n long, product binary, n_words long").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "n", "product", "n_words"))).alias("blocks"))
    starts = map_rows(parts, ahead, "conv_id long, block long, ahead binary, words_ahead long")
    return map_rows(blocks.join(starts, ["conv_id", "block"], "left"), running,
                    "conv_id long, place long, before binary, here binary, words_before long, n_words long, turn_ref binary")


def rebuilt_beginnings(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words_before, n_words, turn_ref) for each turn of each
    rebuilt conversation.  ``turns`` are ``beginnings``; ``branches`` has (conv_id, base_id, n_head)."""
    head = branches.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= n_head").select(
        "conv_id", F.col("place").alias("depth"), F.col("here").alias("node"), F.col("before").alias("parent"), "words_before", "n_words", "turn_ref")
    heads = head.groupBy("conv_id").agg(F.max(F.struct("depth", "node", (F.col("words_before") + F.col("n_words")).alias("words"))).alias("head"))
    replaced = turns.join(branches, "conv_id").where("place = n_head").select(
        "conv_id", F.struct(F.col("here").alias("node"), (F.col("words_before") + F.col("n_words")).alias("words")).alias("replaced"))
    seams = stored(branches.join(heads, "conv_id", "left").join(replaced, "conv_id", "left").select("conv_id", "n_head", "head", "replaced"), "seams")
    own = turns.join(seams, "conv_id").where("place > n_head").select(
        "conv_id", (F.col("place") - F.col("n_head")).alias("n"), F.coalesce("head.depth", F.lit(0)).alias("n_head"),
        F.col("head.node").alias("head"), F.col("replaced.node").alias("replaced"), "before", "here",
        (F.coalesce("head.words", F.lit(0)) + F.col("words_before") - F.coalesce("replaced.words", F.lit(0))).alias("words_before"), "n_words", "turn_ref")

    def spliced(batches):
        for b in batches:
            node, parent = [], []
            for n, head, replaced, before, here in zip(*(b[c] for c in ("n", "head", "replaced", "before", "here"))):
                head, replaced = _number(head), _number(replaced)
                node.append(_bytes(joined(head, rest(_number(here), replaced, n), n)))
                parent.append(_bytes(joined(head, rest(_number(before), replaced, n - 1), n - 1)))
            yield b | {"depth": [h + n for h, n in zip(b["n_head"], b["n"])], "node": node, "parent": parent}

    return head.unionByName(map_rows(own, spliced, "conv_id long, depth long, node binary, parent binary, words_before long, n_words long, turn_ref binary"))


def _same(column: str) -> Column:
    return F.min(column).eqNullSafe(F.max(column))


def conversation_tree(conversations: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    conv_id      the least id of its members, the conversations that begin with it
    depth        its number of turns
    parent_conv_id  the conv_id of the sequence without the last turn (NULL at the top)
    n_convs, n_children, n_leaves  members, direct continuations, and sequences at or
                 below it that nothing continues
    saved_tokens words that its subtree holds once instead of once a member
    ends         ids of the members that end here, in ascending order

    ``conversations`` has (conv_id, turn, role, text).  ``branches`` (conv_id, base_id,
    n_head; one row for each conversation) replaces a conversation's first n_head turns by
    those of its base, as far as the base has them; without it, conversations stand as
    stored.  Turns follow in the order of turn, role and text, NULLs first, and repeated
    rows are repeated turns.  A NULL role or text is empty.  Rows without conv_id are left
    out.  A conversation without turns ends at the top; an empty table has no nodes."""
    ids = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    whole = ids.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("n_head"))
    branches = whole if branches is None else stored(ids.join(branches.select("conv_id", "base_id", "n_head"), "conv_id"), "branches")
    turns = stored(beginnings(conversations), "turns")
    zero = F.lit(0).cast("long")
    top = ids.select("conv_id", zero.alias("depth"), F.lit(_bytes(0)).alias("node"), F.lit(None).cast("binary").alias("parent"),
                     zero.alias("words_before"), zero.alias("n_words"), F.lit(None).cast("binary").alias("turn_ref"))
    rows = stored(rebuilt_beginnings(turns, branches).unionByName(top), "beginnings")
    nodes = stored(rows.groupBy("depth", "node").agg(
        F.min(F.struct("conv_id", "words_before")).alias("first"), F.count(F.lit(1)).alias("n_convs"), F.min("parent").alias("parent"),
        (_same("parent") & _same("turn_ref")).alias("same")), "nodes")
    if not nodes.where("NOT same").isEmpty():
        raise RuntimeError("different conversations share a fingerprint")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    below = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    placed = stored(nodes.join(above, ["depth", "parent"], "left").join(below, ["depth", "node"], "left").select(
        "depth", "node", "first", "n_convs", "parent_conv_id", F.coalesce("n_children", zero).alias("n_children")), "nodes")
    stands = placed.groupBy("first.conv_id").agg(F.min(F.struct("depth", "first.words_before")).alias("since"), F.max(F.col("n_children") == 0).alias("leaf"))
    ends = rows.groupBy("conv_id").agg(F.max("depth").alias("last"), F.max(F.col("words_before") + F.col("n_words")).alias("words"))
    # Words of each conversation's turns up to where it begins to stand for its nodes.
    shares = stored(ends.join(stands, "conv_id", "left").select(
        "conv_id", "last", F.coalesce("since.words_before", "words").alias("repeated"), F.coalesce("leaf", F.lit(False)).alias("leaf")), "shares")
    sums = rows.join(shares, "conv_id").groupBy("depth", "node").agg(
        F.count_if("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("repeated") - F.col("words_before"), zero)).alias("saved_tokens"),
        F.sort_array(F.collect_list(F.when(F.col("depth") == F.col("last"), F.col("conv_id")))).alias("ends"))
    return placed.join(sums, ["depth", "node"]).select(
        F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")

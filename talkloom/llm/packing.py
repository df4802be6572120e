"""Packing: concatenate all tokenised documents and cut fixed-length sequences.

The documents form one long token stream.  Each task numbers its tokens from 0
and stores them with its index; running sums over the tasks' totals (one row a
task) give each document its place in the whole stream, and sequence borders
then cut it into pieces.  No document moves between tasks, and only the last
sequence is short.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import id_and_text, map_rows, stored

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word with the white space before it.  SPLIT never joins a non-space with a
#: space after it, so such pieces can be tokenised one by one.
_PIECE = re.compile(r"[ \n\r\t]*[^ \n\r\t]+|[ \n\r\t]+")
#: Other white space could stand in a run with these four.
_RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: The vocabulary's one special token: where a text names it, it gets its own id.
MARK, MARK_ID = "<|endoftext|>", 50256


class PieceIds(dict):
    """Token ids (little-endian unsigned 32-bit) by piece; empties itself when full."""

    def __init__(self, ranks_file: str, limit: int = 600_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.limit = limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = np.array(self.encode(piece), "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        if MARK in text:
            return np.array([MARK_ID], "<u4").tobytes().join(map(self.of, text.split(MARK)))
        if _RARE_SPACE.search(text):
            return np.array(self.encode(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def tokenised(docs: DataFrame, ranks_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids, n, task, before): a document's ids with ``end_id`` after them,
    its task, and that task's tokens before it."""
    def rows(batches):
        ids_of, end, task, before = PieceIds(ranks_file), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for b in batches:
            ids = [ids_of.of(t or "") + end for t in b["text"]]
            n = [len(x) // 4 for x in ids]
            starts = before + np.cumsum([0, *n])
            before = int(starts[-1])
            yield {"doc_id": b["doc_id"], "ids": ids, "n": n, "task": [task] * len(n), "before": starts[:-1]}

    return map_rows(docs, rows, "doc_id long, ids binary, n long, task int, before long")


def pack(docs: DataFrame, sequence_length: int = 2048, end_id: int = 1, ranks_file: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document that lies in one sequence: doc_id,
    start (the document's tokens before it), length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    A NULL or empty text is the end token alone.  Rows that share an id are
    packed as documents of their own.  An empty table gives no rows.  The text
    ``<|endoftext|>`` becomes the vocabulary's special token, as in its tokenizer.
    ``ranks_file`` is a tiktoken rank file, by default byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = stored(tokenised(id_and_text(docs, id_col, text_col), ranks_file, end_id), "tokens")
    totals = tokens.groupBy("task").agg(F.max(F.col("before") + F.col("n")).alias("total"))
    by_task = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("total").over(by_task), F.lit(0)).alias("ahead"))
    size = F.lit(sequence_length).cast("long")
    # One row for each task of the step before: small enough for every executor.
    placed = tokens.join(F.broadcast(offsets), "task").withColumn("at", F.col("ahead") + F.col("before"))
    pieces = placed.select("doc_id", "ids", "n", "at", F.explode(F.sequence(
        F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("n") - 1) / size))).alias("sequence_id"))
    low = F.greatest(F.col("at"), F.col("sequence_id") * size)
    high = F.least(F.col("at") + F.col("n"), (F.col("sequence_id") + 1) * size)
    cut = pieces.select("doc_id", (low - F.col("at")).alias("start"), (high - low).alias("length"), "ids",
                        F.col("n").alias("doc_tokens"), "sequence_id", (low - F.col("sequence_id") * size).alias("offset"))
    return cut.withColumn("ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))

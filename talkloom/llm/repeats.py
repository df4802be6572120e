"""Exact removal of passages that occur more than once in a corpus.

A passage of ``width`` words can only repeat if the windows of half that length
in it do.  So the search goes up in levels that double:

1. Of the half-length windows inside each full window, the one with the least
   hash speaks for it.  Equal passages choose equal ones, so only about a tenth
   of all windows are counted over the corpus.
2. Only where that window repeats, the full window of twice the length is formed
   and counted.  Windows found once are few there and go back to their
   documents; all others repeat.

Texts move once, to meet the repeated half windows of their document.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, map_rows, stored, window_hashes, word_hashes


def spokesmen(h: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The half-length windows' hashes, and for each full window the position of the
    one that speaks for it."""
    half = window_hashes(h, max(1, width // 2))
    views = np.lib.stride_tricks.sliding_window_view(half, len(half) - (len(h) - width))
    return half, views.argmin(axis=1) + np.arange(len(views))


def candidate_windows(h: np.ndarray, width: int, repeated: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the full windows whose spokesman repeats."""
    half, at = spokesmen(h, width)
    starts = np.flatnonzero(np.isin(half[at], np.array(repeated, np.int64).view(np.uint64)))
    return starts, window_hashes(h, width)[starts]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def without_repeats(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) for each document.

    Words are separated by ASCII white space.  A word is removed if a window of
    ``width`` words over it also starts anywhere else, in the same document or
    another; no occurrence is spared.  kept holds the other words joined by one
    space where something was removed, and is NULL where the text stays as it is.
    Documents with fewer words, without text or without an id are treated alike;
    rows that share an id count as separate documents."""
    none = F.lit(-(2**63)).cast("long")
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", none))

    def halves(batches):
        for b in batches:
            words = [(t or "").encode().split() for t in b["text"]]
            found = []
            for w in words:
                if len(w) >= width:
                    half, at = spokesmen(word_hashes(w), width)
                    found.append(half[np.unique(at)].view(np.int64))
                else:
                    found.append([])
            yield {"doc_id": b["doc_id"], "n_words": list(map(len, words)), "kept_sha256": list(map(_digest, words)), "halves": found}

    first = stored(map_rows(docs, halves, "doc_id long, n_words long, kept_sha256 string, halves array<long>"), "halves")
    each = first.select("doc_id", F.explode("halves").alias("half"))
    twice = each.groupBy("half").count().where("count > 1").select("half")
    suspects = each.join(twice, "half").groupBy("doc_id").agg(F.collect_set("half").alias("repeated"))
    texts = stored(docs.join(suspects, "doc_id"), "suspects")

    def windows(batches):
        for b in batches:
            yield {"doc_id": b["doc_id"], "windows": [
                candidate_windows(word_hashes(w), width, r)[1].view(np.int64) if len(w := (t or "").encode().split()) >= width else []
                for t, r in zip(b["text"], b["repeated"])]}

    full = map_rows(texts, windows, "doc_id long, windows array<long>").select("doc_id", F.explode("windows").alias("window"))
    once = full.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    once = once.groupBy("doc_id").agg(F.collect_list("window").alias("once"))

    def removed(batches):
        for b in batches:
            n, gone, kept, digests = [], [], [], []
            for text, repeated, single in zip(b["text"], b["repeated"], b["once"]):
                words = (text or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if len(words) >= width:
                    starts, hashes = candidate_windows(word_hashes(words), width, repeated)
                    starts = starts[~np.isin(hashes, np.array(single or [], np.int64).view(np.uint64))]
                    covered[starts] += 1
                    covered[starts + width] -= 1
                covered = np.cumsum(covered)[:-1] > 0
                left = [w for w, c in zip(words, covered.tolist()) if not c]
                n.append(len(words))
                gone.append(len(words) - len(left))
                kept.append(b" ".join(left).decode() if len(left) < len(words) else None)
                digests.append(_digest(left))
            yield {"doc_id": b["doc_id"], "n_words": n, "n_removed": gone, "kept": kept, "kept_sha256": digests}

    changed = map_rows(texts.join(once, "doc_id", "left"), removed,
                       "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
    same = first.join(suspects.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept"), "kept_sha256")
    return changed.unionByName(same).withColumn("doc_id", F.when(F.col("doc_id") != none, F.col("doc_id")))

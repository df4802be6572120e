"""Stretches of text that repeat with a fixed period, such as a looping generator's.

Within one text, two copies of the same words a distance apart belong to one run
if they overlap or touch.  All such pairs come from the text's suffixes:

1. Suffixes sort by doubling the number of words they are compared on, and the
   ranks of all levels give the number of words that neighbours share.
2. Joining neighbours from the most shared words to the least walks the tree of
   shared beginnings from its leaves up.  Each node lists its suffixes in text
   order with the class of the word to their left.
3. Two suffixes from different children share no word more, and in different
   classes none to the left.  Where their distance is at most the shared length,
   the pair is a run as it stands, with nothing left to extend.  Copies one least
   period apart are always next to each other in the list, so only those meet.

Texts are handled one by one, so nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, map_rows, window_hashes


def sorted_suffixes(ids: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in a fixed lexicographic order, and the number of words
    that each shares with the next.  Empty if no ``shared`` words occur twice."""
    n = len(ids)
    windows = np.sort(window_hashes(ids.astype(np.uint64) + np.uint64(1), shared))
    if not (windows[1:] == windows[:-1]).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    levels, width = [np.append(ids + 1, 0)], 1
    while levels[-1].max() < n:
        rank = levels[-1][:n]
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - width)] = rank[width:]
        places = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1]
        levels.append(np.append(places + 1, 0))
        width *= 2
    starts = np.argsort(levels[-1][:n])
    a, b = starts[:-1].copy(), starts[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]) << level
        a += same
        b += same
    return starts, a - starts[:-1]


def runs_of(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period."""
    if len(words) < least:
        return []
    known: dict = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    fewest = (least + 1) // 2
    starts, shared = sorted_suffixes(ids, fewest)
    joins = np.flatnonzero(shared >= fewest)
    joins = joins[np.argsort(-shared[joins], kind="stable")].tolist()
    starts, shared, left = starts.tolist(), shared.tolist(), [-1, *ids.tolist()]
    node = {i: (i, i, [starts[i]]) for k in joins for i in (k, k + 1)}
    found: dict[tuple[int, int], int] = {}
    for k in joins:
        (first, _, one), (_, last, other) = node[k], node[k + 1]
        few, many = sorted((one, other), key=len)
        common = shared[k]
        for x in few:
            i = bisect(many, x)
            for y in many[max(0, i - 1):i + 1]:
                start, period = min(x, y), abs(x - y)
                if period <= common and period + common >= least and left[x] != left[y]:
                    stretch = start, period + common
                    found[stretch] = min(period, found.get(stretch, period))
        for x in few:
            insort(many, x)
        node[first] = node[last] = first, last, many
    return sorted((start, length, period) for (start, length), period in found.items())


def without_copies(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words but for those that a run has after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed, runs_sha256, collapsed_sha256) for each row.

    A run is a stretch of at least ``least`` words and of two periods, in which
    words one period apart are equal; the period is the least such distance, and no
    neighbouring word continues it.  ``runs`` lists start (from 0), length and
    period by start, then period.  ``collapsed`` is the text with one period of each
    run, words joined by one space, or NULL if there is no run.  The digests are of
    lines ``start,length,period`` and of the words left.  Words are separated by
    ASCII white space; a NULL or blank text has none, and so no runs.  Rows that
    share an id, or have none, are treated one by one."""
    def rows(batches):
        for b in batches:
            runs, collapsed, runs_sha256, collapsed_sha256 = [], [], [], []
            for text in b["text"]:
                words = (text or "").encode().split()
                found = runs_of(words, least)
                left = b" ".join(without_copies(words, found) if found else words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(left.decode() if found else None)
                runs_sha256.append(hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest())
                collapsed_sha256.append(hashlib.sha256(left).hexdigest())
            yield {"doc_id": b["doc_id"], "runs": runs, "collapsed": collapsed, "runs_sha256": runs_sha256,
                   "collapsed_sha256": collapsed_sha256}

    return map_rows(id_and_text(docs, id_col, text_col), rows,
                    "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string, "
                    "runs_sha256 string, collapsed_sha256 string")


def longest_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256): each row's runs summed up by the longest one, the first of
    equals.  exponent_milli is its length in thousandths of its period.  The four
    columns are NULL where there is no run."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    found = periodic_runs(docs, least, id_col, text_col).select("*", longest.alias("longest"))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random

from talkloom.llm.periodic_runs import longest_runs, periodic_runs, runs_of


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period; the least period of a stretch counts."""
    found = {}
    for period in range(1, len(words)):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i - start >= period and i - start + period >= least:
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((s, length, p) for (s, length), p in found.items())


def test_runs_match_plain_search():
    rng = random.Random(5)
    seen = 0
    for _ in range(800):
        words = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(70))]
        unit = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
        words += unit * rng.randrange(8) + unit[:rng.randrange(9)]
        for least in (1, 5, 12):
            assert runs_of(words, least) == plain_runs(words, least)
        seen += bool(plain_runs(words))
    assert seen > 150


def test_long_texts_stay_fast_and_right():
    rng = random.Random(6)
    unit = [str(rng.random()) for _ in range(700)]
    words = [str(i) for i in range(5000)] + (unit * 60)[:40_000] + ["end"] + ["a"] * 50_000
    assert runs_of(words) == [(5000, 40_000, 700), (45_001, 50_000, 1)]


def test_rows_of_any_kind(spark):
    loop = "Start " + "one two\tthree " * 5 + "end"
    rows = [(1, None, 1), (2, "", 2), (3, loop, 3), (3, "a b", 4), (None, "x " * 12, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {(r.doc_id, r.collapsed): r for r in periodic_runs(docs).collect()}
    assert set(got) == {(1, None), (2, None), (3, "Start one two three end"), (3, None), (None, "x")}
    found = got[3, "Start one two three end"]
    assert [tuple(r) for r in found.runs] == [(1, 15, 3)]
    assert found.runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert got[3, None].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert got[1, None].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
    summed = {tuple(r)[:6] for r in longest_runs(docs).collect()}
    assert summed == {(1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 1, 1, 15, 3, 5000),
                      (3, 0, None, None, None, None), (None, 1, 0, 12, 1, 12000)}

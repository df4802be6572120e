"""Documents that share most of their shingles, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from talkloom.llm.shingle_join import overlaps_enough, shingle_join


def plain_groups(rows, width: int, percent: int) -> dict:
    """Size of each document's set and the least id it is linked with over any path."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    while changed := [(a, b) for a, b in links if group[a] != group[b]]:
        for a, b in changed:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def family(rng: random.Random, n: int, size: int, changes: int) -> list[str]:
    """Texts that each replace some words of the same base."""
    base = [str(rng.random()) for _ in range(size)]
    texts = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(changes + 1)):
            words[rng.randrange(size)] = str(rng.random())
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("width, similarity", [(4, 0.85), (5, 0.8)])
def test_groups_match_all_pairs(spark, width, similarity):
    rng = random.Random(width)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A b\tC d", "a b c d e"]
    # Chains of near copies, copies, and texts of one template that are not alike enough.
    for n, size, changes in ((30, 200, 9), (30, 60, 2), (20, 100, 30), (5, 3000, 40)):
        texts += family(rng, n, size, changes)
    texts += texts[10:14] * 5 + [" ".join(rng.choice("ab") for _ in range(200)), "x" * 100_000, "w " * 30_000]
    rows = list(enumerate(texts, 100))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(None, "one", 1)], "doc_id long, text string, size int").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in shingle_join(docs, width, similarity).collect()}
    want = plain_groups(rows, width, round(100 * similarity))
    assert got == want
    assert sum(i != group for i, (_, group) in want.items()) > 40


def test_products_stop_only_where_nothing_can_follow():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        a, b = (np.unique(rng.integers(0, 900, rng.integers(1, 3000), np.uint64)) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        for percent in (50, 80, 97):
            assert overlaps_enough(a, b, percent) == (100 * shared >= percent * (len(a) + len(b) - shared))


def test_empty_table(spark):
    assert shingle_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0

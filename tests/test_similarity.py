"""Talks with similar tag sets, also where some have too many tags to list their subsets."""

from __future__ import annotations

import random

import pytest

from talkloom.operators.similarity import similar_by_tags

from .conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("most", [2, 4, 10])
def test_neighbours_match_all_pairs(spark, most):
    rng = random.Random(most)
    sets = {f"t{i}": set(rng.sample("abcdefghij", rng.randrange(1, 7))) for i in range(60)}
    rows = [(i, tag) for i, s in sets.items() for tag in s] * 2
    want = []
    for a, x in sets.items():
        best = sorted((-len(x & y) / len(x | y), b) for b, y in sets.items() if a != b and x & y)[:3]
        want += [(a, rank, b, round(-s, 9)) for rank, (s, b) in enumerate(best, 1)]
    assert_same_rows(spark_rows(similar_by_tags(spark.createDataFrame(rows, "id string, tag string"), 3, most)), want)

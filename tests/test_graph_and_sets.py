"""Graph, set and similarity jobs against brute-force computations in Python."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from talkloom.plans import graph, tags

from .conftest import norm


@pytest.fixture(scope="module")
def graph_input(duck):
    nodes = sorted(r[0] for r in duck.execute(
        "SELECT DISTINCT id FROM talks WHERE id IS NOT NULL").fetchall())
    node_set = set(nodes)
    edges = sorted({(a, b) for a, b in duck.execute(
        "SELECT id, related_id FROM talk_related").fetchall()
        if a in node_set and b in node_set and a != b})
    return nodes, edges


def test_components_are_least_reachable_ids(spark, root, graph_input):
    nodes, edges = graph_input
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        least = min(group)
        for n in group:
            expected[n] = (least, len(group))
    got = {r.id: (r.component, r.size) for r in graph.related_graph_components(spark, root).collect()}
    assert got == expected


def test_pagerank_is_the_fixed_point(spark, root, graph_input):
    nodes, edges = graph_input
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i]:
                share = r[i] / len(out[i])
                for j in out[i]:
                    nxt[j] += share
            else:
                dangling += r[i]
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.id: row.rank for row in graph.related_talk_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    err = max(abs(got[k] - r[index[k]]) for k in nodes)
    assert err < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-8


def test_reach_counts_match_breadth_first_search(spark, root, graph_input):
    nodes, edges = graph_input
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    expected = {}
    for s in nodes:
        seen, frontier, counts = {s}, {s}, []
        for _ in range(3):
            frontier = {t for f in frontier for t in out[f]} - seen
            seen |= frontier
            counts.append(len(seen) - 1)
        expected[s] = tuple(counts)
    got = {r.id: (r.reach1, r.reach2, r.reach3)
           for r in graph.related_reach_within_three_hops(spark, root).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def tag_sets_by_id(duck):
    sets = defaultdict(set)
    for i, t in duck.execute("SELECT id, tag FROM talk_tags").fetchall():
        if i is not None and t is not None and t != "":
            sets[i].add(t)
    return dict(sets)


def test_similar_talks_match_all_pairs(spark, root, tag_sets_by_id):
    sets = tag_sets_by_id
    ids = sorted(sets)
    expected = []
    for a in ids:
        scored = []
        for b in ids:
            if a == b:
                continue
            inter = len(sets[a] & sets[b])
            if inter:
                scored.append((-inter / len(sets[a] | sets[b]), b))
        scored.sort()
        for rank, (neg, b) in enumerate(scored[:10], 1):
            expected.append((a, rank, b, round(-neg, 9)))
    got = [norm(r) for r in tags.similar_talks_by_tags(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_frequent_tag_sets_match_enumeration(spark, root, tag_sets_by_id):
    sets = list(tag_sets_by_id.values())
    need = 0.01 * len(sets)
    counts = defaultdict(int)
    for s in sets:
        items = sorted(s)
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    expected = sorted((combo, c) for combo, c in counts.items() if c >= need)
    got = sorted((tuple(r.items), r.freq) for r in tags.frequent_tag_sets(spark, root).collect())
    assert got == expected


def test_approx_cooccurrence_keeps_every_frequent_pair(spark, root, tag_sets_by_id):
    sets = list(tag_sets_by_id.values())
    exact = defaultdict(int)
    for s in sets:
        for a, b in itertools.combinations(sorted(s), 2):
            exact[(a, b)] += 1
    need = 0.001 * len(sets)
    got = {(r.tag_a, r.tag_b): r.est_talks for r in tags.approx_tag_cooccurrence(spark, root).collect()}
    for pair, count in exact.items():
        if count >= need:
            assert pair in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.05 * exact[pair]

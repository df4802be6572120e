"""The tree of conversations against one built from the rebuilt texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from talkloom.llm import conversation_tree as tree
from talkloom.llm.conversation_tree import conversation_tree, joined, rest

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def plain_tree(rows, branches) -> Counter:
    stored = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            stored[c].append(((turn is not None, turn or 0), role or "", text or ""))
    stored = {c: [t[1:] for t in sorted(turns)] for c, turns in stored.items()}
    whole = {c: stored.get(branches[c][0], [])[:branches[c][1]] + turns[branches[c][1]:] for c, turns in stored.items()}
    members = defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[tuple(whole[c][:depth])].append(c)
    children = Counter(k[:-1] for k in members if k)
    out = Counter()
    for k, convs in members.items():
        below = [b for b in members if b[:len(k)] == k]
        out[convs[0], len(k), members[k[:-1]][0] if k else None, len(convs), children[k], sum(not children[b] for b in below),
            sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b), tuple(c for c in convs if len(whole[c]) == len(k))] += 1
    return out


def test_fingerprints_join_and_split():
    a, b, both = 12345, joined(7, 8, 1), joined(joined(12345, 7, 1), 8, 1)
    assert joined(a, b, 2) == both and rest(both, a, 2) == b and rest(a, a, 0) == 0


def test_tree_matches_rebuilt_texts(spark, monkeypatch):
    # All turns are made up for the test.
    rng = random.Random(2)
    says = ["Hello there", "hello there", "", None, "a b\tc", "zwei Wörter"]
    rows = [(c, rng.choice([None, t, t, t]), rng.choice(["user", "assistant", None]) if t > 1 else "user", rng.choice(says[:2 + t]))
            for c in range(40) for t in range(rng.randrange(1, 7))]
    rows += rows[:9] + [(None, 1, "user", "lost"), (99, 0, "user", "x " * 30_000)]
    branches = {c: (c - c % 7 if c % 5 else 1000, c % 4) for c in {r[0] for r in rows if r[0] is not None}}
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)
    how = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, n_head int")
    for block in (1000, 2):
        monkeypatch.setattr(tree, "BLOCK", block)
        got = Counter((*r[:-1], tuple(r.ends)) for r in conversation_tree(table, how).select(COLUMNS).collect())
        assert got == plain_tree(rows, branches)
    stands = {c: (c, 0) for c in branches}
    got = Counter((*r[:-1], tuple(r.ends)) for r in conversation_tree(table).select(COLUMNS).collect())
    assert got == plain_tree(rows, stands)


def test_empty_table_has_no_nodes(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

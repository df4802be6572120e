"""Secrets in text, found through a trigram index.

From each rule's pattern follows a Boolean query over trigrams that every match
must contain.  Each Arrow batch of texts gets postings for the trigrams that the
queries name; intersecting them leaves few candidates, on which the patterns run.
A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, product
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame

from .texts import id_and_text, map_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and a check of each match."""
    kind: str
    pattern: str
    check: Callable[[re.Match], bool] = lambda m: True


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
_MOST = 64

#: All of the clauses must hold; a clause holds if all trigrams of one alternative occur.
Query = list[frozenset[frozenset[str]]]


def _clause(strings: set[str]) -> Query:
    sets = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)
    return [sets] if all(sets) else []


def _walk(tree) -> tuple[set[str] | None, Query]:
    """The strings that a part of a pattern can match, if they are few, or else None
    and what any match must contain."""
    done, query = {""}, []
    for kind, value in tree:
        strings, inner = None, []
        if kind is parser.LITERAL:
            strings = {chr(value).lower()}
        elif kind is parser.IN and all(k is parser.LITERAL for k, _ in value):
            strings = {chr(v).lower() for _, v in value}
        elif kind is parser.SUBPATTERN:
            strings, inner = _walk(value[3])
        elif kind is parser.BRANCH:
            parts = [_walk(p) for p in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*(s for s, _ in parts))
        elif kind is parser.MAX_REPEAT:
            low, high, part = value
            strings, inner = _walk(part)
            strings = {"", *strings} if strings is not None and (low, high) == (0, 1) else strings if low == high == 1 else None
            inner = inner if low else []
        elif kind in (parser.ASSERT, parser.ASSERT_NOT, parser.AT):
            strings = {""}
        joined = {a + b for a, b in product(done, strings)} if strings is not None and len(done) * len(strings) <= _MOST else None
        if joined is None:
            query += _clause(done) + inner
            done = strings or {""}
            if strings is None:
                query.append(None)
        else:
            done = joined
    if None in query or query:
        return None, [c for c in query + _clause(done) if c]
    return done, []


def trigram_query(pattern: str) -> Query:
    """The clauses that hold for every text in which the pattern matches, in lower case."""
    strings, query = _walk(parser.parse(pattern))
    return query if strings is None else _clause(strings)


class TrigramIndex:
    """Postings of the wanted trigrams over a batch of texts."""

    def __init__(self, texts: list[bytes], wanted: np.ndarray, codes: np.ndarray, chunk: int = 1 << 22):
        data = np.frombuffer(b"\xff".join(texts).lower(), np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.size, found = len(texts), []
        for i in range(0, len(data), chunk):
            b = data[i:i + chunk + 2].astype(np.uint32)
            code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
            at = np.flatnonzero(wanted[code])
            found.append(np.stack([np.searchsorted(codes, code[at]), np.searchsorted(ends, at + i, "right")]))
        which, row = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
        borders = np.searchsorted(which, np.arange(len(codes) + 1))
        self.postings = {int(c): row[a:b] for c, (a, b) in zip(codes, pairwise(borders))}

    def candidates(self, query: Query) -> np.ndarray:
        """Rows for which the query holds."""
        holds = np.ones(self.size, bool)
        for clause in query:
            any_of = np.zeros(self.size, bool)
            for trigrams in clause:
                all_of = np.ones(self.size, bool)
                for t in trigrams:
                    has = np.zeros(self.size, bool)
                    has[self.postings[trigram_code(t)]] = True
                    all_of &= has
                any_of |= all_of
            holds &= any_of
        return np.flatnonzero(holds)


def trigram_code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for each document: an array of (kind, start, end) in code
    points, end exclusive, ordered by start and then as the rules are listed.
    Patterns have ASCII letters only.  A NULL text has no spans.  Each row is
    treated by itself."""
    def rows(batches):
        ready = [(i, r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for i, r in enumerate(rules)]
        codes = np.unique([trigram_code(t) for *_, q in ready for c in q for a in c for t in a]).astype(np.uint32)
        wanted = np.zeros(1 << 24, bool)
        wanted[codes] = True
        for b in batches:
            texts = [t or "" for t in b["text"]]
            index = TrigramIndex([t.encode() for t in texts], wanted, codes)
            spans = [[] for _ in texts]
            for i, rule, pattern, query in ready:
                for row in index.candidates(query):
                    spans[row] += [(m.start(), i, m.end()) for m in pattern.finditer(texts[row]) if rule.check(m)]
            yield {"doc_id": b["doc_id"], "spans": [
                [{"kind": rules[i].kind, "start": s, "end": e} for s, i, e in sorted(found)] for found in spans]}

    return map_rows(id_and_text(docs, id_col, text_col), rows, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")

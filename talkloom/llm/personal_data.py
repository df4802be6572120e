"""Personal data in text: patterns propose spans, checks and context decide.

Patterns propose spans.  Number kinds with a checksum must pass it (Luhn for
payment cards, mod 97 for bank accounts).  Every kind has a score of its own,
and words near a span that name the kind raise it; a span counts from 0.5.
E-mail addresses, network addresses, card numbers and international telephone
numbers count without context.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import id_and_text, map_rows

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of a bank account number by country, without spaces.
_IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")
#: Kinds that depend on context: score without it, and the words that add 0.3.
CONTEXT = {
    "iban": (0.6, re.compile(r"\b(?:iban|account|konto|cuenta|compte)\b", re.I)),
    "ssn": (0.3, re.compile(r"\b(?:ssn|social security)\b", re.I)),
    "local_phone": (0.3, re.compile(r"\b(?:phone|tel|telefon|tel[eé]fono|t[eé]l[eé]phone|call|mobile|fax)\b", re.I)),
}
REACH = 40


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check of international bank account numbers."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def accounts(text: str):
    """Spans of bank account numbers.  Words of capitals or digits may follow a number,
    so each word border is tried as its end, the last one first; a country with a
    fixed length takes only that one."""
    floor = 0
    for start in (m.start() for m in _IBAN_START.finditer(text)):
        end = m.end() if start >= floor and (m := _IBAN.match(text, start)) else -1
        while end > start:
            account = text[start:end].replace(" ", "")
            if len(account) < 15:
                break
            if len(account) == _IBAN_LENGTHS.get(account[:2], len(account)) and mod_97(account):
                floor = end
                yield start, floor
                break
            end = text.rfind(" ", start, end)


def emails(text: str):
    """Spans of addresses: from each domain leftwards, so no run is read twice."""
    floor = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            floor = m.end()
            yield start, floor


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in the text, ordered by start and kind."""
    found = [(*span, "email") for span in emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        if "." in text:
            found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split("."))]
        for m in _DIGITS.finditer(text):
            if len(m[0]) >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        proposed = [(span, "iban") for span in accounts(text)]
        if "-" in text:
            proposed += [(m.span(), "ssn") for m in _SSN.finditer(text)]
        proposed += [(m.span(), "local_phone") for m in _LOCAL_PHONE.finditer(text)]
        taken = list(found)
        for (start, end), kind in proposed:
            score, words = CONTEXT[kind]
            near = text[max(0, start - REACH):start] + " " + text[end:end + REACH]
            if score + 0.3 * bool(words.search(near)) >= 0.5 and not any(a < end and start < b for a, b, _ in taken):
                found.append((start, end, kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first names the whole stretch."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_row: bool = False) -> DataFrame:
    """(doc_id, spans, masked) for each document: spans is an array of (kind, start,
    end) in code points, end exclusive, ordered by start; masked is the text with
    the spans replaced.  A NULL text has no spans and stays NULL.  Each row is
    treated by itself; with ``whole_row`` it follows as the struct row."""
    def rows(batches):
        for b in batches:
            spans = [find(t or "") for t in b["text"]]
            yield {"doc_id": b["doc_id"],
                   "spans": [[{"kind": k, "start": s, "end": e} for s, e, k in found] for found in spans],
                   "masked": [masked(t, found) if found else t for t, found in zip(b["text"], spans)]}

    return map_rows(id_and_text(docs, id_col, text_col, whole_row), rows,
                    "doc_id long, spans array<struct<kind:string,start:int,end:int>>, masked string")


def span_text(spans, kinds: tuple[str, ...] | None = None):
    """kind:start:end of each span, joined by commas; of the given kinds only."""
    if kinds:
        spans = F.filter(spans, lambda s: s.kind.isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

"""Jobs over whole tables: counts and digests of spans against plain patterns."""

from __future__ import annotations

import hashlib
import re

import pytest

from talkloom.llm import jobs
from talkloom.llm.personal_data import luhn

from ..conftest import data_dir

#: The patterns that always count, with the check of a match.
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


@pytest.mark.parametrize("job, patterns", [(jobs.personal_data_spans, PERSONAL), (jobs.secret_spans, SECRET)])
def test_span_jobs_match_plain_patterns(spark, tmp_path, job, patterns):
    # All values are made up for the test.
    odd = [(-1, None), (-2, ""), (-3, "é a.b@c.example 10.0.0.1 4111-1111-1111-1111 +44 20 7946 0958 ｐ"),
           (-4, "Api_Key = 'abcdef1' AKIA" + "Z" * 16 + " " + "0f" * 12 + " password:short PASSWORD:longer")]
    docs = jobs.read(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in job(spark, str(tmp_path)).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    total = 0
    for doc_id, text in rows:
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, holds)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if holds(m)]
        listed = [s for *_, s in sorted(spans)]
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in patterns] == [sum(s.startswith(k + ":") for s in listed) for k in patterns]
        assert set(listed) <= set(row.spans.split(","))
        total += len(listed)
    assert total > len(patterns)

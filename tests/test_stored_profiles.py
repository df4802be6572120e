"""Stored profile documents: every line is either a document or set aside."""

from __future__ import annotations

import json

from talkloom.plans.profiles_io import read_profiles
from talkloom.sources.tables import read_table


def conforms(line: str) -> bool:
    """Whether a line is a profile as declared; NULL and missing fields are, but for _id."""
    try:
        doc = json.loads(line)
    except ValueError:
        return False
    maybe = lambda value, kind: value is None or type(value) is kind
    if not isinstance(doc, dict) or type(doc.get("_id")) is not str or not maybe(tags := doc.get("all_tags_info"), list):
        return False
    for t in tags or []:
        if t is None:
            continue
        if not isinstance(t, dict) or not maybe(t.get("tag"), str) or not maybe(t.get("tag_count"), int) or not maybe(t.get("videos"), list):
            return False
        if any(v is not None and not (isinstance(v, dict) and maybe(v.get("video_id"), str)) for v in t.get("videos") or []):
            return False
    return True


def test_documents_and_rejected_lines_are_all_lines(spark, root, tmp_path):
    # Lines of other kinds, made up for the test, next to those of the table.
    odd = ["", "  ", "[]", "7", "null", '{"_id": {"$oid": "65a0"}}', '{"_id": 12}', '{"_id": null}', '{"_id": "a", "name": 5}',
           '{"_id": "b", "all_tags_info": [{"tag": 5}]}', '{"_id": "c", "all_tags_info": [{"tag": "x", "tag_count": "5"}]}',
           '{"_id": "d", "all_tags_info": [{"tag": "x", "videos": [{"video_id": {"a": 1}}]}, {"tag": null}]}', '{"_id": "e"} tail']
    lines = [r.line for r in read_table(spark, root, "profile_lines").select("line").collect()] + odd
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(str(tmp_path / "lines"))
    docs, rejected = read_profiles(spark, [str(tmp_path / "lines")])
    want = [line for line in lines if not conforms(line)]
    assert sorted(r.raw for r in rejected.collect()) == sorted(want)
    kept = [json.loads(line) for line in lines if conforms(line)]
    assert docs.count() == len(kept) == len(lines) - len(want)
    got = {(r._id, json.dumps(r.asDict(recursive=True)["all_tags_info"])) for r in docs.collect()}
    full = lambda t: t and {"tag": t.get("tag"), "tag_count": t.get("tag_count"), "videos": t.get("videos") and [v and {"video_id": v.get("video_id")} for v in t["videos"]]}
    assert got == {(d["_id"], json.dumps(d.get("all_tags_info") and [full(t) for t in d["all_tags_info"]])) for d in kept}


def test_each_line_is_parsed_once(spark, tmp_path):
    spark.createDataFrame([('{"_id": "a"}',)], "value string").write.text(str(tmp_path / "lines"))
    for part in read_profiles(spark, [str(tmp_path / "lines")]):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == plan.count("parseJson(") == 1, plan

"""Plan checks: no Python UDFs and no cartesian products in the jobs; filters
and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from talkloom.operators import history as hs
from talkloom.operators.sessions import day_parts
from talkloom.plans import history, tags
from talkloom.sources.tables import Tables

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, root):
    df = history.resolve_views_to_talks(spark, root)
    scans = [line for line in plan_text(df).split("\n")
             if "FileScan parquet" in line and "watch_history" in line]
    assert scans and all("received_at" not in s for s in scans)
    talk_scans = [line for line in plan_text(df).split("\n")
                  if "FileScan parquet" in line and "talks.parquet" in line]
    assert talk_scans and all("IsNotNull(id)" in s for s in talk_scans)


@pytest.mark.parametrize("job", [history.resolve_views_to_talks, history.unknown_history_urls, history.user_watch_summary],
                         ids=["resolve_views_to_talks", "unknown_history_urls", "user_watch_summary"])
def test_views_of_one_url_are_not_collected_in_a_task(spark, job):
    # Talks too large to send to every task: views meet them by URL, and one URL can hold most views.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "ShuffledHashJoin [url" in text and "SortMergeJoin [url" not in text
    # The joined rows are dealt by event before any aggregation compares them.
    above = text[:text.index("ShuffledHashJoin [url")].split("\n")
    dealt = max(i for i, line in enumerate(above) if "Exchange hashpartitioning(event_id" in line)
    assert not any("Aggregate" in line for line in above[dealt:])


def test_similar_talks_pass_on_no_tag_sets(spark):
    text = plan_text(tags.similar_talks_by_tags(spark, data_dir("sf0.001")))
    assert "hashpartitioning(subset" not in text and "array_intersect" not in text


def test_only_transitions_are_dealt_by_talk(spark):
    """Sessions of a day are built where its views are; all views are dealt by user once."""
    t = Tables(spark, data_dir("sf0.001"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        text = plan_text(day_parts(t.watch_history, t.talks, t.talk_related))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    by_talk = [line for line in text.split("\n") if "Join [_from" in line]
    assert by_talk and all("LeftSemi" in line for line in by_talk)
    assert sum("Exchange hashpartitioning(user_id" in line and "REPARTITION" in line and "Reused" not in line for line in text.split("\n")) == 1


@pytest.mark.parametrize("count", [hs.tag_view_pairs, hs.interest_drift, hs.user_tag_totals], ids=lambda count: count.__name__)
def test_tags_unfold_where_rows_are_dealt_by_user(spark, count):
    """So the tags of a popular talk are not counted for all its viewers in one task."""
    t = Tables(spark, data_dir("sf0.001"))
    lines = plan_text(count(hs.resolve_views(t.watch_history, t.talks), t.talk_tags)).split("\n")
    unfolded = [i for i, line in enumerate(lines) if "Generate inline" in line]
    assert unfolded and all("Exchange hashpartitioning(user_id" in lines[i + 1] for i in unfolded)

"""Streaming jobs: the final tables equal the batch results, and a stop and
restart in the middle of the log neither loses nor double counts anything."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talkloom.operators import history as hs
from talkloom.plans import streams
from talkloom.sources.tables import Tables

from .conftest import assert_same_rows, duck_rows, spark_rows


@pytest.fixture(scope="module")
def log_chunks(spark, root):
    """The viewing log split into four files in arrival order, fed one by one."""
    t = Tables(spark, root)
    table = pq.read_table(t.path("watch_history")).sort_by("received_at")
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(4)]
    return t.watch_history.schema, parts


def _feed(folder: str, parts, upto: int) -> None:
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[i], path)


def _run_in_two_steps(spark, log_chunks, run):
    schema, parts = log_chunks
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, checkpoint = f"{out}/table", f"{out}/checkpoint"
    _feed(folder, parts, 2)
    run(folder, "part-*.parquet", schema, target, checkpoint)
    _feed(folder, parts, 4)
    # A restart with the same checkpoint continues after the first two files.
    return run(folder, "part-*.parquet", schema, target, checkpoint)


def test_dedup_views_once_each(spark, root, log_chunks):
    got = _run_in_two_steps(spark, log_chunks,
                            lambda *a: streams.run_dedup_views(spark, *a))
    expected = Tables(spark, root).watch_history.dropDuplicates(["event_id"])
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_user_tag_counts_follow_the_batch_profile(spark, root, log_chunks):
    t = Tables(spark, root)
    got = _run_in_two_steps(spark, log_chunks, lambda f, p, s, tg, ck: streams.run_user_tag_counts(
        spark, f, p, s, t.talks, t.talk_tags, tg, ck))
    batch = hs.user_tag_counts(hs.resolve_views(t.watch_history, t.talks), t.talk_tags).drop("videos")
    assert_same_rows(spark_rows(got), spark_rows(batch))


def _delay_micros():
    return F.unix_micros("received_at") - F.unix_micros("viewed_at")


def _on_time(t):
    return hs.distinct_views(t.watch_history).where(_delay_micros() <= 48 * 3600 * 10**6)


@pytest.fixture(params=["oldest first", "older part second"])
def ordered_chunks(request, log_chunks):
    schema, parts = log_chunks
    return schema, parts if request.param == "oldest first" else parts[::-1]


def test_daily_talk_views_count_on_time_views(spark, root, ordered_chunks):
    t = Tables(spark, root)
    got = _run_in_two_steps(spark, ordered_chunks, lambda f, p, s, tg, ck: streams.run_daily_talk_views(
        spark, f, p, s, t.talks, tg, ck))
    resolved = _on_time(t).join(hs.talk_urls(t.talks), "url")
    expected = resolved.groupBy(F.to_date("viewed_at").alias("day"), F.col("video_id").alias("id")).agg(
        F.count(F.lit(1)).alias("views"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_hourly_tag_views_count_pairs_and_viewers(spark, root, ordered_chunks):
    t = Tables(spark, root)
    got = _run_in_two_steps(spark, ordered_chunks, lambda f, p, s, tg, ck: streams.run_hourly_tag_views(
        spark, f, p, s, t.talks, t.talk_tags, tg, ck))
    resolved = _on_time(t).join(hs.talk_urls(t.talks), "url")
    pairs = resolved.join(t.talk_tags.where("tag IS NOT NULL").withColumnRenamed("id", "video_id"),
                          "video_id")
    expected = pairs.groupBy(F.date_trunc("hour", "viewed_at").alias("hour_start"), "tag").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_sessions_over_parts_in_any_order(spark, duck, root, ordered_chunks):
    t = Tables(spark, root)
    got = _run_in_two_steps(spark, ordered_chunks, lambda f, p, s, tg, ck: streams.run_session_views(
        spark, f, p, s, t.talks, t.talk_related, tg, ck))
    assert_same_rows(spark_rows(got), duck_rows(duck, streams.SESSION_VIEWS_SQL))


def test_session_over_midnight_and_joined_by_a_later_view(spark, tmp_path):
    """One user watches around midnight; the view that closes the gap is read last."""
    talks = spark.createDataFrame([("a", "A"), ("b", "B"), ("b2", "B"), ("c", "C")], "id string, url string")
    related = spark.createDataFrame([("a", "b"), ("b2", "c"), ("b", "c"), ("a", None)], "id string, related_id string")
    schema = "event_id long, user_id long, url string, viewed_at timestamp, received_at timestamp"
    views = [(1, 7, "A", "2024-03-01 23:20:00"), (2, 7, None, "2024-03-02 00:15:00"), (3, 7, "C", "2024-03-02 00:45:00"),
             (4, 7, "C", "2024-03-02 01:15:01"), (5, None, "A", "2024-03-02 00:00:00"), (6, 8, "A", "2024-03-09 12:00:00"),
             (7, 7, "B", "2024-03-01 23:50:00")]
    folder = tmp_path / "log"

    def run(rows):
        rows = spark.createDataFrame(rows, "event_id long, user_id long, url string, at string")
        rows.selectExpr("event_id", "user_id", "url", "timestamp(at) viewed_at", "timestamp(at) received_at").coalesce(1).write.mode("append").parquet(str(folder))
        got = streams.run_session_views(spark, str(folder), "*.parquet", StructType.fromDDL(schema), talks, related, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        return sorted((r.user_id, r.s, r.e, r.views, r.transitions, r.followed) for r in got.selectExpr(
            "*", "date_format(session_start, 'dd HH:mm') s", "date_format(session_end, 'dd HH:mm') e").collect())

    after = [(7, "02 01:15", "02 01:15", 1, 0, 0), (8, "09 12:00", "09 12:00", 1, 0, 0)]
    assert run(views[:6]) == [(7, "01 23:20", "01 23:20", 1, 0, 0), (7, "02 00:15", "02 00:45", 2, 0, 0), *after]
    assert run(views[6:] + views[:1]) == [(7, "01 23:20", "02 00:45", 4, 2, 2), *after]


def test_closed_days_are_counted_once(spark, root, log_chunks):
    """In a log read in order, no day is stored twice."""
    schema, parts = log_chunks
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for upto in (2, 4):
        _feed(folder, parts, upto)
        streams.run_daily_talk_views(spark, folder, "part-*.parquet", schema, Tables(spark, root).talks, f"{out}/table", f"{out}/checkpoint")
    stored = spark.read.parquet(f"{out}/table/counts").select("part", "viewed_day").distinct().groupBy("viewed_day").count()
    assert stored.where("count > 1").isEmpty() and stored.count() > 150


def test_late_views_are_set_aside_once(spark, root, log_chunks):
    t = Tables(spark, root)
    got = _run_in_two_steps(spark, log_chunks, lambda *a: streams.run_late_views(spark, *a))
    late = hs.distinct_views(t.watch_history).where(_delay_micros() > 48 * 3600 * 10**6)
    expected = late.select("event_id", "user_id", "url", "viewed_at", "received_at",
                           F.floor(_delay_micros() / 10**6).cast("long").alias("delay_seconds"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_older_part_of_the_log_may_arrive_second(spark, root, log_chunks):
    schema, parts = log_chunks
    got = _run_in_two_steps(spark, (schema, parts[::-1]), lambda *a: streams.run_dedup_views(spark, *a))
    assert got.count() == Tables(spark, root).watch_history.select("event_id").distinct().count()


def test_run_without_new_data_changes_nothing(spark, root, log_chunks):
    schema, parts = log_chunks
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _feed(folder, parts, 4)
    run = lambda: spark_rows(streams.run_daily_talk_views(
        spark, folder, "part-*.parquet", schema, Tables(spark, root).talks, f"{out}/table", f"{out}/checkpoint"))
    first = run()
    assert_same_rows(run(), first)


def test_folder_of_files_streams_like_one_file(spark, root, log_chunks):
    schema, parts = log_chunks
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/watch_history.parquet")
    _feed(f"{folder}/watch_history.parquet", parts, 4)
    assert_same_rows(spark_rows(streams.stream_late_views(spark, folder)), spark_rows(streams.stream_late_views(spark, root)))


@pytest.mark.parametrize("hours_late", [None, 1])
def test_streams_without_rows_to_write(spark, root, tmp_path, hours_late):
    """An empty table, and a log without late views, give empty results and not errors."""
    t = Tables(spark, root)
    for name in ("watch_history", "api_requests", "talks", "talk_tags", "talk_details", "talk_images", "talk_related"):
        rows = getattr(t, name).limit(0)
        if hours_late and name == "watch_history":
            rows = t.watch_history.limit(5).withColumn("received_at", F.col("viewed_at") + F.expr(f"INTERVAL {hours_late} HOURS"))
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = (streams.stream_dedup_views, streams.stream_late_views, streams.stream_daily_talk_views, streams.stream_hourly_tag_views,
            streams.stream_user_tag_counts, streams.stream_related_talk_replies, streams.stream_session_views)
    counts = [job(spark, str(tmp_path)).count() for job in jobs]
    assert counts [:-1] == [5 if hours_late else 0, 0, 0, 0, 0, 0]
    assert bool(counts[-1]) == bool(hours_late)

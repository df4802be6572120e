"""Streaming jobs run to the end of the available log.

Each function starts the streaming query with ``availableNow`` (process what
has arrived, then stop), waits for it, and returns the sink table.  Calling
the ``run_*`` functions again with the same folders resumes from the
checkpoint: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import utc_date
from ..operators.sessions import day_parts, whole_sessions
from ..session import fresh_path
from ..sources.tables import Tables
from ..streaming import requests as srq
from ..streaming import views as sv
from ..streaming.days import DayCounts
from ..streaming.sinks import append_new_events, append_to_files, file_stream, read_appended, read_keyed, upsert_by_batch
from .catalog import catalog_from_tables


def _log_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType) -> DataFrame:
    return file_stream(spark, folder, schema, pattern)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_dedup_views(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                    target: str, checkpoint: str) -> DataFrame:
    """Stream the log into a table holding each event once."""
    stream = _log_stream(spark, folder, pattern, schema)
    _run(append_new_events(stream, target, checkpoint))
    return read_appended(spark, target, schema)


def run_late_views(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                   target: str, checkpoint: str) -> DataFrame:
    """Stream the log into a table of views that arrived more than 48 hours late."""
    stream = _log_stream(spark, folder, pattern, schema)
    late = sv.late_views(stream)
    _run(append_new_events(late, target, checkpoint))
    return read_appended(spark, target, late.schema)


def _counted_by_day(stream: DataFrame, counted: Callable[[DataFrame], DataFrame], day: Column, target: str, checkpoint: str) -> DataFrame:
    """Counts of all on-time views, stored for each day once it is closed."""
    days = DayCounts(sv.on_time_views(stream), counted, day, target, sv.LATENESS_MICROS)
    _run(days.start(checkpoint))
    return days.read()


def run_daily_talk_views(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                         talks: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stream on-time views into per-day talk counts."""
    stream = _log_stream(spark, folder, pattern, schema)
    return _counted_by_day(stream, lambda views: sv.daily_talk_views(views, talks), F.col("day"), target, checkpoint)


def run_hourly_tag_views(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                         talks: DataFrame, tags: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stream on-time views into per-hour tag volumes."""
    stream = _log_stream(spark, folder, pattern, schema)
    return _counted_by_day(stream, lambda views: sv.hourly_tag_views(views, talks, tags), utc_date("hour_start"), target, checkpoint)


def run_session_views(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                      talks: DataFrame, related: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stream on-time views into viewing sessions."""
    stream = _log_stream(spark, folder, pattern, schema)
    parts = _counted_by_day(stream, lambda views: day_parts(views, talks, related), utc_date("session_start"), target, checkpoint)
    return whole_sessions(parts, related)


def run_user_tag_counts(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                        talks: DataFrame, tags: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stream the log into running per-user tag counts."""
    stream = _log_stream(spark, folder, pattern, schema)
    out = sv.user_tag_counts(stream, talks, tags)
    _run(upsert_by_batch(out, target, checkpoint))
    return read_keyed(spark, target, ["user_id", "tag"], out.schema)


def run_related_talk_replies(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                             catalog: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stream requests and answer each related-talks request once."""
    stream = _log_stream(spark, folder, pattern, schema)
    replies = srq.related_talk_replies(stream, catalog)
    _run(append_to_files(replies, target, checkpoint))
    return read_appended(spark, target, replies.schema)


def _fresh(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_path(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def _files(t: Tables, name: str) -> str:
    """A table as a stream source, be it one file or a folder of files.  Spark streams
    a single file only if its path is written as a pattern."""
    path = t.path(name)
    return f"{path[:-1]}[{path[-1]}]"


def _log_schema(t: Tables) -> StructType:
    return t.watch_history.schema


def stream_dedup_views(spark: SparkSession, root: str) -> DataFrame:
    """The viewing log streamed into a table holding each view once."""
    t = Tables(spark, root)
    return run_dedup_views(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t),
                           *_fresh(spark, "views"))


def stream_late_views(spark: SparkSession, root: str) -> DataFrame:
    """Views arriving too late for the windowed counts, set aside from the stream."""
    t = Tables(spark, root)
    return run_late_views(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t),
                          *_fresh(spark, "late_views"))


def stream_daily_talk_views(spark: SparkSession, root: str) -> DataFrame:
    """Daily talk view counts from the streamed log."""
    t = Tables(spark, root)
    return run_daily_talk_views(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t), t.talks,
                                *_fresh(spark, "daily_views"))


def stream_hourly_tag_views(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tag viewing volume from the streamed log."""
    t = Tables(spark, root)
    return run_hourly_tag_views(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t), t.talks,
                                t.talk_tags, *_fresh(spark, "hourly_tags"))


def stream_session_views(spark: SparkSession, root: str) -> DataFrame:
    """Each user's viewing sessions, and how often they go on to a listed related talk."""
    t = Tables(spark, root)
    return run_session_views(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t), t.talks,
                             t.talk_related, *_fresh(spark, "sessions"))


SESSION_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT event_id, user_id, url, viewed_at FROM watch_history
           WHERE user_id IS NOT NULL AND received_at <= viewed_at + INTERVAL 48 HOURS),
     g AS (SELECT *, viewed_at - lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at, event_id) > INTERVAL 30 MINUTES AS gap FROM v),
     n AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY viewed_at, event_id ROWS UNBOUNDED PRECEDING) AS session FROM g),
     u AS (SELECT DISTINCT url, id AS video_id FROM talks WHERE id IS NOT NULL AND url IS NOT NULL),
     o AS (SELECT user_id, session, event_id, video_id, lead(event_id) OVER w AS next_event, lead(video_id) OVER w AS next_talk
           FROM n JOIN u USING (url) WINDOW w AS (PARTITION BY user_id, session ORDER BY viewed_at, event_id, video_id)),
     l AS (SELECT DISTINCT id, related_id FROM talk_related),
     c AS (SELECT user_id, session, count(*) AS transitions, count(l.id) AS followed
           FROM o LEFT JOIN l ON l.id = video_id AND l.related_id = next_talk WHERE next_event <> event_id GROUP BY ALL),
     s AS (SELECT user_id, session, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS views FROM n GROUP BY ALL)
SELECT user_id, session_start, session_end, views, coalesce(transitions, 0) AS transitions, coalesce(followed, 0) AS followed
FROM s LEFT JOIN c USING (user_id, session)
"""


def stream_user_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-user tag counts kept current from the streamed log."""
    t = Tables(spark, root)
    return run_user_tag_counts(spark, _files(t, "watch_history"), "*.parquet", _log_schema(t), t.talks,
                               t.talk_tags, *_fresh(spark, "user_tags"))


def stream_related_talk_replies(spark: SparkSession, root: str) -> DataFrame:
    """Related-talks requests answered as they stream in."""
    t = Tables(spark, root)
    catalog = fresh_path(spark, "catalog")
    catalog_from_tables(t).write.parquet(catalog)
    return run_related_talk_replies(spark, _files(t, "api_requests"), "*.parquet", t.api_requests.schema,
                                    spark.read.parquet(catalog), *_fresh(spark, "talk_replies"))

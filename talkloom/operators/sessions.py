"""Viewing sessions: a user's views with at most half an hour between neighbours.

Sessions are built from parts that join in any grouping: single views join within a
day, and days over midnight.  A part knows its first and last talk, so transitions
between parts are found when they join.  However much a user watches, a day leaves
few parts, so no task has to sort all views of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utc_date
from .history import once_each, talk_urls

GAP_MICROS = 30 * 60 * 1_000_000
SESSION_COLUMNS = ("user_id", "session_start", "session_end", "views", "transitions", "followed")


def _single_views(views: DataFrame, talks: DataFrame) -> DataFrame:
    """Each signed-in view once, as a part of its own, with its UTC day.  A URL of several
    talks starts with the least id and ends with the greatest.

    Views lose their URL before they are dealt by user and day.  Copies of a view meet
    there, and so do the parts to join."""
    urls = talk_urls(talks).groupBy("url").agg(F.min("video_id").alias("first_talk"), F.max("video_id").alias("last_talk"))
    dated = views.withColumn("_day", utc_date("viewed_at")).where(F.col("user_id").isNotNull() & F.col("_day").isNotNull())
    known = dated.join(urls.hint("shuffle_hash"), "url", "left").select("user_id", "_day", "event_id", "viewed_at", "first_talk", "last_talk")
    none = F.lit(0).cast("long")
    return once_each(known, "user_id", "_day").select(
        "user_id", "_day", F.col("viewed_at").alias("session_start"), F.col("viewed_at").alias("session_end"), "event_id",
        F.lit(1).cast("long").alias("views"), none.alias("transitions"), none.alias("followed"), "first_talk", "last_talk")


def _joined(parts: DataFrame, related: DataFrame, *slot: str) -> DataFrame:
    """Join the parts of a user at most half an hour apart, within each slot of time."""
    keys = ["user_id", *slot]
    in_order = Window.partitionBy(*keys).orderBy("session_start", "event_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = parts.withColumn("_gap", F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order)))
    rows = rows.withColumn("_session", F.count_if(F.col("_gap") > GAP_MICROS).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_before", F.last(F.when(F.col("last_talk").isNotNull(), F.struct("_session", "last_talk")), ignorenulls=True).over(earlier))
    rows = rows.withColumn("_from", F.when(F.col("first_talk").isNotNull() & (F.col("_before._session") == F.col("_session")), F.col("_before.last_talk")))
    at = F.struct("session_start", "event_id")
    joined = rows.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.min("event_id").alias("event_id"),
        F.sum("views").alias("views"), (F.sum("transitions") + F.count("_from")).alias("transitions"), F.sum("followed").alias("followed"),
        F.min_by("first_talk", F.when(F.col("first_talk").isNotNull(), at)).alias("first_talk"),
        F.max_by("last_talk", F.when(F.col("last_talk").isNotNull(), at)).alias("last_talk"))
    # Only transitions go to the related lists.  Their counts come back by the keys that
    # the parts are dealt by, so the parts themselves stay where they are.
    links = related.where("id IS NOT NULL AND related_id IS NOT NULL").select(
        F.col("id").alias("_from"), F.col("related_id").alias("first_talk")).distinct()
    listed = rows.where(F.col("_from").isNotNull()).select(*keys, "_session", "_from", "first_talk").join(
        links, ["_from", "first_talk"], "left_semi").groupBy(*keys, "_session").count()
    counts = listed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_session", "count"))).alias("_listed"))
    return joined.join(counts, keys, "left").withColumn(
        "followed", F.col("followed") + F.coalesce(F.col("_listed")[F.col("_session")], F.lit(0))).drop(*slot, "_session", "_listed")


def day_parts(views: DataFrame, talks: DataFrame, related: DataFrame) -> DataFrame:
    """The parts of sessions that lie in one UTC day; copies of a view count once."""
    return _joined(_single_views(views, talks), related, "_day")


def whole_sessions(parts: DataFrame, related: DataFrame) -> DataFrame:
    """One row per session, from the parts of all days.  transitions counts steps from a
    view to the next one that matches a talk, followed those to a talk on the first
    one's related list."""
    return _joined(parts, related).select(*SESSION_COLUMNS)

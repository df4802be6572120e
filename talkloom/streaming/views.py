"""Streaming jobs over the viewing log.

Redelivered copies of an event are identical.  Files of the log can come in any
order, so copies are recognised however far apart they arrive: the view tables
are checked for the days of each batch, counts by day take each event once, and
running counts remember the event ids.  In daily and hourly counts, a view counts when it arrives at most 48 hours
after it happened, whenever its file is read.  Views arriving later are routed to
the late view table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utc_date, utc_hour_start
from ..operators.history import tag_multiplicity, talk_urls

LATENESS_MICROS = 48 * 3600 * 1_000_000


def _delay_micros() -> F.Column:
    """Exact arrival delay; timestamps carry fractions of a second."""
    return F.unix_micros("received_at") - F.unix_micros("viewed_at")


def _is_late() -> F.Column:
    return _delay_micros() > F.lit(LATENESS_MICROS)


def late_views(views: DataFrame) -> DataFrame:
    """Events arriving more than 48 hours after the view, with the delay."""
    return views.where(_is_late()).select("event_id", "user_id", "url", "viewed_at", "received_at",
                       F.floor(_delay_micros() / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


def on_time_views(views: DataFrame) -> DataFrame:
    """Events arriving at most 48 hours after the view, with what the counts need."""
    return views.where(~_is_late() & F.col("viewed_at").isNotNull()).select(
        "event_id", "user_id", "url", "viewed_at", "received_at")


def daily_talk_views(views: DataFrame, talks: DataFrame) -> DataFrame:
    """Distinct views per UTC day and talk."""
    counted = views.dropDuplicates(["event_id"]).join(talk_urls(talks), "url", "inner")
    return counted.groupBy(utc_date("viewed_at").alias("day"), F.col("video_id").alias("id")).agg(F.count(F.lit(1)).alias("views"))


def hourly_tag_views(views: DataFrame, talks: DataFrame, tags: DataFrame) -> DataFrame:
    """View pairs and signed-in viewers per UTC hour and tag, of distinct views."""
    counted = views.dropDuplicates(["event_id"]).join(talk_urls(talks), "url", "inner")
    tag_rows = tag_multiplicity(tags)
    pairs = counted.join(tag_rows, "video_id", "inner")
    per_viewer = pairs.groupBy(utc_hour_start("viewed_at").alias("hour_start"), "tag", "user_id").agg(F.sum("mult").alias("_views"))
    return per_viewer.groupBy("hour_start", "tag").agg(F.sum("_views").cast("long").alias("views"), F.count("user_id").alias("viewers"))


def user_tag_counts(views: DataFrame, talks: DataFrame, tags: DataFrame) -> DataFrame:
    """Running (user_id, tag, tag_count) over all views, however late."""
    distinct = views.where(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    resolved = distinct.join(talk_urls(talks), "url", "inner")
    pairs = resolved.join(tag_multiplicity(tags), "video_id", "inner")
    return pairs.groupBy("user_id", "tag").agg(F.sum("mult").cast("long").alias("tag_count"))

"""Applying later deliveries of the talk list.

A delivery row is a full new version of a talk.  The newest delivery of an id
wins; within one delivery the least row by (url, title, speakers, slug) wins.
Because "newest wins" is a maximum, applying deliveries twice or in any order
gives the same list, and the merge is one partial aggregation keyed by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .catalog import TALK_ORDER

TALK_FIELDS = ("slug", "speakers", "title", "url")
_NEVER = 2 ** 63 - 1


def _version_key(version_col: str) -> F.Column:
    # Newest first when taking a minimum; rows without a version come last.
    return F.coalesce(-F.unix_micros(F.col(version_col)), F.lit(_NEVER))


def merge_versions(rows: DataFrame) -> DataFrame:
    """Reduce (version_at, id, slug, speakers, title, url) rows to one per
    non-NULL id: the greatest ``version_at`` wins (NULL = the original list,
    oldest), then the least row by (url, title, speakers, slug)."""
    best = F.min(F.struct(_version_key("version_at").alias("_k"),
                          *[F.col(c) for c in TALK_ORDER], F.col("version_at")))
    out = rows.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("_b"))
    return out.select("id", *[F.col(f"_b.{c}").alias(c) for c in TALK_FIELDS],
                      F.col("_b.version_at").alias("version_at"))


def merge_talk_versions(talks: DataFrame, updates: DataFrame) -> DataFrame:
    """The talk list after all deliveries: ``version_at`` is the delivery time
    of the chosen row, NULL for rows from the original list."""
    base = talks.select(F.lit(None).cast("timestamp").alias("version_at"), "id", *TALK_FIELDS)
    newer = updates.select(F.col("delivered_at").alias("version_at"), "id", *TALK_FIELDS)
    return merge_versions(base.unionByName(newer))


def delivery_changes(talks: DataFrame, updates: DataFrame) -> DataFrame:
    """What each delivery changed per id: 'new', 'changed' (with the changed
    fields in slug, speakers, title, url order) or 'unchanged'."""
    order = F.struct(*[F.col(c) for c in TALK_ORDER])
    base = (talks.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min(order).alias("_v"))
            .withColumn("delivered_at", F.lit(None).cast("timestamp")))
    delivered = (updates.where(F.col("id").isNotNull()).groupBy("delivered_at", "id")
                 .agg(F.min(order).alias("_v")))
    versions = base.unionByName(delivered)
    # Deliveries per id are few, so the window per id stays small.
    w = Window.partitionBy("id").orderBy(F.col("delivered_at").asc_nulls_first())
    versions = versions.withColumn("_prev", F.lag("_v").over(w))
    diffs = F.array(*[F.when(~F.col(f"_v.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c))
                      for c in TALK_FIELDS])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    out = versions.where(F.col("delivered_at").isNotNull()).select(
        "delivered_at", "id",
        F.when(F.col("_prev").isNull(), "new")
        .when(F.size(changed) > 0, "changed").otherwise("unchanged").alias("change"),
        F.when(F.col("_prev").isNull(), F.array().cast("array<string>"))
        .otherwise(changed).alias("changed_fields"))
    return out

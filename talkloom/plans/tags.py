"""Tag jobs: frequency ranking, the tag -> talks index, tag vocabulary checks."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tags as tg
from ..operators.ranking import row_number_by
from ..operators.similarity import similar_by_tags
from ..session import fresh_path
from ..sources.documents import Collection
from ..sources.tables import Tables

# The tag frequency collection, checked against an independent SQL statement
# over the same tables.
TAG_RANKING_SQL = """
SELECT tag, count(*) AS tag_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tag ASC NULLS LAST) AS INTEGER) AS rank
FROM talk_tags GROUP BY tag
"""

TAG_ROWS_WITH_FREQUENCY_SQL = """
WITH c AS (SELECT tag, count(*) AS tag_count FROM talk_tags GROUP BY tag)
SELECT t.tag, c.tag_count, t.id FROM talk_tags t JOIN c ON t.tag = c.tag
UNION ALL
SELECT NULL, tag_count, NULL FROM c WHERE tag IS NULL
"""

ORPHAN_TAG_ROWS_SQL = """
SELECT id, tag FROM talk_tags t
WHERE t.id IS NULL OR NOT EXISTS (SELECT 1 FROM talks k WHERE k.id = t.id)
"""

TAG_COOCCURRENCE_SQL = """
WITH s AS (SELECT DISTINCT id, tag FROM talk_tags
           WHERE id IS NOT NULL AND tag IS NOT NULL AND tag <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks
FROM s a JOIN s b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

TAG_VARIANT_GROUPS_SQL = """
WITH v AS (SELECT tag, lower(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) AS norm_tag, count(*) AS n
           FROM talk_tags WHERE tag IS NOT NULL GROUP BY tag)
SELECT norm_tag, list(tag ORDER BY tag) AS variants, CAST(sum(n) AS BIGINT) AS tag_rows
FROM v WHERE norm_tag <> '' GROUP BY norm_tag HAVING count(*) >= 2
"""


def suggest_tags_for_untagged_talks(spark: SparkSession, root: str) -> DataFrame:
    """Tags for talks that tag browsing and book recommendations miss, from their text and linked talks."""
    t = Tables(spark, root)
    return tg.suggest_tags(t.talks, t.talk_details, t.talk_related, t.talk_tags)


def rank_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag frequency ranking, written as the tag frequency collection in rank order."""
    ranked = tg.rank_by_frequency(tg.tag_frequency(Tables(spark, root).talk_tags))
    store = Collection(spark, fresh_path(spark, "tag_counts"))
    store.write(ranked.repartitionByRange(F.col("rank")), sort_within=["rank"])
    return store.read()


def build_tag_video_index(spark: SparkSession, root: str) -> DataFrame:
    """Tag -> talks index with counts, ranked, written in rank order."""
    t = Tables(spark, root)
    index = tg.tag_video_index(t.talk_tags, t.talks)
    # Rank the small (tag, count) table, then attach the lists by tag.
    ranks = row_number_by(index.select("tag", "tag_count"), [], tg.frequency_order(), "rank")
    ranked = ranks.join(index.select("tag", "videos"), ranks["tag"].eqNullSafe(index["tag"])).select(
        ranks["tag"], "tag_count", "rank", "videos")
    store = Collection(spark, fresh_path(spark, "tag_index"))
    store.write(ranked.repartitionByRange(F.col("rank")), sort_within=["rank"])
    return store.read()


def tag_rows_with_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each tag row next to the total count of its tag."""
    return tg.tag_rows_with_frequency(Tables(spark, root).talk_tags)


def orphan_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows that refer to no talk."""
    t = Tables(spark, root)
    return tg.orphan_tag_rows(t.talk_tags, t.talks)


def tag_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tags that differ only by case or surrounding white space."""
    return tg.tag_variant_groups(Tables(spark, root).talk_tags)


def tag_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of tags, the talks carrying both."""
    return tg.tag_cooccurrence(Tables(spark, root).talk_tags)


def approx_tag_cooccurrence(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Pairs on at least ``min_share`` of the tagged talks, counted only among
    tags that are themselves that frequent (exact counts for those pairs)."""
    pairs = tg.frequent_pair_candidates(Tables(spark, root).talk_tags, min_share)
    return pairs.select("tag_a", "tag_b", F.col("talks").cast("double").alias("est_talks"))


def frequent_tag_sets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Tag sets on at least ``min_support`` of the tagged talks (parallel FP-growth)."""
    sets = tg.tag_sets(Tables(spark, root).talk_tags).select(F.col("tag_set").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(sets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("long").alias("freq"))


def similar_talks_by_tags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each talk's ten most similar talks by Jaccard similarity of tag sets."""
    return similar_by_tags(Tables(spark, root).talk_tags, k)

TAG_VIDEO_INDEX_SQL = """
WITH p AS (SELECT g.tag, k.id AS video_id, k.title AS video_title
           FROM talk_tags g LEFT JOIN talks k ON k.id = g.id)
SELECT tag, count(*) AS tag_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tag ASC NULLS LAST) AS INTEGER) AS rank,
       list({'video_id': video_id, 'video_title': video_title}
            ORDER BY video_id NULLS FIRST, video_title NULLS FIRST) AS videos
FROM p GROUP BY tag
"""

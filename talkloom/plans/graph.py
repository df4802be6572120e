"""Jobs over the watch-next link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph as gr
from ..sources.tables import Tables

MUTUAL_RELATED_PAIRS_SQL = """
WITH n AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL),
     e AS (SELECT DISTINCT id AS src, related_id AS dst FROM talk_related
           WHERE id IN (SELECT id FROM n) AND related_id IN (SELECT id FROM n) AND id <> related_id)
SELECT a.src AS id_a, a.dst AS id_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def related_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of talks in the undirected watch-next graph."""
    t = Tables(spark, root)
    return gr.connected_components(t.talks, t.talk_related)


def related_talk_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of talks in the watch-next graph."""
    t = Tables(spark, root)
    return gr.pagerank(t.talks, t.talk_related)


def related_reach_within_three_hops(spark: SparkSession, root: str) -> DataFrame:
    """Talks reachable from each talk in one, two and three watch-next steps."""
    t = Tables(spark, root)
    return gr.reach_within_three(t.talks, t.talk_related)


def mutual_related_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of talks that list each other as related."""
    t = Tables(spark, root)
    return gr.mutual_pairs(t.talks, t.talk_related)

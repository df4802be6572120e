"""Exact top-k Jaccard neighbours of tag sets without comparing all pairs.

Comparing every pair of talks that share a tag is quadratic in the size of a
tag's talk list, and the most common tag sits on a large share of all talks.
Instead, for a talk ``a`` with tag set ``A`` (size ``m``) and a neighbour
``b`` with ``S = A & B``, every talk ``c`` that contains ``S`` and is smaller
than ``b`` (or equal in size with a lower id) is at least as similar to ``a``
as ``b``: ``sim(a, c) >= |S| / (m + |C| - |S|) >= sim(a, b)``.  So each of
``a``'s top ``k`` neighbours is among the first ``k + 1`` talks, ordered by
(set size, id), of the list of talks containing some subset ``S`` of ``A``.

The job therefore keys every talk under each non-empty subset of its tag set,
keeps only the first ``k + 1`` talks per subset (a per-task group limit before
the shuffle keeps a popular subset cheap), and scores the at most
``(2^m - 1) * (k + 1)`` candidates of each talk by the largest subset they were
found under.  That is ``S`` itself for the top ``k``, so their scores are exact;
others can only score too low, and the tag sets need not be compared again.  Talks with more than
``max_subset_tags`` tags would have too many subsets; they are matched
exactly through their tags' talk lists instead, which only touches the pairs
that involve such a talk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import top_n_per_group
from .tags import tag_sets


def _subsets(set_col: str, size_col: str) -> F.Column:
    return F.expr(
        f"transform(sequence(1, shiftleft(1, {size_col}) - 1), "
        f"m -> filter({set_col}, (x, i) -> (shiftright(m, i) & 1) = 1))")


def similar_by_tags(tags: DataFrame, k: int = 10, max_subset_tags: int = 10) -> DataFrame:
    """(id, rank, other_id, similarity): each talk's ``k`` most Jaccard-similar
    talks (similarity > 0), ties by other_id."""
    # Few tags make many pairs, so talks stay dealt over all shuffle partitions.
    parts = int(tags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = tag_sets(tags.repartition(parts, "id")).withColumn("n", F.size("tag_set"))
    small = sets.where(F.col("n") <= max_subset_tags)
    big = sets.where(F.col("n") > max_subset_tags)

    # Two 64-bit hashes stand for a subset, so the many rows carry no tag strings.
    keyed = small.select("id", "n", F.explode(_subsets("tag_set", "n")).alias("subset")).select(
        "id", "n", F.size("subset").alias("shared"), F.xxhash64("subset").alias("_k1"),
        F.xxhash64(F.lit(1), "subset").alias("_k2"))
    heads = top_n_per_group(keyed, ["_k1", "_k2"], [F.col("n").asc(), F.col("id").asc()], k + 1, "_pos")
    heads = heads.select("_k1", "_k2", F.col("id").alias("other_id"), F.col("n").alias("other_n"))
    cand = keyed.join(heads, ["_k1", "_k2"]).select("id", "other_id", "n", "other_n", "shared")

    # Pairs that involve a talk with too many tags to enumerate its subsets.
    postings = sets.select("id", "n", F.explode("tag_set").alias("tag"))
    big_posts = big.select(F.col("id").alias("other_id"), F.col("n").alias("other_n"), F.explode("tag_set").alias("tag"))
    to_big = postings.join(big_posts, "tag").groupBy("id", "other_id", "n", "other_n").agg(
        F.count(F.lit(1)).cast("int").alias("shared"))
    from_big = to_big.select(F.col("other_id").alias("id"), F.col("id").alias("other_id"),
                             F.col("other_n").alias("n"), F.col("n").alias("other_n"), "shared")

    # One shuffle by talk serves both the comparison of its candidates and their ranking.
    pairs = cand.unionByName(to_big).unionByName(from_big).where(F.col("id") != F.col("other_id")).repartition(parts, "id")
    scored = pairs.groupBy("id", "other_id", "n", "other_n").agg(F.max("shared").alias("shared")).select(
        "id", "other_id", (F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared"))).alias("similarity"))
    ranked = top_n_per_group(scored, ["id"], [F.col("similarity").desc(), F.col("other_id").asc()], k)
    return ranked.select("id", "rank", "other_id", "similarity")

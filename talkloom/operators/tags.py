"""Tag statistics: frequency, the tag -> talks index, variants, co-occurrence.

Tags compare exactly (case, spaces and accents make different tags).  Counts
are partial aggregations, so a tag carried by a large share of all rows costs
one record per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_unicode_space, word_tokens
from .books import qualifying_books, token_postings
from .ranking import row_number_by, top_n_per_group


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Rows per tag value (NULL is a group); repeated and orphan rows count."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"))


def frequency_order() -> list:
    """Count descending, then tag ascending with NULL last."""
    return [F.col("tag_count").desc(), F.col("tag").asc_nulls_last()]


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Number the rows 1..n by count descending, then tag (NULL last)."""
    return row_number_by(counts, [], frequency_order(), "rank")


def tag_rows_with_frequency(tags: DataFrame) -> DataFrame:
    """Each non-NULL tag row with its tag's count, plus one row for the NULL tag.

    The counts are one row per tag, so the join keeps the tag rows in place and
    only the count table moves (broadcast when Spark measures it small).
    """
    counts = tag_frequency(tags)
    rows = (tags.where(F.col("tag").isNotNull()).join(counts, "tag", "inner")
            .select("tag", "tag_count", "id"))
    null_row = counts.where(F.col("tag").isNull()).select(
        "tag", "tag_count", F.lit(None).cast("string").alias("id"))
    return rows.unionByName(null_row)


def orphan_tag_rows(tags: DataFrame, talks: DataFrame) -> DataFrame:
    """Tag rows whose id is NULL or matches no talk id (anti join keeps NULLs)."""
    ids = talks.where(F.col("id").isNotNull()).select("id").distinct()
    return tags.join(ids, tags["id"] == ids["id"], "left_anti").select(tags["id"], tags["tag"])


def tag_video_index(tags: DataFrame, talks: DataFrame) -> DataFrame:
    """Tag -> the talks its rows resolve to, with the tag's row count.

    Each tag row pairs with every talks row of the same id (orphans pair once
    with NULLs), so ``size(videos) == tag_count``.  Pairs are counted per
    (tag, id) first and expanded only when the list is built.
    """
    talk_rows = talks.where(F.col("id").isNotNull()).groupBy("id", "title").agg(
        F.count(F.lit(1)).alias("_copies"))
    per_id = tags.groupBy("tag", "id").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = per_id.join(talk_rows, "id", "left").select(
        "tag",
        F.struct(F.when(F.col("_copies").isNotNull(), F.col("id")).alias("video_id"),
                 F.col("title").alias("video_title")).alias("v"),
        (F.col("_rows") * F.coalesce(F.col("_copies"), F.lit(1))).alias("_n"))
    grouped = pairs.groupBy("tag").agg(
        F.sum("_n").alias("tag_count"),
        F.array_sort(F.collect_list(F.struct("v", "_n"))).alias("_runs"))
    videos = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["_n"].cast("int"))))
    return grouped.select("tag", F.col("tag_count").cast("long"), videos.alias("videos"))


def tag_variant_groups(tags: DataFrame) -> DataFrame:
    """Normalised forms (trimmed, lower-cased) reached from two or more raw tags."""
    per_tag = tag_frequency(tags.where(F.col("tag").isNotNull()))
    norm = per_tag.withColumn("norm_tag", F.lower(trim_unicode_space("tag"))).where(
        F.col("norm_tag") != "")
    out = norm.groupBy("norm_tag").agg(
        F.array_sort(F.collect_list("tag")).alias("variants"),
        F.sum("tag_count").alias("tag_rows"))
    return out.where(F.size("variants") >= 2).select(
        "norm_tag", "variants", F.col("tag_rows").cast("long"))


def tag_sets(tags: DataFrame) -> DataFrame:
    """Each talk id's set of distinct non-empty tags, sorted (empty sets dropped)."""
    return (tags.where(F.col("id").isNotNull() & F.col("tag").isNotNull() & (F.col("tag") != ""))
            .groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("tag_set")))


def _pairs_of(sorted_set: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted array, built inside the JVM."""
    return F.flatten(F.transform(
        sorted_set,
        lambda a, i: F.transform(F.slice(sorted_set, i + 2, F.greatest(F.size(sorted_set), F.lit(1))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))


def tag_cooccurrence(tags: DataFrame, min_talks: int = 1) -> DataFrame:
    """Talks carrying both tags of each pair.  Pairs are formed inside each talk
    (bounded by that talk's own tags) and counted with a partial aggregation."""
    pairs = tag_sets(tags).select(F.explode(_pairs_of(F.col("tag_set"))).alias("p"))
    out = pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("talks"))
    return out.where(F.col("talks") >= min_talks) if min_talks > 1 else out


def frequent_pair_candidates(tags: DataFrame, min_share: float) -> DataFrame:
    """Pairs whose talk count reaches ``min_share`` of the talks with tags.

    A pair can only be that frequent when both of its tags are, so each talk's
    set is first cut to its frequent tags (a small table of one row per
    frequent tag) and only those pairs are formed and counted.
    """
    sets = tag_sets(tags)
    # Scalar subquery: computed once, then used as a constant threshold.
    threshold = sets.agg(F.count(F.lit(1)) * F.lit(min_share)).scalar()
    single = sets.select(F.explode("tag_set").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("_c"))
    frequent = single.where(F.col("_c") >= threshold).select("tag")
    cut = (sets.select("id", F.explode("tag_set").alias("tag"))
           .join(frequent, "tag", "left_semi")
           .groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tag_set")))
    pairs = cut.select(F.explode(_pairs_of(F.col("tag_set"))).alias("p"))
    counted = pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("talks"))
    return counted.where(F.col("talks") >= threshold)


def suggest_tags(talks: DataFrame, details: DataFrame, related: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """(id, rank, tag, score): up to ``k`` tags for each talk without any.

    Tags are compared in lower case without outer spaces.  One speaks for a talk if
    all of its words stand in the title or description, or if talks linked with it
    (in either direction) have the tag; each source gives up to one point."""
    used = tags.where(F.col("id").isNotNull()).select("id", F.lower(F.trim("tag")).alias("tag")).where("tag <> ''").distinct()
    untagged = talks.where(F.col("id").isNotNull()).select("id").distinct().join(used.select("id"), "id", "left_anti")
    texts = talks.select(F.col("id").alias("book_id"), "title", F.lit(None).cast("string").alias("description")).unionByName(
        details.select(F.col("id").alias("book_id"), F.lit(None).cast("string").alias("title"), "description"))
    words = token_postings(texts.join(untagged.withColumnRenamed("id", "book_id"), "book_id", "left_semi"))
    said = qualifying_books(used.select("tag").distinct(), words).select(
        F.col("book_id").alias("id"), "tag", (F.col("score") / (3 * F.size(word_tokens("tag")))).alias("points"))
    links = related.where(F.col("id") != F.col("related_id")).select("id", "related_id")
    links = links.unionByName(links.select(F.col("related_id").alias("id"), F.col("id").alias("related_id"))).distinct().join(
        untagged, "id", "left_semi")
    tagged = links.join(used.select(F.col("id").alias("related_id")).distinct(), "related_id", "left_semi")
    voices = tagged.groupBy("id").agg(F.count(F.lit(1)).alias("voices"))
    votes = tagged.join(used.withColumnRenamed("id", "related_id"), "related_id").groupBy("id", "tag").agg(F.count(F.lit(1)).alias("votes"))
    linked = votes.join(voices, "id").select("id", "tag", (F.col("votes") / F.col("voices")).alias("points"))
    scored = said.unionByName(linked).groupBy("id", "tag").agg(F.sum("points").alias("score"))
    return top_n_per_group(scored, ["id"], [F.col("score").desc(), F.col("tag").asc()], k).select("id", "rank", "tag", "score")

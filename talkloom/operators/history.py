"""The viewing log: resolving views to talks, per-talk and per-user statistics,
and the tag profiles that drive the book recommendations.

A view is one ``event_id``; redelivered copies of an event are identical, so
they collapse in an aggregation once the views are dealt by event.  URLs match talk
URLs exactly.  The talk side of the URL join is one row per (url, id) and is
hashed, so the views stream past it unsorted and the views of the most watched
URL never have to fit into one task's memory.  Per-user and per-tag results are
pre-aggregated on (user, talk) before they meet the tag rows, so a talk
watched a million times joins its tags once per viewer, not once per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import cleaned_url, utc_month
from .ranking import row_number_by, top_n_per_group, with_next_row

VIEW_COLUMNS = ("event_id", "user_id", "url", "viewed_at", "received_at")


def distinct_views(history: DataFrame, columns: tuple[str, ...] = VIEW_COLUMNS) -> DataFrame:
    """One row per event_id.  Copies of an event are equal in every column, so
    a hash aggregation on the needed columns removes them (map-side first)."""
    return history.select(*columns).distinct()


def once_each(views: DataFrame, *by: str) -> DataFrame:
    """Distinct rows of ``views``, dealt by the columns ``by`` (the event, if none are given)
    over all shuffle partitions.  With the number given, small partitions are not merged
    again, so each task compares few views."""
    parts = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return views.repartition(parts, *(by or ("event_id",))).distinct()


def talk_urls(talks: DataFrame) -> DataFrame:
    """Distinct (url, id) pairs of talks with an id."""
    return talks.where(F.col("id").isNotNull() & F.col("url").isNotNull()).select(
        "url", F.col("id").alias("video_id")).distinct()


def matched_views(history: DataFrame, talks: DataFrame) -> DataFrame:
    """(event_id, user_id, video_id, viewed_at) for each delivered row and talk its
    URL matches exactly; redelivered views are still there."""
    views = history.select("event_id", "user_id", "url", "viewed_at")
    return views.join(talk_urls(talks).hint("shuffle_hash"), "url", "inner").select(
        "event_id", "user_id", "video_id", "viewed_at")


def resolve_views(history: DataFrame, talks: DataFrame) -> DataFrame:
    """(event_id, user_id, video_id, viewed_at): one row per view and talk its
    URL matches exactly; unresolved views drop out.

    The URL join comes first, and the redelivered copies, being identical rows,
    are removed afterwards on the compact (event, user, talk, time) rows.  These
    are dealt by event before they are compared: a task that holds the views of
    the most watched URL passes them on instead of collecting them.
    """
    return once_each(matched_views(history, talks))


def recover_views(history: DataFrame, talks: DataFrame) -> DataFrame:
    """(event_id, user_id, url, video_id, viewed_at) for each view whose URL matches
    no talk as it is: one row per talk with the same cleaned URL, or one with a
    NULL video_id.  Views without URL are left out."""
    missed = history.where(F.col("url").isNotNull()).select("event_id", "user_id", "url", "viewed_at").join(
        talk_urls(talks).select("url"), "url", "left_anti")
    cleaned = talk_urls(talks).select(cleaned_url("url").alias("_clean"), "video_id").distinct()
    return missed.withColumn("_clean", cleaned_url("url")).join(cleaned, "_clean", "left").select(
        "event_id", "user_id", "url", "video_id", "viewed_at").distinct()


def unknown_views(history: DataFrame, talks: DataFrame) -> DataFrame:
    """Views whose URL is NULL or matches no talk, with the reason."""
    urls = talk_urls(talks).select("url").distinct()
    missing = once_each(history.select("event_id", "user_id", "url").join(
        urls.hint("shuffle_hash"), "url", "left_anti"))
    return missing.select("event_id", "user_id", "url",
                          F.when(F.col("url").isNull(), "null_url")
                          .otherwise("unknown_url").alias("reason"))


def views_per_talk(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy(F.col("video_id").alias("id")).agg(F.count(F.lit(1)).alias("views"))


def most_watched(resolved: DataFrame) -> DataFrame:
    """Talks by views, ranked 1..n (views descending, then id)."""
    return row_number_by(views_per_talk(resolved), [],
                         [F.col("views").desc(), F.col("id").asc()], "rank")


def viewers_per_talk(resolved: DataFrame) -> DataFrame:
    """Views and distinct signed-in viewers per talk, via (talk, user) partials."""
    per_user = resolved.groupBy("video_id", "user_id").agg(F.count(F.lit(1)).alias("_v"))
    return per_user.groupBy(F.col("video_id").alias("id")).agg(
        F.sum("_v").cast("long").alias("views"), F.count("user_id").alias("viewers"))


def approx_viewers_per_talk(matched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct signed-in viewers per talk.  Repeated rows
    do not change it, so the log needs no deduplication."""
    return matched.groupBy(F.col("video_id").alias("id")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_viewers"))


def user_summary(history: DataFrame, talks: DataFrame) -> DataFrame:
    """Per signed-in user: views, resolved views, distinct talks, first/last view.

    One pass over the log: each view takes the ids of its URL along, and counts per
    (user, ids) and then per (user, talk) keep a very active user in many tasks."""
    ids = talk_urls(talks).groupBy("url").agg(F.array_sort(F.collect_list("video_id")).alias("ids"))
    views = once_each(history.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "url", "viewed_at").join(
        ids.hint("shuffle_hash"), "url", "left").select("event_id", "user_id", "viewed_at", "ids"))
    per_ids = views.groupBy("user_id", "ids").agg(
        F.count(F.lit(1)).alias("n"), F.min("viewed_at").alias("first"), F.max("viewed_at").alias("last"))
    # A view counts with the first of its talks, or with none.
    per_talk = per_ids.select("user_id", "n", "first", "last", F.posexplode_outer("ids").alias("pos", "video_id")).groupBy(
        "user_id", "video_id").agg(
        F.sum(F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("n"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return per_talk.groupBy("user_id").agg(
        F.sum("n").alias("views"),
        F.sum(F.when(F.col("video_id").isNotNull(), F.col("n")).otherwise(0)).alias("resolved_views"),
        F.count("video_id").alias("distinct_talks"), F.min("first").alias("first_view"), F.max("last").alias("last_view"))


def tag_multiplicity(tags: DataFrame) -> DataFrame:
    """(video_id, tag, mult): how many non-NULL tag rows a talk has per tag."""
    return (tags.where(F.col("tag").isNotNull() & F.col("id").isNotNull())
            .groupBy(F.col("id").alias("video_id"), "tag")
            .agg(F.count(F.lit(1)).alias("mult")))


def _tags_by_user(per_talk: DataFrame, tags: DataFrame) -> DataFrame:
    """The rows of ``per_talk`` with ``tag`` and ``mult``, once for each tag of their talk.

    Tags travel as one list per talk and unfold only where the rows are dealt by user, so
    no task counts the tags of all viewers of a popular talk."""
    lists = tag_multiplicity(tags).groupBy("video_id").agg(F.collect_list(F.struct("tag", "mult")).alias("_tags"))
    parts = int(per_talk.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = per_talk.join(lists.hint("shuffle_hash"), "video_id", "inner").drop("video_id").repartition(parts, "user_id")
    return dealt.select(*[c for c in dealt.columns if c != "_tags"], F.inline("_tags"))


def user_tag_counts(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """Per signed-in user and tag: pairs of (view, tag row), and the distinct
    talks behind them in code point order."""
    per_talk = (resolved.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "video_id").agg(F.count(F.lit(1)).alias("_views")))
    pairs = per_talk.join(tag_multiplicity(tags), "video_id", "inner")
    return pairs.groupBy("user_id", "tag").agg(
        F.sum(F.col("_views") * F.col("mult")).cast("long").alias("tag_count"),
        F.array_sort(F.collect_list("video_id")).alias("videos"))


def user_tag_totals(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """(user_id, tag, tag_count) without the talk lists, for rankings."""
    per_talk = (resolved.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "video_id").agg(F.count(F.lit(1)).alias("_views")))
    pairs = _tags_by_user(per_talk, tags)
    return pairs.groupBy("user_id", "tag").agg(
        F.sum(F.col("_views") * F.col("mult")).cast("long").alias("tag_count"))


def top_tags_per_user(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` most frequent tags (ties by tag; ties never extend the cut)."""
    ranked = top_n_per_group(counts, ["user_id"],
                             [F.col("tag_count").desc(), F.col("tag").asc()], k, "rank")
    return ranked.select("user_id", "rank", "tag", "tag_count")


PROFILE_TYPE = ("array<struct<tag:string,tag_count:bigint,"
                "videos:array<struct<video_id:string>>>>")


def fold_profiles(counts: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Fold tag rows into one ``all_tags_info`` list per key, most frequent first."""
    entry = F.struct((-F.col("tag_count")).alias("_k"), F.col("tag"), F.col("tag_count"),
                     F.col("videos"))
    folded = counts.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    info = F.transform("_e", lambda e: F.struct(
        e["tag"].alias("tag"), e["tag_count"].alias("tag_count"),
        F.transform(e["videos"], lambda v: F.struct(v.alias("video_id"))).alias("videos")))
    return folded.select(*keys, info.cast(PROFILE_TYPE).alias("all_tags_info"))


def user_profiles(counts: DataFrame) -> DataFrame:
    """Profile documents keyed by ``_id`` = user id in decimal."""
    folded = fold_profiles(counts, ("user_id",))
    return folded.select(F.col("user_id").cast("string").alias("_id"), "user_id", "all_tags_info")


def unnest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per profile entry: (_id, tag, tag_count)."""
    return profiles.select("_id", F.inline("all_tags_info")).select("_id", "tag", "tag_count")


def coded_profile(history: DataFrame, talks: DataFrame, tags: DataFrame) -> DataFrame:
    """The catalog-preserving profile: the whole log is one history and both joins
    keep their left side, so every talk and tag row survives.

    A talks row stands for ``max(1, views of its url)`` rows and a tag row for
    the sum of those over the talks rows of its id; the lists are expanded
    from these weights at the end instead of shuffling the fan-out.
    """
    url_views = history.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("_views"))
    talk_rows = talks.select("id", "url").join(url_views, "url", "left").select(
        "id", F.greatest(F.coalesce("_views", F.lit(0)), F.lit(1)).alias("_w"))
    weights = talk_rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.sum("_w").alias("_w"))
    tag_rows = tags.groupBy("tag", "id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = tag_rows.join(weights, "id", "left").select(
        "tag", F.when(F.col("_w").isNotNull(), F.col("id")).alias("video_id"),
        (F.col("_rows") * F.coalesce(F.col("_w"), F.lit(1))).alias("_n"))
    runs = joined.groupBy("tag", "video_id").agg(F.sum("_n").alias("_n"))
    grouped = runs.groupBy("tag").agg(
        F.sum("_n").cast("long").alias("tag_count"),
        F.array_sort(F.collect_list(F.struct("video_id", "_n"))).alias("_runs"))
    videos = F.flatten(F.transform("_runs", lambda r: F.array_repeat(
        F.struct(r["video_id"].alias("video_id")), r["_n"].cast("int"))))
    return grouped.select("tag", "tag_count", videos.alias("videos"))


def tag_view_pairs(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """Per (tag, user): pairs of (view, tag row), user NULL for signed-out views."""
    per_talk = resolved.groupBy("video_id", "user_id").agg(F.count(F.lit(1)).alias("_views"))
    pairs = _tags_by_user(per_talk, tags)
    return pairs.groupBy("tag", "user_id").agg(
        F.sum(F.col("_views") * F.col("mult")).alias("pairs"))


def tag_popularity(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag: view pairs, distinct signed-in viewers, rank by pairs."""
    per_user = tag_view_pairs(resolved, tags)
    out = per_user.groupBy("tag").agg(F.sum("pairs").cast("long").alias("views"),
                                      F.count("user_id").alias("viewers"))
    return row_number_by(out, [], [F.col("views").desc(), F.col("tag").asc()], "rank")


def heavy_tags_by_views(resolved: DataFrame, tags: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Tags whose share of all (view, tag row) pairs reaches ``min_share``."""
    per_tag = views_per_talk(resolved).withColumnRenamed("id", "video_id").join(tag_multiplicity(tags), "video_id").groupBy(
        "tag").agg(F.sum(F.col("views") * F.col("mult")).alias("views"))
    total = per_tag.agg(F.sum("views")).scalar()
    return per_tag.where(F.col("views") >= total * F.lit(min_share)).select(
        "tag", F.col("views").cast("double").alias("est_views"))


def top_talks_per_tag(resolved: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` most watched talks that carry it."""
    carried = (tags.where(F.col("tag").isNotNull() & F.col("id").isNotNull())
               .select("tag", "id").distinct())
    viewed = carried.join(views_per_talk(resolved), "id", "inner")
    ranked = top_n_per_group(viewed, ["tag"], [F.col("views").desc(), F.col("id").asc()], k)
    return ranked.select("tag", "rank", "id", "views")


def interest_drift(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user, UTC month and tag: view pairs and their share of the month."""
    per_talk = (resolved.where(F.col("user_id").isNotNull())
                .groupBy("user_id", utc_month("viewed_at").alias("month"), "video_id")
                .agg(F.count(F.lit(1)).alias("_views")))
    pairs = _tags_by_user(per_talk, tags)
    out = pairs.groupBy("user_id", "month", "tag").agg(
        F.sum(F.col("_views") * F.col("mult")).cast("long").alias("pairs"))
    totals = out.groupBy("user_id", "month").agg(F.sum("pairs").alias("_total"))
    return out.join(totals, ["user_id", "month"]).select(
        "user_id", "month", "tag", "pairs", (F.col("pairs") / F.col("_total")).alias("share"))


def follow_rate(resolved: DataFrame, related: DataFrame) -> DataFrame:
    """Per source talk: transitions to the user's next view, and how many of
    those went to a talk on the source's related list."""
    signed = resolved.where(F.col("user_id").isNotNull()).select(
        "user_id", "viewed_at", "event_id", "video_id")
    order = [F.col("viewed_at").asc(), F.col("event_id").asc(), F.col("video_id").asc()]
    steps = with_next_row(signed, ["user_id"], order, ["event_id", "video_id"])
    steps = steps.where(F.col("next_event_id").isNotNull()
                        & (F.col("next_event_id") != F.col("event_id")))
    links = (related.where(F.col("id").isNotNull() & F.col("related_id").isNotNull())
             .select(F.col("id").alias("video_id"), F.col("related_id").alias("next_video_id"))
             .distinct().withColumn("_linked", F.lit(1)))
    marked = steps.join(links, ["video_id", "next_video_id"], "left")
    return marked.groupBy(F.col("video_id").alias("id")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count("_linked").alias("followed"))


def next_talks(resolved: DataFrame, catalog: DataFrame, k: int = 6) -> DataFrame:
    """Up to ``k`` unseen suggestions per user from the related list of the talk
    they watched last (latest viewed_at, then event_id, then least id)."""
    signed = resolved.where(F.col("user_id").isNotNull())
    last = signed.groupBy("user_id").agg(F.min(F.struct(
        (-F.unix_micros("viewed_at")).alias("t"), (-F.col("event_id")).alias("e"),
        F.col("video_id").alias("v"))).alias("_last"))
    last = last.select("user_id", F.col("_last.v").alias("_id"))
    lists = catalog.select("_id", "id_related_list")
    walk = last.join(lists, "_id", "inner").select(
        "user_id", F.posexplode("id_related_list").alias("pos", "id"))
    known = catalog.select(F.col("_id").alias("id"), "title")
    seen = signed.select("user_id", F.col("video_id").alias("id")).distinct()
    cand = (walk.join(known, "id", "inner").join(seen, ["user_id", "id"], "left_anti")
            .groupBy("user_id", "id", "title").agg(F.min("pos").alias("pos")))
    ranked = top_n_per_group(cand, ["user_id"], [F.col("pos").asc()], k)
    return ranked.select("user_id", "rank", "id", "title")


def monthly_tag_trends(resolved: DataFrame, tags: DataFrame) -> DataFrame:
    """Per UTC month and tag: (view, tag row) pairs over all viewers, the tag's
    share of that month's pairs, and the change in pairs against the previous
    month that had pairs for the tag (NULL for its first month)."""
    per_talk = resolved.groupBy(utc_month("viewed_at").alias("month"), "video_id").agg(
        F.count(F.lit(1)).alias("_views"))
    pairs = per_talk.join(tag_multiplicity(tags), "video_id", "inner")
    out = pairs.groupBy("month", "tag").agg(
        F.sum(F.col("_views") * F.col("mult")).cast("long").alias("pairs"))
    totals = out.groupBy("month").agg(F.sum("pairs").alias("_total"))
    # One row per month and tag: the window per tag holds one row per month.
    prev = Window.partitionBy("tag").orderBy("month")
    return out.join(totals, "month").select(
        "month", "tag", "pairs", (F.col("pairs") / F.col("_total")).alias("share"),
        (F.col("pairs") - F.lag("pairs").over(prev)).alias("change"))

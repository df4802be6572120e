"""History jobs: views resolved to talks, per-talk and per-user statistics,
tag profiles and their stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import profile_token
from ..operators import history as hs
from ..session import fresh_path
from ..sources.documents import Collection
from ..sources.tables import Tables
from .catalog import TALK_CATALOG_SQL, catalog_from_tables

RESOLVE_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT event_id, user_id, url, viewed_at FROM watch_history),
     u AS (SELECT DISTINCT url, id FROM talks WHERE id IS NOT NULL)
SELECT v.event_id, v.user_id, u.id AS video_id, v.viewed_at FROM v JOIN u ON v.url = u.url
"""

UNKNOWN_HISTORY_URLS_SQL = """
WITH v AS (SELECT DISTINCT event_id, user_id, url FROM watch_history)
SELECT event_id, user_id, url, CASE WHEN url IS NULL THEN 'null_url' ELSE 'unknown_url' END AS reason
FROM v WHERE url IS NULL OR url NOT IN (SELECT url FROM talks WHERE id IS NOT NULL AND url IS NOT NULL)
"""

MOST_WATCHED_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL})
SELECT video_id AS id, count(*) AS views,
       CAST(row_number() OVER (ORDER BY count(*) DESC, video_id) AS INTEGER) AS rank
FROM r GROUP BY video_id
"""

DISTINCT_VIEWERS_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL})
SELECT video_id AS id, count(*) AS views, count(DISTINCT user_id) AS viewers FROM r GROUP BY video_id
"""

USER_TAG_COUNTS_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL})
SELECT r.user_id, t.tag, count(*) AS tag_count, list(DISTINCT r.video_id ORDER BY r.video_id) AS videos
FROM r JOIN talk_tags t ON t.id = r.video_id
WHERE r.user_id IS NOT NULL AND t.tag IS NOT NULL
GROUP BY r.user_id, t.tag
"""

TOP_TAGS_PER_USER_SQL = f"""
WITH c AS ({USER_TAG_COUNTS_SQL}),
     k AS (SELECT user_id, tag, tag_count,
                  row_number() OVER (PARTITION BY user_id ORDER BY tag_count DESC, tag) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, tag, tag_count FROM k WHERE rank <= 10
"""

TAG_POPULARITY_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     p AS (SELECT t.tag, r.user_id FROM r JOIN talk_tags t ON t.id = r.video_id WHERE t.tag IS NOT NULL)
SELECT tag, count(*) AS views, count(DISTINCT user_id) AS viewers,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank
FROM p GROUP BY tag
"""

USER_WATCH_SUMMARY_SQL = f"""
WITH v AS (SELECT DISTINCT event_id, user_id, url, viewed_at FROM watch_history WHERE user_id IS NOT NULL),
     r AS ({RESOLVE_VIEWS_SQL})
SELECT v.user_id, count(*) AS views,
       count(*) FILTER (WHERE v.event_id IN (SELECT event_id FROM r)) AS resolved_views,
       (SELECT count(DISTINCT video_id) FROM r WHERE r.user_id = v.user_id) AS distinct_talks,
       min(v.viewed_at) AS first_view, max(v.viewed_at) AS last_view
FROM v GROUP BY v.user_id
"""


def _resolved(t: Tables) -> DataFrame:
    return hs.resolve_views(t.watch_history, t.talks)


def resolve_views_to_talks(spark: SparkSession, root: str) -> DataFrame:
    """Each view of the log resolved to the talk(s) its URL names."""
    return _resolved(Tables(spark, root))


def unknown_history_urls(spark: SparkSession, root: str) -> DataFrame:
    """Views whose URL is missing or names no talk, with the reason."""
    t = Tables(spark, root)
    return hs.unknown_views(t.watch_history, t.talks)


def most_watched_talks(spark: SparkSession, root: str) -> DataFrame:
    """Talks ranked by their number of views."""
    return hs.most_watched(_resolved(Tables(spark, root)))


def distinct_viewers_per_talk(spark: SparkSession, root: str) -> DataFrame:
    """Views and exact distinct signed-in viewers per talk."""
    return hs.viewers_per_talk(_resolved(Tables(spark, root)))


def approx_distinct_viewers_per_talk(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct signed-in viewers per talk."""
    t = Tables(spark, root)
    return hs.approx_viewers_per_talk(hs.matched_views(t.watch_history, t.talks))


def user_watch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: views, resolved views, distinct talks, first and last view."""
    t = Tables(spark, root)
    return hs.user_summary(t.watch_history, t.talks)


def recover_unmatched_views(spark: SparkSession, root: str) -> DataFrame:
    """Views that miss their talk only by the spelling of the URL, such as share links.

    All cleaned views are stored; those that still match no talk stay there with a
    NULL video_id, to be looked at later."""
    t = Tables(spark, root)
    path = fresh_path(spark, "cleaned_views")
    hs.recover_views(t.watch_history, t.talks).write.parquet(path)
    return spark.read.parquet(path).where(F.col("video_id").isNotNull())


def user_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and tag: how often the user watched talks with the tag, and which talks."""
    t = Tables(spark, root)
    return hs.user_tag_counts(_resolved(t), t.talk_tags)


def top_tags_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten most frequent viewing tags."""
    t = Tables(spark, root)
    return hs.top_tags_per_user(hs.user_tag_totals(_resolved(t), t.talk_tags))


def profiles_from_tables(t: Tables) -> DataFrame:
    """Per-user tag profile documents built from the log and the tags."""
    return hs.user_profiles(hs.user_tag_counts(_resolved(t), t.talk_tags))


def profile_ids(t: Tables) -> DataFrame:
    """The ``_id`` of every stored profile: users with a resolved, tagged view."""
    users = hs.user_tag_totals(_resolved(t), t.talk_tags).select("user_id").distinct()
    return users.select(F.col("user_id").cast("string").alias("_id"))


def write_profiles(spark: SparkSession, profiles: DataFrame, target: str) -> str:
    """Upsert profile documents by ``_id`` into the profile collection."""
    return Collection(spark, target).upsert(profiles, "_id")


def build_user_tag_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Build the per-user profiles and upsert them by _id into the profile collection."""
    target = fresh_path(spark, "profiles")
    write_profiles(spark, profiles_from_tables(Tables(spark, root)), target)
    return Collection(spark, target).read()


def unnest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles stored, read back, and flattened to (_id, tag, tag_count)."""
    target = fresh_path(spark, "profiles")
    write_profiles(spark, profiles_from_tables(Tables(spark, root)), target)
    return hs.unnest_profiles(Collection(spark, target).read())


def profile_tokens(spark: SparkSession, root: str, salt: str = "") -> DataFrame:
    """A short, stable, URL-safe label per user."""
    users = Tables(spark, root).watch_history.where(F.col("user_id").isNotNull()).select(
        "user_id").distinct()
    return users.select("user_id", profile_token("user_id", salt).alias("token"))


def coded_history_tag_profile(spark: SparkSession, root: str) -> DataFrame:
    """The catalog-preserving history profile, and its single profile document.

    The document is stored as its ``all_tags_info`` entries, one row per tag
    under the document's ``_id``, so no task ever holds the whole vocabulary.
    """
    t = Tables(spark, root)
    per_tag = hs.coded_profile(t.watch_history, t.talks, t.talk_tags)
    store = Collection(spark, fresh_path(spark, "coded_profile"))
    store.write(per_tag.select(F.lit("history").alias("_id"), "tag", "tag_count", "videos"))
    return store.read().select("tag", "tag_count", "videos")


def tag_popularity_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Tags ranked by how often talks carrying them were watched."""
    t = Tables(spark, root)
    return hs.tag_popularity(_resolved(t), t.talk_tags)


def approx_top_tags_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Tags holding at least half a percent of all viewing, with their volume."""
    t = Tables(spark, root)
    return hs.heavy_tags_by_views(_resolved(t), t.talk_tags)


def top_talks_per_tag_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The ten most watched talks of each tag."""
    t = Tables(spark, root)
    return hs.top_talks_per_tag(_resolved(t), t.talk_tags)


def user_interest_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per user and month, each tag's share of the user's viewing."""
    t = Tables(spark, root)
    return hs.interest_drift(_resolved(t), t.talk_tags)


def related_follow_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often viewers go on to a talk listed as related to the one they watched."""
    t = Tables(spark, root)
    return hs.follow_rate(_resolved(t), t.talk_related)


def next_talks_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Up to six unseen suggestions per user from their last talk's related list."""
    t = Tables(spark, root)
    return hs.next_talks(_resolved(t), catalog_from_tables(t))

CODED_PROFILE_SQL = """
WITH s1 AS (SELECT k.id AS video_id FROM talks k LEFT JOIN watch_history h ON h.url = k.url),
     s2 AS (SELECT g.tag, s1.video_id FROM talk_tags g LEFT JOIN s1 ON s1.video_id = g.id)
SELECT tag, count(*) AS tag_count, list({'video_id': video_id} ORDER BY video_id NULLS FIRST) AS videos
FROM s2 GROUP BY tag
"""

USER_PROFILES_SQL = f"""
WITH c AS ({USER_TAG_COUNTS_SQL})
SELECT CAST(user_id AS VARCHAR) AS _id, user_id,
       list({{'tag': tag, 'tag_count': tag_count,
              'videos': list_transform(videos, lambda v: {{'video_id': v}})}}
            ORDER BY tag_count DESC, tag) AS all_tags_info
FROM c GROUP BY user_id
"""

UNNEST_PROFILES_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS _id, tag, tag_count FROM ({USER_TAG_COUNTS_SQL})
"""

PROFILE_TOKENS_SQL = """
SELECT DISTINCT user_id,
       substr(translate(to_base64(unhex(sha256(CAST(user_id AS VARCHAR)))), '+/', '-_'), 1, 8) AS token
FROM watch_history WHERE user_id IS NOT NULL
"""

TOP_TALKS_PER_TAG_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     v AS (SELECT video_id AS id, count(*) AS views FROM r GROUP BY 1),
     c AS (SELECT DISTINCT tag, id FROM talk_tags WHERE tag IS NOT NULL AND id IS NOT NULL),
     x AS (SELECT c.tag, c.id, v.views,
                  row_number() OVER (PARTITION BY c.tag ORDER BY v.views DESC, c.id) AS rk
           FROM c JOIN v ON v.id = c.id)
SELECT tag, CAST(rk AS INTEGER) AS rank, id, views FROM x WHERE rk <= 10
"""

INTEREST_DRIFT_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     p AS (SELECT r.user_id, CAST(date_trunc('month', r.viewed_at) AS DATE) AS month, t.tag
           FROM r JOIN talk_tags t ON t.id = r.video_id
           WHERE r.user_id IS NOT NULL AND t.tag IS NOT NULL),
     c AS (SELECT user_id, month, tag, count(*) AS pairs FROM p GROUP BY ALL)
SELECT user_id, month, tag, pairs, pairs / sum(pairs) OVER (PARTITION BY user_id, month) AS share FROM c
"""

FOLLOW_RATE_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     o AS (SELECT *, lead(video_id) OVER w AS nv, lead(event_id) OVER w AS ne FROM r
           WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, event_id, video_id)),
     t AS (SELECT video_id, nv FROM o WHERE ne IS NOT NULL AND ne <> event_id),
     l AS (SELECT DISTINCT id, related_id FROM talk_related WHERE related_id IS NOT NULL)
SELECT t.video_id AS id, count(*) AS transitions, count(l.id) AS followed
FROM t LEFT JOIN l ON l.id = t.video_id AND l.related_id = t.nv GROUP BY t.video_id
"""

NEXT_TALKS_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     s AS (SELECT * FROM r WHERE user_id IS NOT NULL),
     last AS (SELECT user_id, video_id FROM (
                SELECT *, row_number() OVER (PARTITION BY user_id
                          ORDER BY viewed_at DESC, event_id DESC, video_id ASC) AS rn FROM s) WHERE rn = 1),
     c AS ({TALK_CATALOG_SQL}),
     w AS (SELECT l.user_id, unnest(c.id_related_list) AS id, unnest(range(len(c.id_related_list))) AS pos
           FROM last l JOIN c ON c._id = l.video_id),
     k AS (SELECT w.user_id, w.id, min(w.pos) AS pos FROM w
           WHERE w.id IN (SELECT _id FROM c)
             AND NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = w.user_id AND s.video_id = w.id)
           GROUP BY w.user_id, w.id),
     x AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS rk FROM k)
SELECT x.user_id, CAST(x.rk AS INTEGER) AS rank, x.id, c.title FROM x JOIN c ON c._id = x.id WHERE x.rk <= 6
"""


def monthly_tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Which topics grow or fade: tag view pairs per UTC month, their share of
    the month and the change against the tag's previous month."""
    t = Tables(spark, root)
    return hs.monthly_tag_trends(_resolved(t), t.talk_tags)


MONTHLY_TAG_TRENDS_SQL = f"""
WITH r AS ({RESOLVE_VIEWS_SQL}),
     p AS (SELECT CAST(date_trunc('month', r.viewed_at) AS DATE) AS month, t.tag
           FROM r JOIN talk_tags t ON t.id = r.video_id WHERE t.tag IS NOT NULL),
     c AS (SELECT month, tag, count(*) AS pairs FROM p GROUP BY ALL)
SELECT month, tag, pairs, pairs / sum(pairs) OVER (PARTITION BY month) AS share,
       pairs - lag(pairs) OVER (PARTITION BY tag ORDER BY month) AS change
FROM c
"""


def _bare_url(url: str) -> str:
    return f"regexp_replace(regexp_replace(regexp_replace({url}, '^\\s+|\\s+$', '', 'g'), '[?#].*', '', 's'), '/+$', '')"


def _cleaned_url(bare: str) -> str:
    return (f"CASE WHEN contains({bare}, '://') THEN regexp_replace(lower(regexp_extract({bare}, '^.*?://[^/]*')), '://m\\.', '://www.')"
            f" || regexp_replace({bare}, '^.*?://[^/]*', '') END")


RECOVERED_VIEWS_SQL = f"""
WITH u AS (SELECT DISTINCT event_id, user_id, url, viewed_at, {_bare_url('url')} AS bare FROM watch_history
           WHERE url IS NOT NULL AND url NOT IN (SELECT url FROM talks WHERE id IS NOT NULL AND url IS NOT NULL)),
     t AS (SELECT DISTINCT id, {_bare_url('url')} AS bare FROM talks WHERE id IS NOT NULL),
     c AS (SELECT DISTINCT id, {_cleaned_url('bare')} AS clean FROM t)
SELECT u.event_id, u.user_id, u.url, c.id AS video_id, u.viewed_at FROM u JOIN c ON c.clean = {_cleaned_url('u.bare')}
"""

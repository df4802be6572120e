"""Catalog jobs: build, audit, refresh and serve the denormalised talk catalog."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import browse, catalog as cat, updates
from ..session import fresh_path
from ..sources.bucketed import BucketedCollection
from ..sources.csv import csv_scan_quoted
from ..sources.documents import Collection, document_sink, list_children
from ..sources.tables import Tables

EXTRACTS = ("talks", "talk_details", "talk_images", "talk_related", "talk_tags")


def catalog_from_tables(t: Tables, talks: DataFrame | None = None) -> DataFrame:
    """The catalog documents built from the five extracts (optionally another talk list)."""
    return cat.talk_catalog(talks if talks is not None else t.talks, t.talk_details,
                            t.talk_images, t.talk_related, t.talk_tags)


def read_csv_extracts(spark: SparkSession, paths: dict[str, str], options: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read the five CSV extracts (header, double-quote escaping).  The details
    extract holds multi-line descriptions, so it is read with multi-line records.
    ``options`` are further reader options."""
    out = {name: csv_scan_quoted(spark, path, multiline=(name == "talk_details"), options=options)
           for name, path in paths.items()}
    if "talk_related" in out:
        out["talk_related"] = out["talk_related"].withColumn("pos", F.col("pos").cast("int"))
    return out


def catalog_job(spark: SparkSession, extracts: dict[str, DataFrame], target: str) -> dict:
    """Build the catalog and upsert it into the collection at ``target`` (documents
    with the same ``_id`` are replaced, others kept).  The audit of the talk keys is
    stored beside the snapshot, below ``key_audit``."""
    docs = cat.talk_catalog(extracts["talks"], extracts["talk_details"], extracts["talk_images"],
                            extracts["talk_related"], extracts["talk_tags"])
    snapshot = Collection(spark, target).upsert(docs, "_id")
    beside = f"{target.rstrip('/')}/key_audit/{snapshot.rsplit('/', 1)[1]}"
    document_sink(cat.key_audit(extracts["talks"]), beside)
    return {"audit": spark.read.parquet(beside).first().asDict(), "snapshot": snapshot}


def load_delivery(spark: SparkSession, paths: dict[str, str], collection: str, run: str, delivered_at: datetime | None = None,
                  reader_options: dict[str, str] | None = None, writer_options: dict[str, str] | None = None) -> bool:
    """Load one delivery of CSV extracts into the standing catalog at ``collection``.

    The delivery may hold the whole talk list or only new versions of some talks:
    their documents replace stored ones, all others stay.  ``run`` names the delivery;
    one that is already recorded is not loaded again, and the result is False.  The
    run's record holds delivered_at and the audit of the talk keys."""
    store = BucketedCollection(spark, collection, options=writer_options)
    if store.has_run(run):
        return False
    extracts = read_csv_extracts(spark, paths, reader_options)
    facts = cat.key_audit(extracts["talks"]).withColumn("delivered_at", F.lit(delivered_at).cast("timestamp"))
    return store.apply(run, cat.talk_catalog(*[extracts[name] for name in EXTRACTS]), facts)


def build_talk_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalog and upsert it by _id into a catalog collection; return the stored documents."""
    t = Tables(spark, root)
    target = fresh_path(spark, "catalog")
    catalog_job(spark, {name: getattr(t, name) for name in EXTRACTS}, target)
    return Collection(spark, target).read()


def key_audit_talks(spark: SparkSession, root: str) -> DataFrame:
    """Total talk rows, rows with an id and distinct ids, in one pass."""
    return cat.key_audit(Tables(spark, root).talks)


def related_lists_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Parallel related-id and related-title lists per talk, aligned edge by edge."""
    return cat.related_lists(Tables(spark, root).talk_related)


def related_lists_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Related-id and related-title lists that each drop their own NULLs, and whether they misalign."""
    return cat.related_lists_as_coded(Tables(spark, root).talk_related)


def tags_per_talk(spark: SparkSession, root: str) -> DataFrame:
    """The sorted tag list of each talk id."""
    return cat.tags_per_talk(Tables(spark, root).talk_tags)


def zip_related_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Numbered (related id, related title) pairs from the independently filtered lists."""
    return cat.zip_related_pairs(cat.related_lists_as_coded(Tables(spark, root).talk_related))


def duplicate_talk_ids(spark: SparkSession, root: str) -> DataFrame:
    """Talk ids on several rows, with how many of those rows differ."""
    return cat.duplicate_ids(Tables(spark, root).talks)


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per talk: side-table row counts and related edges that lead nowhere."""
    t = Tables(spark, root)
    return cat.quality_report(t.talks, t.talk_details, t.talk_images, t.talk_tags, t.talk_related)


def dangling_related_edges(spark: SparkSession, root: str) -> DataFrame:
    """Related edges without a target talk, with the reason."""
    t = Tables(spark, root)
    return cat.dangling_edges(t.talks, t.talk_related)


def talk_cards(spark: SparkSession, root: str) -> DataFrame:
    """Client talk cards with empty strings and lists in place of NULLs."""
    return cat.talk_cards(catalog_from_tables(Tables(spark, root)))


def talks_with_tag(spark: SparkSession, root: str, tag: str = "science") -> DataFrame:
    """Catalog talks carrying one tag exactly."""
    return browse.talks_with_tag(catalog_from_tables(Tables(spark, root)), tag)


def browse_tag_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every six-talk page of every tag listing, in id order."""
    return browse.tag_pages(browse.tag_listing(catalog_from_tables(Tables(spark, root))))


def paginate_catalog(spark: SparkSession, root: str, page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the catalog in id order."""
    return browse.paginate(catalog_from_tables(Tables(spark, root)), page, per_page)


def upsert_job(spark: SparkSession, talks: DataFrame, updates_df: DataFrame, target: str) -> str:
    """Merge all deliveries into the talk list stored at ``target`` and write the
    result as a new snapshot.

    The merge keeps the newest version of each id, so applying a delivery again,
    in parts or in another order gives the same list, and a job that stopped at
    any point is simply run again.  The times of the deliveries are stored before the
    snapshot that holds them is complete; ``applied_deliveries`` lists them.
    """
    store = Collection(spark, target)
    current = store.read()
    document_sink(updates_df.select("delivered_at").distinct(), f"{target.rstrip('/')}/deliveries/{store.next_version()}-{uuid4().hex[:12]}")
    if current is None:
        rows = talks.select(F.lit(None).cast("timestamp").alias("version_at"), "id", *updates.TALK_FIELDS)
    else:
        rows = current.select("version_at", "id", *updates.TALK_FIELDS)
    deliveries = updates_df.select(F.col("delivered_at").alias("version_at"), "id", *updates.TALK_FIELDS)
    return store.write(updates.merge_versions(rows.unionByName(deliveries)))


def applied_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """delivered_at of every delivery that the talk list at ``target`` holds."""
    store, folder = Collection(spark, target), f"{target.rstrip('/')}/deliveries"
    done = {f"{v:08d}" for v in store.complete_versions()}
    paths = [f"{folder}/{name}" for name in list_children(spark, folder) if name.split("-")[0] in done]
    times = spark.read.schema("delivered_at timestamp")
    return times.parquet(*paths).distinct() if paths else spark.createDataFrame([], "delivered_at timestamp")


def upsert_catalog_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply the talk-list deliveries (newest version wins) and store the merged list as a snapshot."""
    t = Tables(spark, root)
    target = fresh_path(spark, "talk_list")
    upsert_job(spark, t.talks, t.talk_updates, target)
    return Collection(spark, target).read()


def talk_update_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery changed per talk: new, changed fields, or unchanged."""
    t = Tables(spark, root)
    return updates.delivery_changes(t.talks, t.talk_updates)


def refresh_talk_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Apply the deliveries, rebuild the catalog from the merged talk list and
    upsert the documents by ``_id`` into a catalog collection."""
    t = Tables(spark, root)
    talk_list = fresh_path(spark, "talk_list")
    upsert_job(spark, t.talks, t.talk_updates, talk_list)
    merged = Collection(spark, talk_list).read().drop("version_at")
    target = fresh_path(spark, "catalog")
    Collection(spark, target).upsert(catalog_from_tables(t, merged), "_id")
    return Collection(spark, target).read()


def _least_row_sql(table: str, order: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
            f"{order}) AS _rn FROM {table} WHERE id IS NOT NULL) WHERE _rn = 1")


_TALKS_LEAST = _least_row_sql(
    "talks", "url NULLS FIRST, title NULLS FIRST, speakers NULLS FIRST, slug NULLS FIRST")

# The catalog documents, stated as one SQL statement.
TALK_CATALOG_SQL = f"""
WITH t AS ({_TALKS_LEAST}),
     d AS ({_least_row_sql("talk_details",
                           "description NULLS FIRST, duration NULLS FIRST, publishedAt NULLS FIRST")}),
     i AS ({_least_row_sql("talk_images", "url NULLS FIRST")}),
     r AS (SELECT id, list(related_id ORDER BY pos, related_id, title NULLS FIRST) AS id_related_list,
                  list(title ORDER BY pos, related_id, title NULLS FIRST) AS title_related_list
           FROM talk_related WHERE id IS NOT NULL AND related_id IS NOT NULL GROUP BY id),
     g AS (SELECT id, list(tag ORDER BY tag) AS tags FROM talk_tags
           WHERE id IS NOT NULL AND tag IS NOT NULL GROUP BY id)
SELECT t.id AS _id, t.id AS id_related, t.slug, t.speakers, t.title, t.url, d.description, d.duration,
       d.publishedAt, i.url AS image_url, r.id_related_list, r.title_related_list, g.tags
FROM t LEFT JOIN d ON d.id = t.id LEFT JOIN i ON i.id = t.id LEFT JOIN r ON r.id = t.id
     LEFT JOIN g ON g.id = t.id
"""

KEY_AUDIT_SQL = "SELECT count(*) AS total_rows, count(id) AS keyed_rows, count(DISTINCT id) AS distinct_ids FROM talks"

RELATED_LISTS_ALIGNED_SQL = """
SELECT id, list(related_id ORDER BY pos, related_id, title NULLS FIRST) AS id_related_list,
       list(title ORDER BY pos, related_id, title NULLS FIRST) AS title_related_list
FROM talk_related WHERE id IS NOT NULL AND related_id IS NOT NULL GROUP BY id
"""

RELATED_LISTS_AS_CODED_SQL = """
WITH l AS (
  SELECT id,
         coalesce(list(related_id ORDER BY pos, related_id NULLS FIRST, title NULLS FIRST)
                  FILTER (WHERE related_id IS NOT NULL), []) AS id_related_list,
         coalesce(list(title ORDER BY pos, related_id NULLS FIRST, title NULLS FIRST)
                  FILTER (WHERE title IS NOT NULL), []) AS title_related_list
  FROM talk_related WHERE id IS NOT NULL GROUP BY id)
SELECT id, id_related_list, title_related_list, len(id_related_list) <> len(title_related_list) AS lengths_differ
FROM l
"""

ZIP_RELATED_PAIRS_SQL = f"""
WITH l AS ({RELATED_LISTS_AS_CODED_SQL}),
     x AS (SELECT id, id_related_list AS a, title_related_list AS b,
                  unnest(range(greatest(len(id_related_list), len(title_related_list)))) AS idx FROM l)
SELECT id, CAST(idx AS INTEGER) AS idx, a[idx + 1] AS related_id, b[idx + 1] AS related_title FROM x
"""

TAGS_PER_TALK_SQL = """
SELECT id, list(tag ORDER BY tag) AS tags, count(*) AS tag_rows FROM talk_tags
WHERE id IS NOT NULL AND tag IS NOT NULL GROUP BY id
"""

DUPLICATE_TALK_IDS_SQL = """
WITH d AS (SELECT id, slug, speakers, title, url, count(*) AS n FROM talks WHERE id IS NOT NULL
           GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows FROM d GROUP BY id HAVING sum(n) >= 2
"""

DANGLING_EDGES_SQL = """
SELECT id, pos, related_id, title,
       CASE WHEN related_id IS NULL THEN 'null_target' WHEN related_id = '' THEN 'empty_target'
            ELSE 'unknown_target' END AS reason
FROM talk_related r
WHERE related_id IS NULL OR related_id = ''
   OR NOT EXISTS (SELECT 1 FROM talks t WHERE t.id = r.related_id)
"""

CATALOG_QUALITY_SQL = """
WITH ids AS (SELECT DISTINCT id FROM talks WHERE id IS NOT NULL)
SELECT ids.id,
  (SELECT count(*) FROM talk_details d WHERE d.id = ids.id) AS detail_rows,
  (SELECT count(*) FROM talk_images i WHERE i.id = ids.id) AS image_rows,
  (SELECT count(*) FROM talk_tags g WHERE g.id = ids.id) AS tag_rows,
  (SELECT count(*) FROM talk_related r WHERE r.id = ids.id) AS edge_rows,
  (SELECT count(*) FROM talk_related r WHERE r.id = ids.id AND (r.related_id IS NULL OR r.related_id = ''
      OR NOT EXISTS (SELECT 1 FROM talks t WHERE t.id = r.related_id))) AS dangling_edges
FROM ids
"""

TALK_CARDS_SQL = f"""
SELECT _id AS id, coalesce(title, '') AS title, coalesce(speakers, '') AS main_speaker,
       coalesce(description, '') AS details, coalesce(id_related_list, []) AS related_videos
FROM ({TALK_CATALOG_SQL})
"""

TALKS_WITH_TAG_SQL = f"SELECT _id, title FROM ({TALK_CATALOG_SQL}) WHERE list_contains(tags, 'science')"

BROWSE_TAG_PAGES_SQL = f"""
WITH c AS ({TALK_CATALOG_SQL}),
     p AS (SELECT DISTINCT tag, _id, title FROM (SELECT unnest(tags) AS tag, _id, title FROM c)),
     r AS (SELECT tag, _id, title, row_number() OVER (PARTITION BY tag ORDER BY _id) - 1 AS r,
                  count(*) OVER (PARTITION BY tag) AS n FROM p)
SELECT tag, CAST(r // 6 + 1 AS INTEGER) AS page, CAST(r % 6 + 1 AS INTEGER) AS pos, _id, title,
       (r // 6 + 1) * 6 <= n AS page_full
FROM r
"""

PAGINATE_CATALOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY _id) AS INTEGER) AS pos, _id, title
FROM (SELECT _id, title FROM ({TALK_CATALOG_SQL}) ORDER BY _id LIMIT 10 OFFSET 0)
"""

UPSERT_CATALOG_UPDATES_SQL = """
WITH rows AS (SELECT id, slug, speakers, title, url, CAST(NULL AS TIMESTAMPTZ) AS version_at FROM talks
              UNION ALL
              SELECT id, slug, speakers, title, url, delivered_at FROM talk_updates),
     k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version_at DESC NULLS LAST,
                 url NULLS FIRST, title NULLS FIRST, speakers NULLS FIRST, slug NULLS FIRST) AS rn
           FROM rows WHERE id IS NOT NULL)
SELECT id, slug, speakers, title, url, version_at FROM k WHERE rn = 1
"""

TALK_UPDATE_CHANGES_SQL = f"""
WITH base AS (SELECT CAST(NULL AS TIMESTAMPTZ) AS delivered_at, id, slug, speakers, title, url
              FROM ({_TALKS_LEAST})),
     dl AS (SELECT delivered_at, id, slug, speakers, title, url FROM (
              SELECT *, row_number() OVER (PARTITION BY delivered_at, id ORDER BY url NULLS FIRST,
                     title NULLS FIRST, speakers NULLS FIRST, slug NULLS FIRST) AS rn
              FROM talk_updates WHERE id IS NOT NULL) WHERE rn = 1),
     v AS (SELECT * FROM base UNION ALL SELECT * FROM dl),
     w AS (SELECT *, lag(slug) OVER o AS p_slug, lag(speakers) OVER o AS p_speakers,
                  lag(title) OVER o AS p_title, lag(url) OVER o AS p_url,
                  lag(1) OVER o AS has_prev
           FROM v WINDOW o AS (PARTITION BY id ORDER BY delivered_at ASC NULLS FIRST)),
     c AS (SELECT delivered_at, id, has_prev,
                  list_filter([CASE WHEN slug IS DISTINCT FROM p_slug THEN 'slug' END,
                               CASE WHEN speakers IS DISTINCT FROM p_speakers THEN 'speakers' END,
                               CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
                               CASE WHEN url IS DISTINCT FROM p_url THEN 'url' END],
                              lambda x: x IS NOT NULL) AS diffs
           FROM w WHERE delivered_at IS NOT NULL)
SELECT delivered_at, id,
       CASE WHEN has_prev IS NULL THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN has_prev IS NULL THEN [] ELSE diffs END AS changed_fields
FROM c
"""

# The catalog of the merged talk list.
REFRESHED_CATALOG_SQL = TALK_CATALOG_SQL.replace(f"t AS ({_TALKS_LEAST})", f"t AS ({UPSERT_CATALOG_UPDATES_SQL})")

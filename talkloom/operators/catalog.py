"""The talk catalog: one nested document per talk, and the checks around it.

Side tables (details, images, related edges, tags) are reduced to one row per
talk id *before* they are joined, so every join is one-to-one on the id and
never multiplies rows.  All reductions are partial aggregations: each task
combines its own rows first, so a talk with many rows costs one small record
per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TALK_ORDER = ("url", "title", "speakers", "slug")
DETAIL_ORDER = ("description", "duration", "publishedAt")
IMAGE_ORDER = ("url",)

CATALOG_COLUMNS = ("_id", "id_related", "slug", "speakers", "title", "url", "description",
                   "duration", "publishedAt", "image_url", "id_related_list",
                   "title_related_list", "tags")


def key_audit(df: DataFrame, key: str = "id") -> DataFrame:
    """Total rows, rows with a non-NULL key, and distinct non-NULL keys, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count(F.col(key)).alias("keyed_rows"),
                  F.count_distinct(F.col(key)).alias("distinct_ids"))


def filter_not_null_key(df: DataFrame, key: str = "id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns under their new names (``{"id": "video_id"}``)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def nest_struct(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Pack columns into one struct column (non-NULL even when all fields are)."""
    return df.withColumn(name, F.struct(*[F.col(c) for c in cols]))


def join_details(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Talks with every matching details row (a talk with two rows appears twice)."""
    return talks.join(details.select("id", "description", "duration", "publishedAt"), "id", "left")


def join_images(talks: DataFrame, images: DataFrame) -> DataFrame:
    """Talks with every matching image row, the image URL as ``image_url``."""
    return talks.join(images.select("id", F.col("url").alias("image_url")), "id", "left")


def document_keys(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Copy ``id`` to ``_id`` and ``id_related`` and order the document fields."""
    return df.select(F.col("id").alias("_id"), F.col("id").alias("id_related"), *columns)


def least_row_per_key(df: DataFrame, key: str, order: tuple[str, ...],
                      rename: dict[str, str] | None = None) -> DataFrame:
    """One row per non-NULL key: the least row comparing ``order`` columns left
    to right (binary string order = code point order, NULL lowest)."""
    rename = rename or {}
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    out = filter_not_null_key(df, key).groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(rename.get(c, c)) for c in order])


def _edge_list(related: DataFrame) -> DataFrame:
    """Edges of each talk sorted by (pos, related_id, title), NULL first."""
    edge = F.struct("pos", "related_id", "title")
    return (related.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.array_sort(F.collect_list(edge)).alias("_edges")))


def related_lists(related: DataFrame) -> DataFrame:
    """Aligned adjacency lists: edges with a NULL target are dropped, every other
    edge keeps its title (NULL when missing), so titles stay with their ids."""
    kept = related.where(F.col("related_id").isNotNull())
    return _edge_list(kept).select(
        "id",
        F.transform("_edges", lambda e: e["related_id"]).alias("id_related_list"),
        F.transform("_edges", lambda e: e["title"]).alias("title_related_list"))


def related_lists_as_coded(related: DataFrame) -> DataFrame:
    """Each list drops its own NULLs, so ids and titles may misalign."""
    out = _edge_list(related).select(
        "id",
        F.filter(F.transform("_edges", lambda e: e["related_id"]), lambda x: x.isNotNull())
        .alias("id_related_list"),
        F.filter(F.transform("_edges", lambda e: e["title"]), lambda x: x.isNotNull())
        .alias("title_related_list"))
    return out.withColumn("lengths_differ",
                          F.size("id_related_list") != F.size("title_related_list"))


def zip_related_pairs(coded_lists: DataFrame) -> DataFrame:
    """Unfold two lists into numbered pairs; the shorter list is padded with NULL."""
    zipped = F.arrays_zip(F.col("id_related_list").alias("related_id"),
                          F.col("title_related_list").alias("related_title"))
    return (coded_lists.select("id", F.posexplode(zipped).alias("idx", "pair"))
            .select("id", F.col("idx").cast("int").alias("idx"),
                    F.col("pair.related_id").alias("related_id"),
                    F.col("pair.related_title").alias("related_title")))


def tags_per_talk(tags: DataFrame) -> DataFrame:
    """Each talk's non-NULL tags in code point order, repeats kept."""
    return (tags.where(F.col("id").isNotNull() & F.col("tag").isNotNull())
            .groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
            .withColumn("tag_rows", F.size("tags").cast("long")))


def talk_catalog(talks: DataFrame, details: DataFrame, images: DataFrame,
                 related: DataFrame, tags: DataFrame) -> DataFrame:
    """The denormalised catalog, one document per non-NULL talk id.

    ``_id`` and ``id_related`` both hold the talk id; the image URL is
    ``image_url`` so a document never has two ``url`` fields.  A side without
    rows for the talk gives NULL, never an empty list.
    """
    base = least_row_per_key(talks, "id", TALK_ORDER)
    det = least_row_per_key(details, "id", DETAIL_ORDER)
    img = least_row_per_key(images, "id", IMAGE_ORDER, {"url": "image_url"})
    rel = related_lists(related)
    tag = tags_per_talk(tags).drop("tag_rows")
    doc = (base.join(det, "id", "left").join(img, "id", "left")
           .join(rel, "id", "left").join(tag, "id", "left"))
    return document_keys(doc, CATALOG_COLUMNS[2:])


def duplicate_ids(talks: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many of those rows are distinct."""
    cols = ["id", "slug", "speakers", "title", "url"]
    per_row = filter_not_null_key(talks).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("id").agg(F.sum("_n").alias("row_count"),
                                      F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


def classify_edges(talks: DataFrame, related: DataFrame) -> DataFrame:
    """Every edge with ``reason``: null_target, empty_target, unknown_target or
    NULL for an edge that reaches a talk."""
    ids = filter_not_null_key(talks).select(F.col("id").alias("_known")).distinct()
    joined = related.join(ids, related["related_id"] == ids["_known"], "left")
    reason = (F.when(F.col("related_id").isNull(), "null_target")
              .when(F.col("related_id") == "", "empty_target")
              .when(F.col("_known").isNull(), "unknown_target"))
    return joined.withColumn("reason", reason).drop("_known")


def dangling_edges(talks: DataFrame, related: DataFrame) -> DataFrame:
    return (classify_edges(talks, related).where(F.col("reason").isNotNull())
            .select("id", "pos", "related_id", "title", "reason"))


def quality_report(talks: DataFrame, details: DataFrame, images: DataFrame,
                   tags: DataFrame, related: DataFrame) -> DataFrame:
    """Per talk id: rows in each side table and edges that lead nowhere."""
    ids = filter_not_null_key(talks).select("id").distinct()

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("id").agg(F.count(F.lit(1)).alias(name))

    edges = classify_edges(talks, related).groupBy("id").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.count(F.col("reason")).alias("dangling_edges"))
    out = (ids.join(rows(details, "detail_rows"), "id", "left")
           .join(rows(images, "image_rows"), "id", "left")
           .join(rows(tags, "tag_rows"), "id", "left")
           .join(edges, "id", "left"))
    counts = ["detail_rows", "image_rows", "tag_rows", "edge_rows", "dangling_edges"]
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def talk_cards(catalog: DataFrame) -> DataFrame:
    """Client cards: NULL strings become '' and a NULL related list becomes []."""
    return catalog.select(
        F.col("_id").alias("id"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("speakers", F.lit("")).alias("main_speaker"),
        F.coalesce("description", F.lit("")).alias("details"),
        F.coalesce("id_related_list", F.array().cast("array<string>")).alias("related_videos"))

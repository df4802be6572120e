"""Browsing the catalog: tag listings, their pages, and plain catalog pages.

A tag listing numbers the talks of each tag by ``_id``.  The numbering is the
range-partitioned ``row_number_by``, so the most common tag (a large share of
the catalog) is numbered by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import row_number_by

PAGE_SIZE = 6


def talks_with_tag(catalog: DataFrame, tag: str) -> DataFrame:
    return catalog.where(F.array_contains("tags", tag)).select("_id", "title")


def tag_listing(catalog: DataFrame) -> DataFrame:
    """(tag, r, _id, title): each tag's documents (each once) numbered by _id."""
    pairs = catalog.where(F.col("tags").isNotNull()).select(
        "_id", "title", F.explode(F.array_distinct("tags")).alias("tag"))
    return row_number_by(pairs, ["tag"], [F.col("_id").asc()], "r")


def tag_pages(listing: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Every page of every tag listing; ``page_full`` when the page holds
    ``per_page`` talks.  A page is full exactly when the tag has at least
    ``page * per_page`` talks, so only one count per tag is needed."""
    totals = listing.groupBy("tag").agg(F.count(F.lit(1)).alias("_total"))
    page = ((F.col("r") - 1) / per_page).cast("int") + 1
    out = listing.join(totals, "tag").select(
        "tag", page.alias("page"), (((F.col("r") - 1) % per_page) + 1).cast("int").alias("pos"),
        "_id", "title", "_total")
    return out.withColumn("page_full", F.col("page") * per_page <= F.col("_total")).drop("_total")


def page_of_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Serve (request_id, tag, page, doc_per_page) rows: positions
    ``(page-1)*n + 1 .. page*n`` of the tag's listing, numbered ``pos`` 1..n.

    Each request is expanded only to the positions that exist (clipped to the
    tag's size) and then equi-joined on (tag, position), so the work is the
    size of the answer, however many requests ask for a popular tag.
    """
    totals = listing.groupBy("tag").agg(F.count(F.lit(1)).alias("_total"))
    req = requests.where((F.col("page") >= 1) & (F.col("doc_per_page") >= 1)).join(totals, "tag")
    start = (F.col("page").cast("long") - 1) * F.col("doc_per_page") + 1
    end = F.least(F.col("page").cast("long") * F.col("doc_per_page"), F.col("_total"))
    req = req.select("request_id", "tag", start.alias("_start"), end.alias("_end")).where(
        F.col("_start") <= F.col("_end"))
    positions = req.select("request_id", "tag", "_start",
                           F.explode(F.sequence("_start", "_end")).alias("_r"))
    positions = positions.withColumn("r", F.col("_r").cast("int")).drop("_r")
    out = positions.join(listing, ["tag", "r"])
    return out.select("request_id", (F.col("r") - F.col("_start") + 1).cast("int").alias("pos"),
                      "_id", "title")


def paginate(catalog: DataFrame, page: int = 1, per_page: int = 10) -> DataFrame:
    """One page in ``_id`` order: skip ``per_page * (page - 1)``, take ``per_page``.

    Spark runs this as a top-k (``TakeOrderedAndProject``); numbering the
    at most ``per_page`` returned rows is then trivial.
    """
    rows = (catalog.select("_id", "title").orderBy(F.col("_id").asc())
            .offset(per_page * (page - 1)).limit(per_page))
    return rows.withColumn("pos", F.row_number().over(Window.orderBy("_id"))).select(
        "pos", "_id", "title")

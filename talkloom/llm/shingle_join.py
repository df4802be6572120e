"""Documents that share most of their word shingles, by a blocked sparse product.

The overlaps of all documents are the product of the document by shingle matrix
with its transpose.  Nearly all of it is zero or too small, so columns are taken in
blocks, rare ones first, and size bounds end most pairs early.  At similarity s, two
sets share at least s times the larger one's shingles.  So:

1. Among a document's first shingles by hash, a few more than it may miss, some must
   occur in the partner as well.  Documents without enough repeated ones there have
   no partner and leave.
2. For the others, columns are counted.  A shingle that only one of them has adds
   nothing, and a document needs enough of the rest.  Its rarest shared columns, one
   more than it may miss, hold one of each partner's.
3. Each of those columns proposes pairs.  Their rows are multiplied in blocks of
   columns, and a pair leaves once what is left cannot reach the overlap it needs.

A column of many copies proposes no pair of them all.  Its members first meet one of
them each, twice by different choices, and links join into components.  Only members of
different components then meet in full, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from .near_copies import shingle_set
from .texts import copied_if_small, id_and_text, map_rows, mixed, stored

#: Columns whose products are added up before a pair is judged again.
COLUMN_BLOCK = 256


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set shares with any set similar enough."""
    return -(-size * percent // 100)


def spare(size: int) -> int:
    """Repeated shingles asked of the first ones by hash."""
    return 1 + size // 20


def openings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, asked, first) for each document: a 128-bit hash
    of its set, its first shingles by hash, and how many of them a partner must share."""
    def rows(batches):
        for b in batches:
            sets = [shingle_set(t, width) for t in b["text"]]
            yield {"doc_id": b["doc_id"], "n_shingles": list(map(len, sets)),
                   "set_a": [int(mixed(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                   "set_b": [int(np.bitwise_xor.reduce(mixed(s + np.uint64(1)), initial=np.uint64(0)).astype(np.int64)) for s in sets],
                   "asked": [spare(least_overlap(len(s), percent)) for s in sets],
                   "first": [s[:len(s) - least_overlap(len(s), percent) + spare(len(s))].view(np.int64) for s in sets]}

    return map_rows(docs, rows, "doc_id long, n_shingles long, set_a long, set_b long, asked long, first array<long>")


def shingle_rows(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles), ascending as unsigned numbers."""
    def rows(batches):
        for b in batches:
            yield {"doc_id": b["doc_id"], "shingles": [shingle_set(t, width).view(np.int64) for t in b["text"]]}

    return map_rows(docs, rows, "doc_id long, shingles array<long>")


def overlaps_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets are similar enough, by blocks of columns."""
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    shared = 0
    for start in range(0, len(a), COLUMN_BLOCK):
        if shared + len(a) - start < needed:
            return False
        block = a[start:start + COLUMN_BLOCK]
        shared += np.count_nonzero(b.take(np.searchsorted(b, block), mode="clip") == block)
    return shared >= needed


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    return [values[i:j] for i, j in zip(offsets, offsets[1:])]


def product(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (u, v) whose rows overlap enough."""
    few = copied_if_small(pairs)
    both = few.join(rows.select(F.col("doc_id").alias("u"), F.col("shingles").alias("of_u")), "u").join(
        few.join(rows.select(F.col("doc_id").alias("v"), F.col("shingles").alias("of_v")), "v"), ["u", "v"])

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            enough = [overlaps_enough(x, y, percent) for x, y in zip(_arrays(b.column("of_u")), _arrays(b.column("of_v")))]
            yield b.select(["u", "v"]).filter(pa.array(enough, pa.bool_()))

    return both.mapInArrow(multiplied, "u long, v long").distinct()


def rare_columns(rows: DataFrame, percent: int) -> DataFrame:
    """(column, doc_id, size, common) for each document's rarest shared shingles.  size
    counts all of its shingles, common those that others have too, from this column on:
    where two documents meet first, they have no more than that in common."""
    each = rows.select("doc_id", F.explode("shingles").alias("column"))
    several = stored(each.groupBy("column").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "columns")
    shared = each.join(several, "column").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "column"))).alias("shared")).join(
        rows.select("doc_id", F.size("shingles").alias("size")), "doc_id")
    spared = F.size("shared") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    return shared.where(spared > 0).select(
        "doc_id", "size", F.size("shared").alias("all"), F.posexplode(F.slice("shared", 1, spared)).alias("place", "s")).select(
        F.col("s.column"), "doc_id", "size", (F.col("all") - F.col("place")).alias("common"))


def _possible(percent: int) -> Column:
    """Whether the sizes of both documents allow enough overlap."""
    return (100 + percent) * F.least("of_u.common", "of_v.common") >= percent * (F.col("of_u.size") + F.col("of_v.size"))


def shingle_join(docs: DataFrame, width: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity`` (in whole hundredths); component_id is the least
    id reachable over links.  No link is missed.  A text of fewer words is one
    shingle; a NULL or blank text has none and is linked with nothing.  Rows without an
    id are left out; ids should be unique, and rows that share one may share links."""
    percent = round(100 * similarity)
    docs = id_and_text(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
    opened = stored(openings(docs, width, percent), "openings")
    classes = stored(opened.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "asked", "first")).alias("one")).select("set_a", "set_b", "one.*"), "classes")
    each = classes.select("doc_id", "asked", F.explode("first").alias("shingle"))
    repeated = stored(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle"), "repeated")
    likely = each.join(repeated, "shingle").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("asked").alias("asked")).where("n >= asked")
    likely = copied_if_small(stored(likely.select("doc_id"), "likely"))
    rows = stored(shingle_rows(docs.join(likely, "doc_id", "left_semi"), width), "rows")
    members = stored(rare_columns(rows, percent).select("column", "doc_id", F.struct("size", "common").alias("bounds")), "members")
    links = component = None
    by_column = F.xxhash64("doc_id", "column")
    for order in (F.col("doc_id"), by_column, None):
        own = members.withColumn("component", F.col("doc_id")) if component is None else members.join(component, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        u = own.select("column", F.col("doc_id").alias("u"), F.col("bounds").alias("of_u"), F.col("component").alias("component_u"))
        if order is not None:
            leads = own.groupBy("column").agg(F.min(F.struct(order.alias("order"), "doc_id", "bounds", "component")).alias("lead"),
                                              F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            v = leads.select("column", F.col("lead.doc_id").alias("v"), F.col("lead.bounds").alias("of_v"), F.col("lead.component").alias("component_v"))
        else:
            # All but the largest component of each column meet every other one there.
            counts = own.groupBy("column", "component").count().groupBy("column").agg(
                F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("n")).where("n > 1")
            v = own.join(counts, "column").where("component <> most.component").select(
                "column", F.col("doc_id").alias("v"), F.col("bounds").alias("of_v"), F.col("component").alias("component_v"))
        pairs = u.join(stored(v, "leads"), "column").where((F.col("component_u") != F.col("component_v")) & _possible(percent)).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        found = stored(product(stored(pairs, "pairs"), rows, percent), "links")
        if links is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            component = stored(component_labels(links).withColumnRenamed("id", "doc_id"), "components")
    places = classes.select("set_a", "set_b", "doc_id").join(component, "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return opened.join(places, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

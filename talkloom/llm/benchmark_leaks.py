"""Benchmark passages in a corpus, by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words.  A document can
hold a window only if it holds the window's rarest pair of neighbouring words, so
documents meet the windows through those pairs alone (a window of one word
through that word).  The pair's place in the window and in the document then
fixes where the window would start; starts before the text or too near its end
are dropped, and the words there are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import copied_if_small, id_and_text, joined_sha256, stored

#: What stands between words: ASCII characters other than lower-case letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def exact_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return _split(F.translate(text, _UPPER, _UPPER.lower()))


def loose_words(text: Column) -> Column:
    """The same words with all letters in lower case, which is faster; equal exact
    words are equal here and stand at the same places.  The lower case of a capital
    sigma depends on the letters around it, so both forms become one."""
    return _split(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.transform(F.sequence(start, start + length - 1), lambda i: F.get(words, i)), " ")


def windows_of(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(item_id, length, passage, loose) for each window: the words joined, exact and
    in lower case.  An item with fewer words is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), exact_words(F.col(text_col)).alias("w"),
                         loose_words(F.col(text_col)).alias("l")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(width))
    each = words.select("item_id", "w", "l", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("at"))
    return each.select("item_id", "length", _joined(F.col("w"), F.col("at"), F.col("length")).alias("passage"),
                       F.slice("l", F.col("at") + 1, F.col("length")).alias("loose")).distinct()


def _shingles(words: Column, size: int) -> Column:
    """A hash for each word and the ``size - 1`` after it."""
    if size == 1:
        return F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _starts(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """(doc_id, at): where a window could start, and its length, judged by its rarest
    shingle of ``size`` words over all documents."""
    placed = windows.select("loose", "length", F.posexplode(_shingles(F.col("loose"), size)).alias("ahead", "shingle"))
    words = docs.select("doc_id", loose_words(F.col("text")).alias("words"))
    found = words.select("doc_id", F.posexplode(_shingles(F.col("words"), size)).alias("place", "shingle"))
    counts = found.select("shingle").join(copied_if_small(placed.select("shingle").distinct()), "shingle").groupBy("shingle").count()
    # A window with a shingle that no document has occurs nowhere.
    rarest = placed.join(counts, "shingle", "left").groupBy("loose", "length").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "ahead")).alias("rarest")).where("rarest.count > 0")
    keys = stored(rarest.select("rarest.shingle", "length", "rarest.ahead").groupBy("shingle").agg(
        F.collect_set(F.struct("ahead", "length")).alias("places")), "rare-shingles")
    return found.join(copied_if_small(keys), "shingle").select("doc_id", "place", F.explode("places").alias("p")).select(
        "doc_id", F.struct((F.col("place") - F.col("p.ahead")).alias("start"), F.col("p.length").alias("length")).alias("at"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each document.

    n_hit counts the document's words inside an occurrence of any window, n_items
    the items that have one; items_sha256 is the SHA-256 of their ids, sorted as
    strings and joined by commas.  NULL and empty texts have no words, and items
    without words occur nowhere.  Rows that share an id, or have none, are documents
    of their own."""
    none = F.lit(-(2**63)).cast("long")
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", none))
    windows = stored(windows_of(items, width, item_id_col, item_text_col), "windows")
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(2))).distinct().collect()]
    starts = reduce(DataFrame.unionByName, [_starts(docs, windows.where(F.least("length", F.lit(2)) == n), n) for n in sizes or [2]])
    starts = starts.where("at.start >= 0").groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
    found = stored(docs.join(starts, "doc_id").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", exact_words(F.col("text")).alias("words"), "starts"), "candidates")
    passages = found.select("row", "words", F.explode("starts").alias("at")).where("at.start + at.length <= size(words)").select(
        "row", F.col("at.start").alias("start"), (F.col("at.start") + F.col("at.length")).alias("end"),
        _joined(F.col("words"), F.col("at.start"), F.col("at.length")).alias("passage"))
    hits = passages.join(windows.select("passage", "item_id"), "passage").groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, h: F.struct(
        (a["n"] + F.greatest(h["end"] - F.greatest(h["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], h["end"]).alias("end")))["n"]
    near = found.select("row", "doc_id", F.size("words").alias("n_words")).join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    far = docs.select("doc_id", F.size(loose_words(F.col("text"))).alias("n_words")).join(
        found.select("doc_id").distinct(), "doc_id", "left_anti").select(
        "doc_id", "n_words", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
    return near.unionByName(far).select(
        F.when(F.col("doc_id") != none, F.col("doc_id")).alias("doc_id"), F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"), joined_sha256(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

"""Near-duplicate documents: MinHash bands, odd sketches and exact confirmation.

1. Each text becomes the set of its word shingles, and the set 128 MinHash
   samples.  Texts with equal sets form one class with one representative.
2. Samples in bands of four propose candidates: representatives that agree in a
   band share a bucket.  Each member meets one lead of the bucket, and a group of
   copies has other leads in other bands.
3. The samples are also folded into an odd sketch, a bitmap in which each sample
   flips one bit.  The share of bits in which two sketches differ estimates a
   high similarity well, so most false candidates end here.  A larger odd sketch
   of the whole set bounds the difference from below and ends most others.
4. What is left is confirmed on the full sets, and links join into components.
5. Members outside the largest component of their bucket meet the members of all
   other components there, so no link between components is lost; pairs within a
   component are never formed.

A pair at similarity 0.8 shares no band with a probability of 4.7e-8, and its sketches
differ too much with one of 1.8e-8: 6.5e-8 in all.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from .texts import id_and_text, map_rows, mixed, stored, window_hashes, word_hashes

BANDS, ROWS, SKETCH_WORDS, PARITY_WORDS = 32, 4, 4, 8
_N = BANDS * ROWS
_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(0, 2**32, _N, np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _RANDOM.integers(0, 2**32, _N, np.uint32)[:, None]
_PLACES = mixed(np.arange(1, _N + 1, dtype=np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; ASCII letters in lower case.  A text
    of fewer words is one shingle, a text without words has none."""
    h = word_hashes((text or "").encode().lower().split())
    if not len(h):
        return h
    return np.unique(window_hashes(h, min(width, len(h))) if len(h) >= width else window_hashes(h, len(h)) + np.uint64(len(h)))


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of 128 hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(_N, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(low, (_FACTORS * x[None, i:i + 2048] + _SHIFTS).min(axis=1), out=low)
    return low.astype(np.uint64)


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """Bit i is set if an odd number of samples fall on it."""
    bits = np.bincount((mixed(low + _PLACES) & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sketch_limit(similarity: float, sigmas: float = 8.5) -> int:
    """Most bits in which two sketches of sets at ``similarity`` differ, but for an
    error beyond ``sigmas`` standard deviations of the sampling."""
    n = 64 * SKETCH_WORDS
    least = max(0.0, similarity - sigmas * math.sqrt(similarity * (1 - similarity) / _N))
    return round(n / 2 * (1 - (1 - 2 / n) ** (2 * _N * (1 - least))) + 2)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch) for each document; set_a and
    set_b together are a 128-bit hash of the set."""
    def one(text):
        s = shingle_set(text, width)
        if not len(s):
            return 0, None, None, None, None
        low = samples(s)
        bands = mixed(reduce(lambda h, part: mixed(h) + part, low.reshape(BANDS, ROWS).T, _PLACES[:BANDS]))
        return (len(s), int(mixed(s).sum(dtype=np.uint64).astype(np.int64)),
                int(np.bitwise_xor.reduce(mixed(s + np.uint64(1))).astype(np.int64)), bands.view(np.int64), odd_sketch(low))

    def rows(batches):
        for b in batches:
            n, set_a, set_b, bands, sketch = zip(*map(one, b["text"]))
            yield {"doc_id": b["doc_id"], "n_shingles": n, "set_a": set_a, "set_b": set_b, "bands": bands, "sketch": sketch}

    return map_rows(docs, rows, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def parity(shingles: np.ndarray) -> np.ndarray:
    """An odd sketch of a whole set.  Two of them never differ in more bits than
    the sets differ in shingles, so it can only rule out what is unlike."""
    bits = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles, size, parity) for each document."""
    def rows(batches):
        for b in batches:
            sets = [shingle_set(t, width) for t in b["text"]]
            yield {"doc_id": b["doc_id"], "shingles": [s.view(np.int64) for s in sets], "size": list(map(len, sets)),
                   "parity": list(map(parity, sets))}

    return map_rows(docs, rows, "doc_id long, shingles array<long>, size long, parity array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (u, v) whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("of_v")), "v").join(
        sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("of_u")), "u")
    shared = F.size(F.array_intersect("of_u", "of_v"))
    return both.where(100 * shared >= percent * (F.size("of_u") + F.size("of_v") - shared)).select("u", "v")


def near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity`` (in whole hundredths); component_id is the least id
    reachable over links, and a component keeps the document of that id.
    Documents without words are linked with nothing.  Rows of the same id and
    text count as one document each and share a component.  Rows without an id
    are left out."""
    docs = id_and_text(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
    all_signed = stored(signatures(docs, width), "signatures")
    signed = all_signed.where("n_shingles > 0")
    classes = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    ones = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "bands", "sketch")
    banded = ones.select("doc_id", F.explode("bands").alias("band"))
    # Ids in an order that differs from bucket to bucket.
    order = F.col("doc_id").bitwiseXOR(F.col("band"))
    shared = banded.groupBy("band").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low < high")
    buckets = stored(banded.join(shared.select("band", F.col("low").bitwiseXOR(F.col("band")).alias("lead")), "band"), "buckets")
    members = buckets.select("doc_id").distinct()
    texts = docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(shingle_sets(texts, width).join(ones.select("doc_id", "sketch"), "doc_id"), "sets")
    percent, limit = round(100 * similarity), sketch_limit(similarity)

    def with_bounds(df: DataFrame, name: str) -> DataFrame:
        return df.join(sets.select(F.col("doc_id").alias(name), F.struct("size", "parity", "sketch").alias(f"of_{name}")), name)

    def differing(bitmap: str, words: int):
        return reduce(lambda x, y: x + y, [
            F.bit_count(F.col(f"of_u.{bitmap}")[i].bitwiseXOR(F.col(f"of_v.{bitmap}")[i])) for i in range(words)])

    # At the least similarity s, sets of m shingles together differ in m * (1 - s) / (1 + s).
    possible = (differing("sketch", SKETCH_WORDS) <= limit) & (
        (100 + percent) * differing("parity", PARITY_WORDS) <= (100 - percent) * (F.col("of_u.size") + F.col("of_v.size")))

    first = buckets.where("doc_id <> lead").select(
        F.greatest("doc_id", "lead").alias("u"), F.least("doc_id", "lead").alias("v")).distinct()
    links = stored(_confirmed(with_bounds(with_bounds(first, "u"), "v").where(possible).select("u", "v"), sets, percent), "links")
    labels = component_labels(links)
    own = buckets.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    several = own.groupBy("band", "component").count().groupBy("band").agg(
        F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("components")).where("components > 1")
    unsettled = stored(with_bounds(own.join(several.select("band", F.col("most.component").alias("main")), "band")
                                   .withColumnRenamed("doc_id", "u"), "u"), "unsettled")
    apart = unsettled.where("component <> main").select(
        "band", F.col("u").alias("v"), F.col("component").alias("other"), F.col("of_u").alias("of_v"))
    rest = apart.join(unsettled, "band").where((F.col("component") != F.col("other")) & possible).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().join(links, ["u", "v"], "left_anti")
    more = stored(_confirmed(rest, sets, percent), "links")
    if not more.isEmpty():
        labels = component_labels(links.unionByName(more))
    places = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    out = all_signed.select("doc_id", "n_shingles", "set_a", "set_b").join(places, ["set_a", "set_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))

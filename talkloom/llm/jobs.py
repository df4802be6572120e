"""Jobs that apply the operators to whole tables, each (spark, data_root) -> DataFrame.

Results carry counts, spans and digests, which are small and easy to compare
between runs; the operators themselves also return texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import benchmark_leaks as leaks
from . import chats, main_text, near_copies, packing, personal_data, quality, repeats, secrets, shingle_join, urls
from .personal_data import span_text
from .texts import read


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def _span_columns(kinds: tuple[str, ...]) -> list[Column]:
    return ["doc_id", *map(_count_of, kinds), F.sha2(span_text(F.col("spans"), kinds), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")]


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has e-mail addresses, card numbers and other personal data."""
    return personal_data.personal_data(read(spark, root, "documents")).select(*_span_columns(("email", "ip", "card", "phone")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, with the counts that decide."""
    return quality.quality(read(spark, root, "documents")).drop("cleaned", "row")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has passwords, keys and tokens."""
    return secrets.secrets(read(spark, root, "documents")).select(*_span_columns(("assign", "access", "hex")))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_copies.near_copies(read(spark, root, "documents"), width=4)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word shingles."""
    return shingle_join.shingle_join(read(spark, root, "documents"), width=4, similarity=0.85)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article on each web page, without what surrounds it."""
    return main_text.main_texts(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page addresses to crawl."""
    return urls.judged_urls(read(spark, root, "pages"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return leaks.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of each document lies in the training sequences."""
    pieces = packing.pack(read(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return repeats.without_repeats(read(spark, root, "documents")).drop("kept")


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return chats.whole_chats(read(spark, root, "conversations"))

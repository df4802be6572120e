"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  All but the last return the columns
of the documents table.  ``run`` stores each stage's result below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkloom.llm.benchmark_leaks import benchmark_leaks, exact_words
from talkloom.llm.near_copies import near_copies
from talkloom.llm.packing import pack
from talkloom.llm.personal_data import personal_data
from talkloom.llm.quality import quality
from talkloom.llm.texts import read, stored

#: Benchmark items of fewer words are common phrases as well, and drop no document.
LEAST_ITEM_WORDS = 8


def _with_text(found: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with another text, and its characters counted anew."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failed lines from the others.
    Texts without words, NULL ones included, fail."""
    return _with_text(quality(docs).where("kept"), "cleaned", docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and all without words."""
    return docs.join(near_copies(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of at least eight words."""
    items = read(spark, root, "benchmark").where(F.size(exact_words(F.col("text"))) >= LEAST_ITEM_WORDS)
    hit = benchmark_leaks(docs, items).where("contaminated")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets.  NULL texts stay NULL."""
    return _with_text(personal_data(docs, whole_row=True), "masked", docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack into sequences of 2,048 tokens.  An empty text is its end mark."""
    return pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

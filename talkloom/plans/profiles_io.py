"""Reading stored profile documents through their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from ..sources.documents import collection_scan

# The declared schema of a stored profile document.
PROFILE_SCHEMA = StructType([
    StructField("_id", StringType()),
    StructField("all_tags_info", ArrayType(StructType([
        StructField("tag", StringType()),
        StructField("tag_count", LongType()),
        StructField("videos", ArrayType(StructType([StructField("video_id", StringType())]))),
    ]))),
])


def read_profiles(spark: SparkSession, sources: list[str]) -> tuple[DataFrame, DataFrame]:
    """(documents, rejected): conforming profile documents and, for every line
    set aside, its raw text and the reason.  The rejected rows are meant to be
    counted or written to a quarantine table; none fails the job."""
    docs, rejected = None, None
    for source in sources:
        d, r = collection_scan(spark, source, PROFILE_SCHEMA)
        docs = d if docs is None else docs.unionByName(d)
        rejected = r if rejected is None else rejected.unionByName(r)
    return docs, rejected

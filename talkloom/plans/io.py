"""Round trips through the storage formats: CSV extracts and JSON Lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..operators import details as dt
from ..session import fresh_path
from ..sources.csv import csv_scan_header, csv_scan_quoted, write_csv_header, write_csv_quoted
from ..sources.tables import Tables
from .catalog import catalog_from_tables

# The declared schema of a catalog document.
CATALOG_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (
        "_id", "id_related", "slug", "speakers", "title", "url", "description", "duration",
        "publishedAt", "image_url")]
    + [StructField(c, ArrayType(StringType())) for c in (
        "id_related_list", "title_related_list", "tags")])

TALK_DURATION_STATS_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(duration, '[0-9]+')) AS usable,
       min(CAST(duration AS BIGINT)) FILTER (WHERE regexp_full_match(duration, '[0-9]+')) AS min_seconds,
       max(CAST(duration AS BIGINT)) FILTER (WHERE regexp_full_match(duration, '[0-9]+')) AS max_seconds,
       avg(CAST(duration AS BIGINT)) FILTER (WHERE regexp_full_match(duration, '[0-9]+')) AS mean_seconds
FROM talk_details
"""


def csv_round_trip_header(spark: SparkSession, root: str) -> DataFrame:
    """Write the tag extract as header CSV (untrimmed) and read it back."""
    target = fresh_path(spark, "tags_csv")
    write_csv_header(Tables(spark, root).talk_tags.select("id", "tag"), target)
    return csv_scan_header(spark, target)


def csv_round_trip_quoted(spark: SparkSession, root: str) -> DataFrame:
    """Write the details extract as quoted CSV and read it back with
    multi-line records, so newlines and doubled quotes survive."""
    target = fresh_path(spark, "details_csv")
    cols = ["id", "description", "duration", "publishedAt"]
    write_csv_quoted(Tables(spark, root).talk_details.select(*cols), target)
    return csv_scan_quoted(spark, target, multiline=True)


def export_catalog_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export the catalog as JSON Lines (NULL fields kept) and read it back
    through the declared schema."""
    target = fresh_path(spark, "catalog_jsonl")
    docs = catalog_from_tables(Tables(spark, root))
    (docs.write.option("ignoreNullFields", "false").mode("errorifexists").json(target))
    return spark.read.schema(CATALOG_SCHEMA).json(target)


def talk_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count, usable durations and their minimum, maximum and mean."""
    return dt.duration_stats(Tables(spark, root).talk_details)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles (rank error below 1%)."""
    return dt.duration_quantiles(Tables(spark, root).talk_details)



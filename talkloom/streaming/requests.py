"""Answering related-talks requests as they stream in, against a catalog
built once from the static tables (a stream-static join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.requests import parse_requests


def related_talk_replies(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, status, body) for every related-talks request."""
    parsed = parse_requests(requests).where(F.col("route") == "related_talks")
    missing = F.col("id").isNull() | (F.col("id") == "")
    parsed = parsed.withColumn("status", F.when(missing, 500).otherwise(200).cast("int"))
    docs = catalog.select(
        F.col("id_related").alias("_match"),
        F.to_json(F.array(F.struct("_id", "id_related_list", "title_related_list"))).alias("_doc"))
    joined = parsed.join(docs, parsed["id"] == docs["_match"], "left")
    body = F.when(F.col("status") == 200, F.coalesce(F.col("_doc"), F.lit("[]")))
    return joined.select("request_id", "status", body.alias("body"))

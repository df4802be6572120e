"""Access to the input tables of one data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "talks", "talk_details", "talk_images", "talk_related", "talk_tags",
    "watch_history", "talk_updates", "books", "api_requests", "search_replies",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).talks`` reads ``talks.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

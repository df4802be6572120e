"""Stream sources and exactly-once sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.documents import path_exists

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
DAY_COLUMN = "arrival_day"


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``pattern`` as a stream, oldest
    files first; new files are picked up on the next trigger."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_to_files(df: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink's log makes each batch
    visible exactly once, also after a restart."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def append_new_events(df: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each event once to a table partitioned by arrival day.

    Copies of an event arrive with the same ``received_at``, so a batch is compared
    with the table's days that it touches and with nothing else.  A batch repeated
    after a stop finds what it had already written there.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("received_at")
        new = batch.dropDuplicates(["event_id"]).withColumn(DAY_COLUMN, day)
        if path_exists(batch.sparkSession, target):
            days = [r[0] for r in batch.select(day).distinct().collect()]
            seen = batch.sparkSession.read.schema(new.schema).parquet(target).where(F.col(DAY_COLUMN).isin(days))
            new = new.join(seen.select("event_id"), "event_id", "left_anti")
        # Few files a day, and large days in several.
        new.hint("rebalance", DAY_COLUMN).write.mode("append").partitionBy(DAY_COLUMN).parquet(target)

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_by_batch(df: DataFrame, target: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True) -> StreamingQuery:
    """Write the rows each micro-batch changed to ``target/batch_id=<id>/``.

    Every attempt writes its own sub-folder and nothing is overwritten.  A
    batch replayed after a restart holds the same rows as its first attempt,
    and ``read_keyed`` keeps one row per key from the newest batch, so replays
    never count twice.  A failed attempt leaves no committed files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{target}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")

    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_appended(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows appended so far, with the columns of ``schema`` only; none if no batch had any."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def read_keyed(spark: SparkSession, target: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table: for each key, the row of the latest batch that wrote it."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(target)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

"""Counts by day of a log whose parts can come in any order.

A batch only appends its views, so its work follows its size.  A day is counted once,
when it is closed: no view of it can still arrive within the allowance, by the latest
arrival seen.  If an older part of the log follows later, the days that it touches are
counted again and replace the earlier counts.  Copies of a view, redelivered or from a
batch repeated after a stop, fall together when their day is counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.text import utc_date
from .sinks import read_appended

DAY, PART = "viewed_day", "part"
#: What happened to a day in a batch: ``part`` got views of it, the last of which arrived
#: at ``arrived`` (microseconds), or its counts if that is NULL.
LEDGER = StructType().add("batch", "long").add(DAY, "date").add("arrived", "long").add(PART, "string")
_DAY_MICROS = 24 * 3600 * 1_000_000
_EPOCH = date(1970, 1, 1)


class DayCounts:
    """``counted`` of the views of each day, kept below ``target``.  It gets the views of
    whole days, copies included, and counts each view once.

    ``views`` is a stream with event_id, viewed_at and received_at.  ``day`` gives the
    UTC day of a counted row.  The driver sees one row for each day of the log."""

    def __init__(self, views: DataFrame, counted: Callable[[DataFrame], DataFrame], day: Column, target: str, allowance_micros: int):
        self.spark, self.views, self.counted, self.day, self.allowance = views.sparkSession, views, counted, day, allowance_micros
        self.view_table, self.count_table, self.ledger = (f"{target}/{name}" for name in ("views", "counts", "ledger"))
        self.schema = StructType(views.schema.fields).add(DAY, "date")

    def start(self, checkpoint: str) -> StreamingQuery:
        """Process what has arrived, then stop."""
        return self.views.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(self._add).start()

    def read(self) -> DataFrame:
        """The counts of all days so far; those of open days are computed on reading."""
        days = self._days()
        closed = [d for d in days if not d.changed]
        still_open = self._counts([d for d in days if d.changed])
        # One row for each day, so the stored counts need not be shuffled.
        where = F.broadcast(self.spark.createDataFrame([(d[DAY], d.counted) for d in closed], f"{DAY} date, {PART} string"))
        schema = StructType(still_open.schema.fields).add(PART, "string")
        stored = self._parts(self.count_table, {d.counted for d in closed}, schema)
        return stored.join(where, [DAY, PART], "left_semi").drop(PART).unionByName(still_open).drop(DAY)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        part = uuid.uuid4().hex
        path = f"{self.view_table}/{PART}={part}"
        batch.withColumn(DAY, utc_date("viewed_at")).hint("rebalance", DAY).sortWithinPartitions(DAY).write.parquet(path)
        arrived = self.spark.read.schema(self.schema).parquet(path).groupBy(DAY).agg(F.max(F.unix_micros("received_at")).alias("arrived"))
        self._note(arrived.select(F.lit(batch_id).cast("long").alias("batch"), DAY, "arrived", F.lit(part).alias(PART)))
        days = self._days()
        latest = max((d.arrived for d in days), default=0)
        due = [d for d in days if d.changed and ((d[DAY] - _EPOCH).days + 1) * _DAY_MICROS + self.allowance < latest]
        if due:
            part = uuid.uuid4().hex
            self._counts(due).write.parquet(f"{self.count_table}/{PART}={part}")
            self._note(self.spark.createDataFrame([(batch_id, d[DAY], None, part) for d in due], LEDGER))

    def _note(self, rows: DataFrame) -> None:
        """One file, so that all days of a step are noted or none."""
        rows.coalesce(1).write.mode("append").parquet(self.ledger)

    def _days(self) -> list[Row]:
        """For each day: its latest arrival, the parts with its views, the part with its
        counts, and whether views came since."""
        came = F.col("arrived").isNotNull()
        count = F.max(F.when(~came, F.struct("batch", PART)))
        return read_appended(self.spark, self.ledger, LEDGER).groupBy(DAY).agg(
            F.max("arrived").alias("arrived"), F.collect_set(F.when(came, F.col(PART))).alias("parts"), count[PART].alias("counted"),
            F.coalesce(F.max(F.when(came, F.col("batch"))) > count["batch"], F.lit(True)).alias("changed")).collect()

    def _parts(self, table: str, parts: set[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", table).parquet(*(f"{table}/{PART}={p}" for p in sorted(parts)))

    def _counts(self, days: list[Row]) -> DataFrame:
        """Computed from the parts that have views of the days."""
        views = self._parts(self.view_table, {p for d in days for p in d.parts}, self.schema).where(F.col(DAY).isin([d[DAY] for d in days]))
        return self.counted(views.select(self.views.columns)).withColumn(DAY, self.day)

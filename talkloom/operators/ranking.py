"""Ordering operators that stay parallel when one group holds most of the rows.

``Window.partitionBy(g).orderBy(o)`` sends a whole group to one task, and a
window without ``partitionBy`` sends everything to one task.  The operators
here instead range-partition the rows on ``(group, order)`` so a hot group is
split across many tasks, number the rows inside each partition, and fix the
numbers up with per-partition counts (one small row per partition and group).
The numbered rows are checkpointed once so every later step sees the same
partition layout, even when tasks are retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PID, _MID = "_part", "_seq"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _numbered(df: DataFrame, group_cols: list[str], order: list, num_partitions: int | None) -> DataFrame:
    """Rows sorted by (group, order) across partitions, tagged with the partition
    index and a per-partition sequence number, and materialised."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = _as_cols(group_cols) + _as_cols(order)
    # Without a fixed count, adaptive execution merges adjacent small ranges,
    # which keeps the partitions in key order.
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    tagged = (ranged.sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def row_number_by(df: DataFrame, group_cols: list[str], order: list, name: str = "rank",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3... within each group in ``order`` (ties get
    distinct numbers, so pass a total order).  With no group columns this is a
    global ranking."""
    tagged = _numbered(df, group_cols, order, num_partitions)
    runs = tagged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_MID).alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    runs = runs.select(_PID, *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_offset", "_first")
    cond = tagged[_PID] == runs[_PID]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(runs[f"_g_{c}"])
    if not group_cols:
        # One row per partition: a proven bound, so broadcast it.
        runs = F.broadcast(runs)
    out = tagged.join(runs, cond, "inner").withColumn(
        name, (F.col("_offset") + F.col(_MID) - F.col("_first") + 1).cast("int"))
    return out.drop(_PID, _MID, "_offset", "_first", *[f"_g_{c}" for c in group_cols])


def with_next_row(df: DataFrame, group_cols: list[str], order: list, carry: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each column in ``carry``: the value in the following
    row of the same group in ``order`` (NULL for a group's last row).

    A parallel ``lead``: each row is joined to its successor by sequence
    number, so a group larger than one task's memory still works.
    """
    tagged = _numbered(df, group_cols, order, num_partitions)
    bounds = tagged.groupBy(_PID).agg(F.min(_MID).alias("_lo"), F.max(_MID).alias("_hi"))
    # The first row of the next non-empty partition follows a partition's last row.
    succ = Window.orderBy(_PID)
    bounds = bounds.withColumn("_next_lo", F.lead("_lo").over(succ))
    bounds = F.broadcast(bounds.select(_PID, "_hi", "_next_lo"))
    cur = tagged.join(bounds, _PID).withColumn(
        "_succ", F.when(F.col(_MID) == F.col("_hi"), F.col("_next_lo")).otherwise(F.col(_MID) + 1))
    nxt = tagged.select(F.col(_MID).alias("_succ"),
                        *[F.col(c).alias(f"_n_{c}") for c in group_cols],
                        *[F.col(c).alias(f"next_{c}") for c in carry])
    joined = cur.join(nxt, "_succ", "left")
    same_group = reduce(lambda a, b: a & b,
                        [F.col(c).eqNullSafe(F.col(f"_n_{c}")) for c in group_cols], F.lit(True))
    for c in carry:
        joined = joined.withColumn(f"next_{c}", F.when(same_group, F.col(f"next_{c}")))
    return joined.drop(_PID, _MID, "_hi", "_next_lo", "_succ", *[f"_n_{c}" for c in group_cols])


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list, n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    For a small ``n`` Spark plans a per-task group limit before the shuffle, so
    each task sends at most ``n`` rows per group and a hot group stays cheap.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_as_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)

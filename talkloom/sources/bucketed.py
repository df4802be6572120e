"""A standing document collection that remembers the runs that changed it.

Documents are divided into buckets by a hash of their key.  A run rewrites only the
buckets it touches, each into a new folder, and then writes a version: the list of
current bucket folders together with the run's record.  The record comes last and
counts once Spark has marked it complete, so documents and record change at the same
moment.  A run that stopped earlier left nothing that readers see and is simply
started again; one that is already recorded changes nothing.  No file is overwritten
or deleted, so a reader of an older version is not disturbed.

    <path>/documents/<write>/bucket=<n>/   documents, with the run that wrote them
    <path>/versions/v<number>/buckets/     where each bucket lies
    <path>/versions/v<number>/run/         the record of the run that made the version
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .documents import keyed_upsert, list_children, path_exists

BUCKET, RUN = "bucket", "run"


class BucketedCollection:
    """``buckets`` counts for a new collection only; an existing one keeps its number.
    ``options`` go to every reader and writer of documents."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32, key: str = "_id", options: dict[str, str] | None = None):
        self.spark, self.path, self.key, self.options = spark, path.rstrip("/"), key, options or {}
        self._new_buckets = buckets

    def _versions(self) -> list[str]:
        return list_children(self.spark, f"{self.path}/versions")

    def _complete(self) -> list[str]:
        return [v for v in self._versions() if path_exists(self.spark, f"{self.path}/versions/{v}/run/_SUCCESS")]

    def _places(self) -> dict[int, tuple[str, int]]:
        """Folder and number of documents of each bucket: a row for each bucket."""
        done = self._complete()
        if not done:
            return {b: ("", 0) for b in range(self._new_buckets)}
        rows = self.spark.read.parquet(f"{self.path}/versions/{done[-1]}/buckets").collect()
        return {r[BUCKET]: (r["folder"], r["documents"]) for r in rows}

    def _read(self, places: dict[int, tuple[str, int]], schema: StructType | None = None) -> DataFrame | None:
        folders = [f"{self.path}/documents/{folder}/{BUCKET}={b}" for b, (folder, n) in sorted(places.items()) if n]
        if not folders:
            return None
        reader = self.spark.read.options(**self.options)
        return (reader.schema(schema) if schema else reader).parquet(*folders)

    def read(self) -> DataFrame | None:
        """The current documents, or None for a collection without any."""
        docs = self._read(self._places())
        return None if docs is None else docs.drop(RUN)

    def runs(self) -> DataFrame | None:
        """The records of all runs."""
        done = self._complete()
        return self.spark.read.parquet(*[f"{self.path}/versions/{v}/run" for v in done]) if done else None

    def has_run(self, run: str) -> bool:
        runs = self.runs()
        return runs is not None and not runs.where(F.col(RUN) == run).isEmpty()

    def apply(self, run: str, docs: DataFrame, facts: DataFrame | None = None) -> bool:
        """Put ``docs``, one for each key, into the collection: a stored document with the
        same key is replaced, all others stay.  The record has run, added, replaced,
        stored (documents afterwards) and the columns of ``facts``, a table of one row.
        Returns False, and changes nothing, if ``run`` is already recorded."""
        if self.has_run(run):
            return False
        places, write = self._places(), uuid.uuid4().hex[:12]
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")
        new = docs.withColumn(RUN, F.lit(run))
        touched = {r[0] for r in docs.select(bucket).distinct().collect()}
        old = self._read({b: p for b, p in places.items() if b in touched}, new.schema)
        merged = new if old is None else keyed_upsert(old, new, self.key)
        target = f"{self.path}/documents/{write}"
        # Few files a bucket, and large buckets in several.
        merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.options(**self.options).partitionBy(BUCKET).parquet(target)
        before, n_new = sum(places[b][1] for b in touched), 0
        if touched:
            for r in self.spark.read.parquet(target).groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(RUN) == run).alias("new")).collect():
                places[r[BUCKET]] = write, r["n"]
                n_new += r["new"]
        added = sum(places[b][1] for b in touched) - before
        stored = sum(n for _, n in places.values())
        used = self._versions()
        version = f"{self.path}/versions/v{int(used[-1][1:]) + 1 if used else 1:08d}"
        self.spark.createDataFrame([(b, *p) for b, p in places.items()], f"{BUCKET} int, folder string, documents long").coalesce(1).write.parquet(
            f"{version}/buckets")
        numbers = {"added": added, "replaced": n_new - added, "stored": stored}
        record = self.spark.range(1).select(F.lit(run).alias(RUN)) if facts is None else facts.withColumn(RUN, F.lit(run))
        record.withColumns({name: F.lit(n).cast("long") for name, n in numbers.items()}).coalesce(1).write.parquet(f"{version}/run")
        return True

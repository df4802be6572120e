"""Document collections stored as versioned snapshots.

A collection is a folder of numbered snapshots ``v00000001``, ``v00000002``...
Each write goes to a new, never used snapshot folder, so nothing is written
over a snapshot being read and nothing is deleted.  A snapshot counts only
once Spark has written its ``_SUCCESS`` marker; a job stopped halfway leaves
an unfinished folder that readers skip, and the restarted job writes the same
content under the next number.  Works on any Hadoop file system.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ..functions.json import field, kind, parse_variant

_SNAPSHOT_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def document_sink(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "errorifexists",
                  sort_within: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Write one document per row.  ``fmt`` is any Spark writer format
    (``parquet`` for stored collections, ``json`` for JSON Lines export) and
    ``options`` are its options, such as those of a database connector."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.format(fmt).options(**(options or {})).mode(mode).save(target)


def keyed_upsert(existing: DataFrame, incoming: DataFrame, key: str = "_id") -> DataFrame:
    """Incoming documents replace stored ones with the same key; others stay.

    The incoming side must hold each key at most once.  A left anti join keeps
    the untouched stored documents; both sides shuffle on the key only.
    """
    kept = existing.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming)


class Collection:
    """A named document collection kept as immutable snapshots."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith(_SNAPSHOT_PREFIX) and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def snapshot_path(self, version: int) -> str:
        return f"{self.path}/{_SNAPSHOT_PREFIX}{version:08d}"

    def complete_versions(self) -> list[int]:
        return [v for v in self._versions() if path_exists(self.spark, self.snapshot_path(v) + "/_SUCCESS")]

    def latest_version(self) -> int | None:
        done = self.complete_versions()
        return done[-1] if done else None

    def next_version(self) -> str:
        """The number of the next snapshot, as in its folder's name."""
        return f"{(self._versions() or [0])[-1] + 1:08d}"

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.snapshot_path(version))

    def write(self, df: DataFrame, sort_within: list[str] | None = None) -> str:
        """Write ``df`` as a new snapshot and return its folder."""
        target = self.snapshot_path(int(self.next_version()))
        document_sink(df, target, self.fmt, mode="errorifexists", sort_within=sort_within)
        return target

    def upsert(self, incoming: DataFrame, key: str = "_id") -> str:
        """Replace stored documents that share a key with ``incoming``; keep the rest."""
        current = self.read()
        merged = incoming if current is None else keyed_upsert(
            current.select(*incoming.columns), incoming, key)
        return self.write(merged)


CORRUPT_COLUMN = "_corrupt_record"


def _string_fields(t: DataType) -> set[str]:
    """Names of the string fields at any depth."""
    if isinstance(t, ArrayType):
        return _string_fields(t.elementType)
    if isinstance(t, StructType):
        return {f.name for f in t if isinstance(f.dataType, StringType)} | {n for f in t for n in _string_fields(f.dataType)}
    return set()


def _is_one_object(line: Column, listed: Column) -> Column:
    """Whether a line is one JSON object.  ``listed`` is the line parsed within brackets,
    where text after the object does not pass."""
    return listed.isNotNull() & line.rlike(r"\A\s*\{") & field(listed, "$[1]").isNull()


def _strings_are_strings(listed: Column, schema: StructType) -> Column:
    """False if a declared string is another JSON value, which a schema would take as text."""
    holds = F.lit(True)
    for f in schema:
        found = F.coalesce(kind(field(listed, f"$[0].{f.name}")), F.lit("VOID"))
        if isinstance(f.dataType, StringType):
            holds &= found.isin("STRING", "VOID")
        if names := "|".join(re.escape(name) for name in sorted(_string_fields(f.dataType))):
            holds &= ~found.rlike(f"[<, ]({names}): (?!STRING|VOID)")
    return holds


def collection_scan(spark: SparkSession, source: str, schema: StructType, required: tuple[str, ...] = ("_id",),
                    options: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read stored JSON Lines through a declared schema; ``options`` go to the reader.

    Returns ``(documents, rejected)``, which together have every line.  A line that is
    not a JSON object, has a field of another kind than declared or lacks a required
    field lands in ``rejected`` with its text and the reason, as does an empty line;
    nothing fails the job and nothing is dropped silently.
    """
    corrupt = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])
    lines = spark.read.options(**(options or {})).text(source).select(F.col("value").alias("raw"))
    # Generated columns are computed once for each line, however often they are used below.
    parsed = lines.select("raw", F.inline(F.array(F.struct(
        F.from_json("raw", corrupt, {"columnNameOfCorruptRecord": CORRUPT_COLUMN}).alias("doc"),
        parse_variant(F.concat(F.lit("["), "raw", F.lit("]"))).alias("listed")))))
    is_whole = F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT_COLUMN}").isNull() & _is_one_object(F.col("raw"), F.col("listed"))
    lacking = reduce(lambda a, b: a | b, [F.col(f"doc.{name}").isNull() for name in required], F.lit(False))
    reason = (F.when(F.trim("raw") == "", "empty").when(~is_whole, "unparseable")
              .when(~_strings_are_strings(F.col("listed"), schema), "another_kind").when(lacking, "missing_required"))
    checked = parsed.withColumn("reason", reason)
    return (checked.where(F.col("reason").isNull()).select(*[F.col(f"doc.{f.name}") for f in schema]),
            checked.where(F.col("reason").isNotNull()).select("raw", "reason"))

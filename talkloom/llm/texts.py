"""Helpers that several text operators share: hashed words and Arrow batches.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return, which is what ``bytes.split`` splits on and
``WHITE_SPACE`` lists for Spark's functions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import fresh_path

# Executors get this package's functions with each job and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

#: A table of up to so many short rows is copied to every executor.
FEW_ROWS = 200_000
WHITE_SPACE = " \t\n\x0b\f\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that later jobs
    start from files and a lost executor repeats nothing that came before."""
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copied_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast if it has few rows, else as it is."""
    return F.broadcast(df) if df.limit(FEW_ROWS + 1).count() <= FEW_ROWS else df


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_row: bool = False) -> DataFrame:
    """The two columns an operator reads, under fixed names; with ``whole_row`` the
    row as given follows as a struct, so that no join is needed to get it back."""
    row = [F.struct(*(df[c] for c in df.columns)).alias("row")] if whole_row else []
    return df.select(df[id_col].alias("doc_id"), df[text_col].alias("text"), *row)


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` to the rows of each partition in Arrow batches.

    ``rows`` gets one dict of column lists per batch and yields a dict of column
    lists with the columns of ``schema``, before it takes the next.  A column named
    row is not shown to it and comes out as it went in."""
    declared = StructType.fromDDL(schema)
    out = to_arrow_schema(declared)
    carried = "row" in df.columns

    def run(batches):
        current = []

        def shown():
            for b in batches:
                if b.num_rows:
                    current[:] = [b.column("row")] if carried else []
                    yield b.select([c for c in b.schema.names if c != "row"]).to_pydict()

        for columns in rows(shown()):
            arrays = [pa.array(columns[f.name], type=f.type) for f in out] + current
            yield pa.RecordBatch.from_arrays(arrays, names=out.names + ["row"] * carried)

    return df.mapInArrow(run, StructType([*declared, *([df.schema["row"]] if carried else [])]))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    size = 1 << max(12, n.bit_length())
    if size not in _POWERS:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS[size] = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)]), dtype=np.uint64)
                              for b in (_BASE, inverse))
    return _POWERS[size]


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive words, by running sums, so
    the cost does not depend on the width."""
    n = len(h)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _powers(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(h * up[:n], dtype=np.uint64)])
    return mixed((sums[width:] - sums[:-width]) * down[: n - width + 1])


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def joined_sha256(values: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)

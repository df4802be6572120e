"""CSV extracts: the two header readers the catalog jobs use, and matching writers.

Every column is read as a nullable string bound by header name; no schema is
inferred, so a reader never makes an extra pass over the data.

* ``csv_scan_header``: plain header CSV with the default backslash escape.  A
  doubled quote inside a quoted field is not understood, so such a field is
  split at the next comma.
* ``csv_scan_quoted``: double quote as both quote and escape character, so
  ``""`` inside a quoted field is one quote.  ``multiline=True`` lets a quoted
  field hold newlines; it makes each file one split, so it is opt-in.

Writers never trim values (Spark's CSV writer trims by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NO_TRIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan_header(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").csv(path)


def csv_scan_quoted(spark: SparkSession, path: str, multiline: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.options(**(options or {})).option("header", "true")
            .option("quote", '"').option("escape", '"')
            .option("multiLine", "true" if multiline else "false")
            .csv(path))


def write_csv_header(df: DataFrame, path: str) -> None:
    """Header CSV with the default escape, for ``csv_scan_header``."""
    df.write.options(header="true", **_NO_TRIM).mode("errorifexists").csv(path)


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Header CSV quoting with doubled quotes, for ``csv_scan_quoted``."""
    (df.write.options(header="true", quote='"', escape='"', **_NO_TRIM)
     .mode("errorifexists").csv(path))

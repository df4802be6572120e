"""The command-line runner lists every job and stores a job's result."""

from __future__ import annotations

from talkloom.__main__ import main
from talkloom.plans.catalog import EXTRACTS
from talkloom.sources.csv import write_csv_quoted
from talkloom.sources.documents import Collection


def test_run_writes_the_result(spark, root, tmp_path):
    out = str(tmp_path / "audit")
    assert main(["key_audit_talks", root, out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_rows >= row.keyed_rows >= row.distinct_ids


def test_catalog_from_csv_updates_a_collection(spark, root, tmp_path, capsys):
    for name in EXTRACTS:
        write_csv_quoted(spark.read.parquet(f"{root}/{name}.parquet"), str(tmp_path / f"{name}.csv"))
    target = str(tmp_path / "catalog")
    for _ in range(2):
        assert main(["--catalog-from-csv", str(tmp_path), target]) == 0
    stored = Collection(spark, target)
    assert stored.latest_version() == 2 and stored.read().count() == stored.read().select("_id").distinct().count() > 0
    assert spark.read.parquet(f"{target}/key_audit/v00000002").first().total_rows > 0

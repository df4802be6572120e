"""Deliveries of the catalog loaded one after another into a standing collection."""

from __future__ import annotations

from datetime import datetime

import pytest

from talkloom.__main__ import main
from talkloom.plans.catalog import applied_deliveries, load_delivery, upsert_job
from talkloom.sources.bucketed import BucketedCollection
from talkloom.sources.documents import list_children

from .conftest import spark_rows

HEADERS = {"talks": "id,slug,speakers,title,url", "talk_details": "id,description,duration,publishedAt", "talk_images": "id,url",
           "talk_related": "id,related_id,title,pos", "talk_tags": "id,tag"}


def write_delivery(folder, talks: list[str], **others: list[str]) -> dict[str, str]:
    folder.mkdir()
    for name, header in HEADERS.items():
        lines = talks if name == "talks" else others.get(name, [])
        (folder / f"{name}.csv").write_text("\n".join([header, *lines]) + "\n")
    return {name: f"{folder}/{name}.csv" for name in HEADERS}


def test_deliveries_replace_their_own_documents(spark, tmp_path):
    target = f"{tmp_path}/catalog"
    first = write_delivery(tmp_path / "a", ['1,one,Ann,"A ""quoted"", title",u1', "2,two,,Two,u2", "2,two,,Two,u2", ",none,,None,u3"],
                           talk_details=['1,"two\nlines",60,2024-01-01'], talk_tags=["1,art", "2,art"])
    second = write_delivery(tmp_path / "b", ["2,two,Bob,Two again,u2", "4,four,,Four,u4"])
    at = datetime(2024, 2, 1)
    assert load_delivery(spark, first, target, "a")
    before = spark_rows(BucketedCollection(spark, target).read())
    assert load_delivery(spark, second, target, "b", at)
    store = BucketedCollection(spark, target)
    docs = {r._id: r for r in store.read().collect()}
    assert set(docs) == {"1", "2", "4"}
    assert (docs["1"].title, docs["1"].description, docs["1"].tags) == ('A "quoted", title', "two\nlines", ["art"])
    assert (docs["2"].title, docs["2"].speakers, docs["2"].tags) == ("Two again", "Bob", None)
    columns = ["run", "delivered_at", "total_rows", "keyed_rows", "added", "replaced", "stored"]
    assert sorted(map(tuple, store.runs().select(columns).collect())) == [("a", None, 4, 3, 2, 0, 2), ("b", at, 2, 2, 1, 1, 3)]
    after = spark_rows(store.read())
    assert not load_delivery(spark, second, target, "b", at)
    assert load_delivery(spark, second, target, "b again", at)
    assert spark_rows(store.read()) == after != before


def documents(spark, ids, value: str):
    return spark.createDataFrame([(str(i), value) for i in ids], "_id string, value string")


def test_small_deliveries_rewrite_only_their_buckets(spark, tmp_path):
    store = BucketedCollection(spark, str(tmp_path / "docs"), buckets=16)
    assert store.read() is None and store.runs() is None
    store.apply("all", documents(spark, range(500), "old"))
    store.apply("one", documents(spark, [7], "new"))
    small, = [w for w in list_children(spark, f"{tmp_path}/docs/documents")
              if len([c for c in list_children(spark, f"{tmp_path}/docs/documents/{w}") if c.startswith("bucket=")]) == 1]
    assert spark.read.parquet(f"{tmp_path}/docs/documents/{small}").count() < 100
    assert store.read().groupBy("value").count().orderBy("value").collect() == [("new", 1), ("old", 499)]
    store.apply("none", documents(spark, [], "new"))
    assert store.runs().where("run = 'none'").select("added", "replaced", "stored").first() == (0, 0, 500)


def test_a_stopped_run_is_started_again(spark, tmp_path, monkeypatch):
    store = BucketedCollection(spark, str(tmp_path / "docs"), buckets=4)
    store.apply("first", documents(spark, range(20), "old"))
    create = spark.createDataFrame

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    new = documents(spark, range(10, 30), "new")
    for stopped_at in ("before the list of buckets", "before the record"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            if stopped_at == "before the record":
                m.setattr(spark, "range", stop)
                m.setattr(spark, "createDataFrame", create)
            else:
                m.setattr(spark, "createDataFrame", stop)
            store.apply("second", new)
        assert store.read().count() == 20 and not store.has_run("second")
    assert store.apply("second", new) and not store.apply("second", new)
    assert store.read().groupBy("value").count().orderBy("value").collect() == [("new", 20), ("old", 10)]
    assert store.runs().where("run = 'second'").select("added", "replaced", "stored").first() == (10, 10, 30)


def test_command_line_loads_a_delivery_once(spark, tmp_path, capsys):
    write_delivery(tmp_path / "a", ["1;one;Ann;One;u1".replace(";", ",")])
    command = ["--load-delivery", f"{tmp_path}/a", f"{tmp_path}/catalog", "monday", "--writer-option", "compression=gzip"]
    assert main(command) == main(command) == 0
    assert "already loaded" in capsys.readouterr().out
    assert BucketedCollection(spark, f"{tmp_path}/catalog").read().first().title == "One"


def test_merged_talk_list_names_its_deliveries(spark, tmp_path):
    talks = spark.createDataFrame([("1", "s", None, "t", "u")], "id string, slug string, speakers string, title string, url string")
    updates = talks.selectExpr("*", "timestamp'2024-02-01' AS delivered_at")
    target = str(tmp_path / "list")
    assert applied_deliveries(spark, target).count() == 0
    upsert_job(spark, talks, updates, target)
    upsert_job(spark, talks, updates.selectExpr("* EXCEPT (delivered_at)", "timestamp'2024-03-01' AS delivered_at"), target)
    assert sorted(r[0] for r in applied_deliveries(spark, target).collect()) == [datetime(2024, 2, 1), datetime(2024, 3, 1)]

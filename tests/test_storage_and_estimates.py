"""Round trips through storage, collection snapshots, and the accuracy of the
estimating jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from talkloom.operators import history as hs
from talkloom.plans import catalog, history, io
from talkloom.plans.profiles_io import read_profiles
from talkloom.session import fresh_path
from talkloom.sources.csv import write_csv_quoted
from talkloom.sources.documents import Collection
from talkloom.sources.tables import Tables

from .conftest import assert_same_rows, duck_rows, spark_rows


def _empty_to_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])


def test_header_csv_round_trip_loses_only_empty_strings(spark, root):
    t = Tables(spark, root)
    back = io.csv_round_trip_header(spark, root)
    assert_same_rows(spark_rows(back), spark_rows(_empty_to_null(t.talk_tags.select("id", "tag"))))


def test_quoted_csv_round_trip_keeps_multiline_values(spark, root):
    t = Tables(spark, root)
    back = io.csv_round_trip_quoted(spark, root)
    want = _empty_to_null(t.talk_details.select("id", "description", "duration", "publishedAt"))
    assert_same_rows(spark_rows(back), spark_rows(want))
    assert back.where(F.col("description").contains("\n")).count() > 0


def test_json_lines_export_reads_back_the_catalog(spark, root):
    back = io.export_catalog_json_lines(spark, root)
    assert_same_rows(spark_rows(back), spark_rows(catalog.catalog_from_tables(Tables(spark, root))))


def test_catalog_rerun_replaces_documents_by_id(spark, root):
    t = Tables(spark, root)
    target = fresh_path(spark, "catalog-test")
    extracts = {name: getattr(t, name) for name in catalog.EXTRACTS}
    first = catalog.catalog_job(spark, extracts, target)
    assert first["audit"]["total_rows"] >= first["audit"]["keyed_rows"]
    catalog.catalog_job(spark, extracts, target)
    store = Collection(spark, target)
    assert store.latest_version() == 2
    docs = store.read()
    assert docs.count() == docs.select("_id").distinct().count()
    assert_same_rows(spark_rows(docs), spark_rows(catalog.catalog_from_tables(t)))


def test_upsert_job_resumes_and_gives_the_same_snapshot(spark, root):
    t = Tables(spark, root)
    target = fresh_path(spark, "talk-list-test")
    catalog.upsert_job(spark, t.talks, t.talk_updates, target)
    first = spark_rows(Collection(spark, target).read())
    catalog.upsert_job(spark, t.talks, t.talk_updates, target)
    assert spark_rows(Collection(spark, target).read()) == first
    fresh = fresh_path(spark, "talk-list-test")
    early = t.talk_updates.where(F.col("delivered_at") < F.lit("2024-03-01").cast("timestamp"))
    catalog.upsert_job(spark, t.talks, early, fresh)
    catalog.upsert_job(spark, t.talks, t.talk_updates, fresh)
    assert spark_rows(Collection(spark, fresh).read()) == first


def test_refresh_twice_gives_the_same_documents(spark, duck, root):
    a = spark_rows(catalog.refresh_talk_catalog(spark, root))
    assert_same_rows(a, duck_rows(duck, catalog.REFRESHED_CATALOG_SQL))
    assert a == spark_rows(catalog.refresh_talk_catalog(spark, root))


def test_approx_viewers_within_bounds(spark, root):
    exact = {r.id: r.viewers for r in history.distinct_viewers_per_talk(spark, root).collect()}
    est = {r.id: r.est_viewers for r in history.approx_distinct_viewers_per_talk(spark, root).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(0.05 * v, 3)


def test_approx_top_tags_respect_share_bounds(spark, root):
    pop = {r.tag: r.views for r in history.tag_popularity_by_views(spark, root).collect()}
    n = sum(pop.values())
    got = {r.tag: r.est_views for r in history.approx_top_tags_by_views(spark, root).collect()}
    for tag, views in pop.items():
        if views >= 0.01 * n:
            assert tag in got
    for tag, est in got.items():
        assert pop[tag] >= 0.005 * n
        assert abs(est - pop[tag]) <= 0.005 * n


def test_duration_quantiles_within_rank_error(spark, root):
    t = Tables(spark, root)
    values = sorted(int(r.duration) for r in t.talk_details.where(
        F.col("duration").rlike("^[0-9]+$")).collect())
    n = len(values)
    for r in io.approx_duration_quantiles(spark, root).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.duration_seconds]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_each_view_resolves_to_a_talk_at_most_once(spark, root):
    t = Tables(spark, root)
    resolved = hs.resolve_views(t.watch_history, t.talks)
    assert resolved.select("event_id", "video_id").distinct().count() == resolved.count()


def test_catalog_job_reads_quoted_csv_extracts(spark, root):
    t = Tables(spark, root)
    folder = fresh_path(spark, "extracts")
    paths = {}
    for name in catalog.EXTRACTS:
        paths[name] = f"{folder}/{name}"
        write_csv_quoted(getattr(t, name), paths[name])
    extracts = catalog.read_csv_extracts(spark, paths)
    target = fresh_path(spark, "catalog-from-csv")
    catalog.catalog_job(spark, extracts, target)
    got = Collection(spark, target).read()
    want = catalog.catalog_from_tables(t)
    assert spark_rows(got.select("_id", "title", "speakers")) == spark_rows(
        want.select("_id", "title", "speakers"))


def test_schema_checked_read_does_not_depend_on_the_projection(spark, tmp_path):
    # The lines below are made up for the test: good documents and broken ones.
    lines = [
        "not json at all",
        '{"all_tags_info": []}',
        '{"_id": "bad-1", "all_tags_info": "not a list"}',
        '{"_id": ',
        '{"_id": "bad-2", "all_tags_info": [{"tag": "x", "tag_count": "two"}]}',
        '{"_id": "ok", "all_tags_info": [{"tag": "x", "tag_count": 2, "videos": [{"video_id": "1"}]}]}',
    ]
    (tmp_path / "profiles.json").write_text("\n".join(lines) + "\n")
    docs, rejected = read_profiles(spark, [str(tmp_path)])
    assert docs.count() == len(docs.collect()) == docs.select("_id").count() == 1
    assert rejected.count() == len(rejected.collect()) == 5

"""Operators on small hand-made tables, including odd rows (NULL keys,
repeats, empty strings, hot groups)."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from talkloom.functions.text import cleaned_url, form_encode, snippet
from talkloom.operators import browse, catalog as cat, history as hs, ranking, similarity, tags as tg
from talkloom.operators import updates
from talkloom.sources.csv import csv_scan_header, csv_scan_quoted

from .conftest import norm


def rows(df, *cols):
    return sorted((norm(r) for r in df.select(*cols).collect()), key=repr) if cols else sorted(
        (norm(r) for r in df.collect()), key=repr)


def test_history_profile_as_coded_and_as_intended(spark):
    talks = spark.createDataFrame(
        [("1", "u1"), ("2", "u2"), ("3", "u3"), (None, "u4")], "id string, url string")
    tags = spark.createDataFrame(
        [("1", "ai"), ("1", "art"), ("2", "ai"), ("3", "sea"), ("9", "ai")], "id string, tag string")
    history = spark.createDataFrame(
        [(1, 7, "u1"), (2, 7, "u1"), (3, 7, "ux")], "event_id long, user_id long, url string"
    ).withColumn("viewed_at", F.current_timestamp())
    assert rows(tg.tag_frequency(tags)) == [("ai", 3), ("art", 1), ("sea", 1)]
    coded = {r.tag: (r.tag_count, [v.video_id for v in r.videos])
             for r in hs.coded_profile(history, talks, tags).collect()}
    assert coded == {"ai": (4, [None, "1", "1", "2"]), "art": (2, ["1", "1"]), "sea": (1, ["3"])}
    resolved = hs.resolve_views(history, talks)
    intended = {r.tag: (r.tag_count, list(r.videos))
                for r in hs.user_tag_counts(resolved, tags).collect()}
    assert intended == {"ai": (2, ["1"]), "art": (2, ["1"])}


def test_related_lists_as_coded_misalign_and_aligned_keep_pairs(spark):
    edges = spark.createDataFrame(
        [("t", 0, "1", None), ("t", 1, None, "y"), ("t", 2, "3", "z")],
        "id string, pos int, related_id string, title string")
    coded = cat.related_lists_as_coded(edges).first()
    assert (coded.id_related_list, coded.title_related_list) == (["1", "3"], ["y", "z"])
    assert coded.lengths_differ is False
    aligned = cat.related_lists(edges).first()
    assert (aligned.id_related_list, aligned.title_related_list) == (["1", "3"], [None, "z"])
    pairs = rows(cat.zip_related_pairs(cat.related_lists_as_coded(edges)))
    assert pairs == [("t", 0, "1", "y"), ("t", 1, "3", "z")]


def test_quoted_csv_reader_keeps_doubled_quotes(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text('k,t,u\n1,"say ""hi"", ok",x\n')
    quoted = csv_scan_quoted(spark, str(path)).first()
    assert (quoted.t, quoted.u) == ('say "hi", ok', "x")
    plain = csv_scan_header(spark, str(path)).first()
    assert plain.u != "x"


def test_tag_pages_fill_and_flag_the_last_page(spark):
    for n, expected_pages in ((12, [(1, True), (2, True)]), (13, [(1, True), (2, True), (3, False)])):
        docs = spark.createDataFrame([(f"{i:03d}", f"t{i}", ["x"]) for i in range(n)],
                                     "_id string, title string, tags array<string>")
        pages = browse.tag_pages(browse.tag_listing(docs))
        got = sorted({(r.page, r.page_full) for r in pages.collect()})
        assert got == expected_pages
        last = pages.where(F.col("page") == len(expected_pages)).count()
        assert last == (6 if n == 12 else 1)


def test_snippets_and_form_encoding(spark):
    df = spark.createDataFrame([("a" * 100,), ("b" * 101,), ("",), (None,)], "d string")
    got = [r.s for r in df.select(snippet("d").alias("s")).collect()]
    assert got == ["a" * 100, "b" * 100 + "...", "", "No description available"]
    enc = spark.createDataFrame([("r&d",), ("50% off thinking",), ("c++",), ("ai/ml",), ("é",)], "t string")
    assert [r.u for r in enc.select(form_encode("t").alias("u")).collect()] == [
        "r%26d", "50%25+off+thinking", "c%2B%2B", "ai%2Fml", "%C3%A9"]


def test_null_tag_is_one_row_in_frequency_rows(spark):
    tags = spark.createDataFrame([("1", None), ("2", None), ("3", "a"), (None, "a")], "id string, tag string")
    assert rows(tg.tag_rows_with_frequency(tags)) == sorted(
        [("a", 2, "3"), ("a", 2, None), (None, 2, None)], key=repr)


def test_upsert_is_idempotent_and_order_free(spark):
    talks = spark.createDataFrame([("1", "s", "A", "T", "u"), ("1", "s", "A", "T", "u"), (None, "x", "y", "z", "w")],
                                  "id string, slug string, speakers string, title string, url string")
    ups = spark.createDataFrame(
        [("1", "s", None, "T2", "u", "2024-02-01 00:00:00"), ("2", "n", "B", "N", "v", "2024-01-01 00:00:00"),
         ("1", "s", "C", "T3", "u", "2024-01-15 00:00:00")],
        "id string, slug string, speakers string, title string, url string, delivered_at string"
    ).withColumn("delivered_at", F.to_timestamp("delivered_at"))
    once = rows(updates.merge_talk_versions(talks, ups))
    twice = rows(updates.merge_talk_versions(talks, ups.unionByName(ups)))
    reordered = rows(updates.merge_talk_versions(talks, ups.orderBy(F.rand(3))))
    assert once == twice == reordered
    by_id = {r[0]: r for r in once}
    assert by_id["1"][2] is None and by_id["1"][3] == "T2"
    changes = {(r.id, r.change): list(r.changed_fields)
               for r in updates.delivery_changes(talks, ups).collect()}
    assert changes[("2", "new")] == []
    assert changes[("1", "changed")] in (["speakers", "title"],)


def test_row_number_by_equals_window_with_a_hot_group(spark):
    random.seed(1)
    data = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 20)}", i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v long")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = rows(df.withColumn("r", F.row_number().over(w)), "g", "v", "r")
    # A fixed partition count forces the range-partitioned path; without it a
    # table this small takes the single-task window.
    for parts in (5, None):
        got = rows(ranking.row_number_by(df, ["g"], [F.col("v").desc()], "r", parts), "g", "v", "r")
        assert got == want
        glob = rows(ranking.row_number_by(df, [], [F.col("v").asc()], "r", parts), "v", "r")
        assert glob == sorted(((v, v + 1) for _, v in data), key=repr)


def test_next_row_equals_lead(spark):
    random.seed(2)
    data = [(random.choice([1, 1, 1, 2, 3]), i, random.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(data, "u long, t long, x long")
    w = Window.partitionBy("u").orderBy("t")
    want = rows(df.withColumn("next_x", F.lead("x").over(w)), "u", "t", "x", "next_x")
    for parts in (7, None):
        got = rows(ranking.with_next_row(df, ["u"], [F.col("t")], ["x"], parts), "u", "t", "x", "next_x")
        assert got == want


def test_jaccard_fallback_for_large_sets_is_exact(spark):
    random.seed(3)
    vocab = [f"t{i}" for i in range(8)]
    data = []
    for i in range(60):
        for t in random.sample(vocab, random.randint(1, 6)):
            data.append((f"id{i:02d}", t))
    data += [("id00", "t0"), ("id01", None), ("id02", "")]
    tags = spark.createDataFrame(data, "id string, tag string")
    got = rows(similarity.similar_by_tags(tags, k=4, max_subset_tags=3))
    sets = {}
    for i, t in data:
        if t:
            sets.setdefault(i, set()).add(t)
    expected = []
    for a in sets:
        scored = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b)
                        for b in sets if b != a and sets[a] & sets[b])
        expected += [(a, r, b, round(-s, 9)) for r, (s, b) in enumerate(scored[:4], 1)]
    assert got == sorted(expected, key=repr)


def test_cooccurrence_counts_each_talk_once(spark):
    tags = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("1", "b"), ("2", "b"), ("2", "a"), ("2", ""), ("3", None), (None, "a")],
        "id string, tag string")
    assert rows(tg.tag_cooccurrence(tags)) == [("a", "b", 2)]


def test_hot_group_is_spread_over_partitions(spark):
    rows_ = [("hot" if i % 5 < 3 else f"g{i % 7}", i) for i in range(20000)]
    df = spark.createDataFrame(rows_, "g string, v long")
    numbered = ranking._numbered(df, ["g"], [F.col("v")], 8)
    parts = numbered.where(F.col("g") == "hot").select(F.spark_partition_id()).distinct().count()
    assert parts >= 3
    ranked = ranking.row_number_by(df, ["g"], [F.col("v")], "r", 8)
    hot = ranked.where(F.col("g") == "hot").agg(F.min("r"), F.max("r"), F.count(F.lit(1))).first()
    assert tuple(hot) == (1, 12000, 12000)


def test_untagged_talks_get_tags_from_text_and_links(spark):
    talks = spark.createDataFrame([("1", "Deep sea life"), ("2", None), ("3", "Art"), ("4", "Other"), (None, "sea")], "id string, title string")
    details = spark.createDataFrame([("1", "The sea and the ocean floor"), ("1", None), ("4", "")], "id string, description string")
    related = spark.createDataFrame([("1", "3"), ("3", "1"), ("2", "3"), ("5", "2"), ("2", None), ("2", "2")], "id string, related_id string")
    tags = spark.createDataFrame([("3", " Art"), ("3", "art"), ("5", "Ocean floor"), ("5", "sea"), ("9", "sea life"), ("1", ""), (None, "x")],
                                 "id string, tag string")
    got = {(r.id, r["rank"]): (r.tag, round(r.score, 3)) for r in tg.suggest_tags(talks, details, related, tags).collect()}
    assert got == {("1", 1): ("art", 1.0), ("1", 2): ("sea", 1.0), ("1", 3): ("sea life", 0.833), ("1", 4): ("ocean floor", 0.333),
                   ("2", 1): ("art", 0.5), ("2", 2): ("ocean floor", 0.5), ("2", 3): ("sea", 0.5)}


def test_cleaned_urls(spark):
    urls = spark.createDataFrame([(" HTTPS://M.Talks.example/A/b//?x=1#y",), ("https://www.talks.example/A/b",), ("talks.example/a",), (None,)], "u string")
    assert [r[0] for r in urls.select(cleaned_url("u")).collect()] == ["https://www.talks.example/A/b"] * 2 + [None] * 2

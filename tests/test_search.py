"""Search: token matching, BM25 by hand, distributed ranks and paging."""

import math
import random

from pyspark.sql import functions as F

from shopstream.operators import search
from shopstream.operators.ranking import rank_rows

COLS = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
        "sku_id string, user_gender string, user_age int, user_level string, sku_price double, sku_name string, "
        "dt string")


def sales_frame(spark, names, dt="2026-05-07"):
    rows = [(f"l{i}", f"o{i:03d}", "1001", f"{dt} 10:00:00", "1", "s1", "F" if i % 2 else "M", 15 + i, "1", 9.9,
             n, dt) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, COLS)


def test_keyword_matching(spark):
    sd = sales_frame(spark, ["Lumo 水杯", "ＬＵＭＯ", "lumox", "Red Widget", None])
    got = {r.sku_name for r in search.keyword_search(sd, "2026-05-07", " LUMO, 杯!").collect()}
    assert got == {"Lumo 水杯"}
    assert search.keyword_search(sd, "2026-05-07", " !! ").count() == 0
    assert search.keyword_search(sd, "2026-05-08", "lumo").count() == 0


def bm25(doc, query, docs):
    n_rows = len(docs)
    avgdl = sum(len(d) for d in docs) / n_rows
    score = 0.0
    for t in set(query):
        n = sum(1 for d in docs if t in d)
        f = doc.count(t)
        if f:
            idf = math.log(1 + (n_rows - n + 0.5) / (n + 0.5))
            score += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(doc) / avgdl))
    return score


def test_bm25_length_and_frequency(spark):
    names = ["red cup", "red red cup long long name", "blue cup", "red", "green plate big"]
    sd = sales_frame(spark, names)
    ranked = search.search_ranked(spark, sd, "2026-05-07", "red cup").collect()
    docs = [n.split() for n in names]
    expected = sorted(
        ((round(bm25(d, ["red", "cup"], docs), 6), f"o{i:03d}") for i, d in enumerate(docs) if {"red", "cup"} & set(d)),
        key=lambda x: (-x[0], x[1]))
    assert [(round(r.score, 6), r.order_id) for r in sorted(ranked, key=lambda r: r.rank)] == expected
    assert [r.rank for r in sorted(ranked, key=lambda r: r.rank)] == list(range(1, len(expected) + 1))


def test_pages_partition_the_matches(spark):
    sd = sales_frame(spark, [f"lumo item{i % 4}" for i in range(23)])
    seen = []
    for page in range(1, 6):
        rows = search.search_page(spark, sd, "2026-05-07", "lumo", page, 5).collect()
        assert len(rows) == (5 if page < 5 else 3)
        seen += [r.order_detail_id for r in rows]
    assert len(seen) == len(set(seen)) == 23
    assert search.search_page(spark, sd, "2026-05-07", "lumo", 9, 5).count() == 0
    assert search.search_page(spark, sd, "2026-05-07", "lumo", 300_000, 10_000).count() == 0
    first = search.search_page(spark, sd, "2026-05-07", "lumo", 1, 10_000).collect()
    assert [r.order_detail_id for r in first] == seen


def test_facets_and_bands(spark):
    sd = sales_frame(spark, ["lumo"] * 7)
    m = search.keyword_search(sd, "2026-05-07", "lumo")
    assert sorted(map(tuple, search.gender_split(m).collect())) == [("F", 3), ("M", 4)]
    assert [tuple(r) for r in search.age_bands(m).collect()] == [
        (1, "under 20", 5), (2, "20 to 29", 2), (3, "30 and over", 0)]
    assert [tuple(r) for r in search.terms_facet(m, "user_age", 2).collect()] == [(1, "15", 1), (2, "16", 1)]


def test_rank_rows_splits_a_hot_group(spark):
    rnd = random.Random(1)
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(1, 5)}", rnd.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score double, id long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = rank_rows(df, ["g"], [F.col("score").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(mine)})
    assert {r.id: r["rank"] for r in ranked} == expected


def test_sale_report_combines_its_parts(spark):
    sd = sales_frame(spark, [f"lumo item{i % 3}" for i in range(12)] + ["other"])
    r = search.sale_report(spark, sd, "2026-05-07", "lumo", 2, 5).first()
    assert r.total == 12
    gender, ages = r.stats
    assert gender.title == "User gender" and sorted(map(tuple, gender.options)) == [("F", 6), ("M", 6)]
    assert [tuple(o) for o in ages.options] == [("under 20", 5), ("20 to 29", 7), ("30 and over", 0)]
    page = search.search_page(spark, sd, "2026-05-07", "lumo", 2, 5).collect()
    assert [d.order_detail_id for d in r.detail] == [p.order_detail_id for p in page]
    assert "rank" not in r.detail[0].asDict()
    empty = search.sale_report(spark, sd, "2026-05-07", "nothing", 1, 5).first()
    assert empty.total == 0 and empty.detail == [] and empty.stats[0].options == []

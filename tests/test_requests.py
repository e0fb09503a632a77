"""Request-log plans answer each request as the single-request reports would."""


import pytest
from pyspark.sql import functions as F

from shopstream.plans import dashboard, sales
from shopstream.sources import tables


@pytest.fixture(scope="module")
def data(sf_medium):
    return sf_medium


def test_totals_requests_match_daily_totals(spark, data):
    answers = dashboard.dashboard_requests_totals(spark, data).collect()
    req = {r.req_id: r for r in tables.dash_requests(spark, data).where(F.col("endpoint") == "realtime-total").collect()}
    assert {r.req_id for r in answers} == set(req)
    checked = 0
    by_req = {}
    for r in answers:
        by_req.setdefault(r.req_id, []).append(r)
    for rid, rows in sorted(by_req.items())[:6]:
        d = req[rid].date_param
        try:
            expected = [(x.seq, x.id, x.value) for x in dashboard.daily_totals(spark, data, d).collect()]
        except ValueError:
            expected = [(0, "error", None)]
        assert sorted((x.seq, x.id, x.value) for x in rows) == sorted(expected)
        checked += 1
    assert checked > 0


def test_hourly_requests_match_single_reports(spark, data):
    answers = dashboard.dashboard_requests_hourly(spark, data).collect()
    req = {r.req_id: r for r in tables.dash_requests(spark, data).where(F.col("endpoint") == "realtime-hour").collect()}
    by_req = {}
    for r in answers:
        by_req.setdefault(r.req_id, []).append((r.day_label, r.hour, r.value))
    for rid in sorted(req)[:8]:
        r = req[rid]
        try:
            expected = [tuple(x) for x in dashboard.hourly_vs_yesterday(spark, data, r.metric_id, r.date_param).collect()]
        except (ValueError, TypeError):
            expected = [("error", None, None)]
        assert sorted(by_req.get(rid, []), key=str) == sorted(expected, key=str)


def test_sale_requests_match_single_searches(spark, data):
    answers = {r.req_id: r for r in sales.sale_report_requests(spark, data).collect()}
    req = tables.dash_requests(spark, data).where(F.col("endpoint") == "sale_detail").collect()
    assert set(answers) == {r.req_id for r in req}
    sd = sales.sale_detail(spark, data).cache()
    from shopstream.operators import search

    checked = 0
    for r in sorted(req, key=lambda r: r.req_id):
        a = answers[r.req_id]
        try:
            search.check_page(r.startpage, r.size)
            matches = search.keyword_search(sd, r.date_param, r.keyword or "")
        except (ValueError, TypeError):
            assert a.total is None and a.gender == [] and a.age_bands == [] and a.detail_ids == []
            continue
        assert a.total == matches.count()
        assert [tuple(x) for x in a.gender] == [tuple(x) for x in search.gender_split(matches).collect()]
        assert a.age_bands == [x.value for x in search.age_bands(matches).collect()]
        page = search.search_page(spark, sd, r.date_param, r.keyword or "", r.startpage, r.size).collect()
        assert [tuple(x) for x in a.detail_ids] == [(p.order_id, p.order_detail_id) for p in page]
        checked += 1
        if checked >= 6:
            break
    assert checked > 0
    sd.unpersist()


def test_searches_that_differ_in_page_or_spelling_are_ranked_once(spark, data, monkeypatch):
    """Made-up requests for the same products: two spellings, and pages of two sizes."""
    from shopstream.operators import search

    asked = [("lumo", 1, 1), ("LUMO", 2, 1), ("lumo lumo", 3, 1), ("Lumo", 1, 3)]
    rows = [(i, "sale_detail", "2026-05-07", *a) for i, a in enumerate(asked)]
    requests = spark.createDataFrame(rows, "req_id long, endpoint string, date_param string, keyword string, startpage int, size int")
    monkeypatch.setattr(tables, "dash_requests", lambda *_: requests)
    scored, score = [], search.bm25_scores
    monkeypatch.setattr(search, "bm25_scores", lambda sold, searches: scored.append(searches.count()) or score(sold, searches))
    first, second, third, whole = (r.detail_ids for r in sales.sale_report_requests(spark, data).orderBy("req_id").collect())
    assert scored == [1]
    assert len(whole) == 3 and first + second + third == whole


def test_dau_approx_is_within_five_percent(spark, data):
    from shopstream.plans import logs

    approx = dict(logs.dau_approx(spark, data).collect())
    for day, est in approx.items():
        exact = logs.dau_total(spark, data, day).first().dau
        assert est >= 1 and abs(est - exact) <= 0.05 * exact

"""Malformed parameters are errors, not results."""

import pytest

from shopstream.plans import dashboard, logs, sales


@pytest.mark.parametrize("metric", ["DAU", "", "unknown"])
def test_unknown_metric(spark, sf_small, metric):
    with pytest.raises(ValueError):
        dashboard.hourly_vs_yesterday(spark, sf_small, metric, "2026-05-07")


@pytest.mark.parametrize("date", ["2026-5-7", "2026-02-30", "yesterday", ""])
def test_malformed_dates(spark, sf_small, date):
    with pytest.raises(ValueError):
        dashboard.daily_totals(spark, sf_small, date)
    with pytest.raises(ValueError):
        logs.dau_total(spark, sf_small, date)
    with pytest.raises(ValueError):
        dashboard.hourly_vs_yesterday(spark, sf_small, "dau", date)


@pytest.mark.parametrize("page,size", [(0, 10), (1, 0), (-1, 5), (2, -3)])
def test_bad_paging(spark, sf_small, page, size):
    with pytest.raises(ValueError):
        sales.search_page(spark, sf_small, "2026-05-07", "lumo", page, size)
    with pytest.raises(ValueError):
        sales.sale_report(spark, sf_small, "2026-05-07", "lumo", page, size)


def test_day_without_data(spark, sf_small):
    rows = {r.id: r.value for r in dashboard.daily_totals(spark, sf_small, "2030-01-01").collect()}
    assert rows == {"dau": "0", "new_mid": "0", "order_amount": "0.00"}
    assert dashboard.hourly_vs_yesterday(spark, sf_small, "order_amount", "2030-01-01").count() == 0

"""Alerts over a long span: what is shuffled and broadcast doesn't grow with the number of windows."""

import pytest
from pyspark.sql import functions as F

from shopstream.operators import alerts, logs

from helpers import app_logs


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up claims: on each of 40 devices, five accounts claim a coupon every minute for an hour."""
    rows = [(d * 1000 + m, m * 60 + d, {"logType": "event", "mid": f"d{d}", "uid": f"u{m % 5}", "eventId": "coupon", "itemId": 1})
            for d in range(40) for m in range(60)]
    return logs.event_rows(logs.parse_logs(app_logs(spark, rows)))


def plan_of(df):
    """The plan as executed."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_alerts_broadcast_nothing(busy):
    found = alerts.coupon_alerts(busy)
    assert "Broadcast" not in plan_of(found)
    # Starts of windows that hold four claims in a row: from minute -2 (excluded) to minute 56.
    assert found.count() == 40 * 580


def test_an_event_is_shuffled_at_most_twice(busy):
    """Copies are made for stretches of windows, not for each of the 50 windows that hold an event."""
    gathered = alerts._gathered(busy, 50, alerts.SLIDE_MS)
    held = gathered.agg(F.sum(F.size("evs"))).first()[0]
    assert busy.count() <= held <= 2 * busy.count()


def test_most_events_are_shuffled_once(busy):
    """Only events within a window's length of a block's start lie in the windows of two blocks."""
    assert busy.count() <= alerts._dealt(busy, 50, alerts.SLIDE_MS).count() <= 1.1 * busy.count()
    plan = plan_of(alerts.device_window_profile(busy)).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1

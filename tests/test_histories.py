"""Status histories and returning devices, worked by hand and against plain Python."""

from collections import defaultdict
from datetime import date, timedelta

from shopstream.operators import activity, changes, logs
from shopstream.plans import logs as log_plans

from helpers import app_logs, at, db_changes, image


def test_status_timeline_with_a_delete_and_a_returning_status(spark):
    state = lambda status, **more: image(id="1", order_status=status, **more)
    rows = [
        (1, 0, "order_info", "INSERT", [state("1001")]),
        (2, 10, "order_info", "UPDATE", [state("1001", tracking_no="x")]),
        (3, 20, "order_info", "UPDATE", [state("1002"), image(id="2", order_status="1005")]),
        (4, 30, "order_info", "UPDATE", [state(None), image(order_status="9")]),
        (5, 40, "order_info", "UPDATE", [state("1001")]),
        (6, 50, "order_info", "DELETE", [(state("1001"), None)]),
        (6, 50, "order_info", "DELETE", [(state("1001"), None)]),
        (7, 60, "order_info", "INSERT", [state("1001")]),
        (8, 70, "user_info", "UPDATE", [state("77")]),
    ]
    found = changes.order_status_timeline(db_changes(spark, rows[::-1])).collect()
    plain = lambda seconds: at(seconds).replace(tzinfo=None)
    assert sorted(map(tuple, found)) == [
        ("1", 1, "1001", plain(0), plain(20)), ("1", 2, "1002", plain(20), plain(40)),
        ("1", 3, "1001", plain(40), plain(50)), ("1", 4, "1001", plain(60), None), ("2", 1, "1005", plain(20), None)]


def startups(spark, days_of):
    """One start-up for every device and day."""
    data = [(d, m) for m, days in days_of.items() for d in days]
    return logs.startup_rows(logs.parse_logs(app_logs(spark, [(i, d * 86400 + 5, {"logType": "startup", "mid": m}) for i, (d, m) in enumerate(data + data[:3])])))


def test_retention_of_new_devices(spark):
    found = activity.device_retention(startups(spark, {"a": [0, 1, 3], "b": [0, 3], "c": [1], "A": [0]})).collect()
    assert {(r.first_day[-2:], r.days_later): (r.devices, r.cohort, r.rate) for r in found} == {
        ("15", 0): (3, 3, 1.0), ("15", 1): (1, 3, 1 / 3), ("15", 3): (2, 3, 2 / 3), ("16", 0): (1, 1, 1.0)}


def test_devices_over_spans_from_daily_sketches(spark, sf_medium):
    active = defaultdict(set)
    for r in log_plans.first_startups(spark, sf_medium).select("logDate", "mid").collect():
        active[date.fromisoformat(r.logDate)].add(r.mid)
    found = {(r.day, r.days): r.devices for r in log_plans.weekly_monthly_devices(spark, sf_medium, spans=(1, 7, 30)).collect()}
    days = (max(active) - min(active)).days + 1
    assert len(found) == 3 * days
    for (day, span), devices in found.items():
        exact = len(set().union(*(active[date.fromisoformat(day) - timedelta(days=k)] for k in range(span))))
        assert abs(devices - exact) <= 0.05 * exact


def test_days_without_startups_have_rows(spark):
    sketches = activity.daily_sketches(startups(spark, {"a": [0, 9]}))
    found = {(r.day[-2:], r.days): r.devices for r in activity.devices_over_spans(sketches, [2]).collect()}
    assert [found[str(d), 2] for d in range(15, 25)] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert activity.devices_over_spans(sketches.where("day = ''"), [2]).collect() == []

"""Coupon-abuse windows: worked cases and a brute-force comparison."""

import random

from pyspark.sql import functions as F

from shopstream.operators import alerts, followup, logs

from helpers import app_logs

BASE_MS = 1594771200000  # a minute-aligned instant


def events(spark, rows):
    """``rows``: (seconds, uid, eventId), all on device d1; made up for the test."""
    data = [(i + 1, sec, {"logType": "event", "mid": "d1", "uid": uid, "eventId": ev, "itemId": i % 3})
            for i, (sec, uid, ev) in enumerate(rows)]
    return logs.event_rows(logs.parse_logs(app_logs(spark, data)))


FOUR = [(0, "u1", "coupon"), (10, "u2", "coupon"), (20, "u3", "coupon"), (30, "u4", "coupon")]


def ends(df):
    return sorted((r.ts - BASE_MS) // 1000 for r in df.collect())


def test_four_accounts_in_five_minutes(spark):
    a = alerts.coupon_alerts(events(spark, FOUR))
    assert ends(a) == list(range(36, 301, 6))
    assert len(ends(a)) == 45
    stored = alerts.alerts_per_minute(a)
    assert ends(stored) == [54, 114, 174, 234, 294, 300]
    assert all(r.id == f"d1:{r.ts // 60000}" for r in stored.collect())


def test_click_vetoes_the_window(spark):
    assert alerts.coupon_alerts(events(spark, FOUR + [(15, "u9", "clickItem")])).count() == 0
    assert ends(alerts.coupon_alerts(events(spark, FOUR + [(40, "u9", "clickItem")]))) == [36]


def test_half_open_windows_and_threshold(spark):
    spread = [(0, "u1", "coupon"), (100, "u2", "coupon"), (200, "u3", "coupon"), (300, "u4", "coupon")]
    assert alerts.coupon_alerts(events(spark, spread)).count() == 0
    three = [(s, f"u{s % 3}", "coupon") for s in range(0, 60, 5)]
    assert alerts.coupon_alerts(events(spark, three)).count() == 0
    assert alerts.coupon_alerts(events(spark, three), min_accounts=3).count() > 0


def brute_force_profile(rows):
    """Every (device, window) by direct enumeration of windows."""
    out = {}
    for mid, uid, ev, item, ts, seq in rows:
        first = (ts // 6000) - 49
        for k in range(first, first + 50):
            out.setdefault((mid, k), []).append((ts, ev, seq, uid, item))
    result = {}
    for (mid, k), evs in out.items():
        evs = sorted(set(evs), key=lambda e: (e[0], e[1] or "", e[2]))
        uids = sorted({e[3] for e in evs if e[1] == "coupon" and e[3] is not None})
        items = sorted({e[4] for e in evs if e[1] == "coupon" and e[4] is not None})
        result[(mid, (k * 6000 + 300000))] = (
            uids, items, [e[1] for e in evs if e[1] is not None], any(e[1] == "clickItem" for e in evs))
    return result


def test_profile_matches_brute_force(spark):
    rnd = random.Random(7)
    kinds = ["coupon", "coupon", "clickItem", "addCart", None, "Coupon"]
    data = []
    for seq in range(1, 160):
        body = {"logType": "event", "mid": rnd.choice(["m1", "m2", "m3"]),
                "uid": rnd.choice(["u1", "u2", "u3", "u4", "u5", None]),
                "eventId": rnd.choice(kinds), "itemId": rnd.randint(1, 4)}
        data.append((seq, rnd.randint(0, 1800), body))
    data += data[:10]  # redelivered copies
    df = logs.event_rows(logs.parse_logs(app_logs(spark, data)))
    rows = [(r.mid, r.uid, r.eventId, r.itemId, r.ts, r.log_seq) for r in df.collect()]
    expected = brute_force_profile(rows)
    prof = alerts.device_window_profile(df).select(
        "mid", F.unix_millis("window_end").alias("end"), "uids", "itemIds", "events", "clicked").collect()
    got = {(r.mid, r.end): (r.uids, r.itemIds, r.events, r.clicked) for r in prof}
    assert got == expected
    alerting = {k for k, v in expected.items() if len(v[0]) >= 4 and not v[3]}
    assert {(r.mid, r.ts) for r in alerts.coupon_alerts(df).collect()} == alerting


def test_rings_reach_over_shared_devices(spark):
    rows = [("A", ["1", "2", "3", "4"], 5), ("B", ["4", "5", "6", "7"], 6), ("B", ["10", "5", "6", "7"], 7), ("C", ["8", "9", "a", "A"], 8)]
    found = {tuple(r) for r in followup.coupon_rings(spark.createDataFrame(rows, "mid string, uids array<string>, ts long")).collect()}
    assert found == {(u, "1", 8, 2, 3) for u in ("1", "2", "3", "4", "5", "6", "7", "10")} | {(u, "8", 4, 1, 1) for u in "89aA"}
    assert followup.coupon_rings(spark.createDataFrame([], "mid string, uids array<string>, ts long")).collect() == []

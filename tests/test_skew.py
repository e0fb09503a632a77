"""Operators stay exact when one key holds most of the rows and those rows are spread
over many input partitions (a kiosk device, a heavy buyer)."""

import random

from pyspark.sql import functions as F

from shopstream.operators import activity, alerts, logs
from shopstream.operators.orders import latest_per_key

from helpers import app_logs


def test_first_startups_with_a_hot_device(spark):
    rnd = random.Random(5)
    rows = []
    for seq in range(1, 1201):
        mid = "kiosk" if rnd.random() < 0.8 else f"m{rnd.randint(1, 20)}"
        # Made-up start-ups over two days.
        rows.append((seq, rnd.randint(0, 2 * 86400 - 1), {"logType": "startup", "mid": mid, "uid": f"u{seq}"}))
    df = app_logs(spark, rows).repartition(13)
    starts = logs.startup_rows(logs.parse_logs(df))
    got = {(r.mid, r.logDate): (r.ts, r.log_seq) for r in activity.first_startups(starts).collect()}
    expected = {}
    for r in starts.collect():
        key = (r.mid, r.logDate)
        expected[key] = min(expected.get(key, (r.ts, r.log_seq)), (r.ts, r.log_seq))
    assert got == expected


def test_latest_per_key_with_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [("hot" if rnd.random() < 0.9 else f"k{rnd.randint(1, 9)}", rnd.randint(1, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, change_seq int, row_index int").repartition(11)
    got = {r.id: (r.change_seq, r.row_index) for r in latest_per_key(df, ["id"]).collect()}
    expected = {}
    for k, c, i in rows:
        expected[k] = max(expected.get(k, (c, i)), (c, i))
    assert got == expected


def test_alerts_for_a_busy_kiosk_match_the_profile(spark):
    rnd = random.Random(11)
    rows = []
    for seq in range(1, 900):
        kind = rnd.choice(["coupon"] * 6 + ["addCart", "clickItem"])
        # Made-up kiosk traffic: many accounts on one device.
        rows.append((seq, rnd.randint(0, 3600), {"logType": "event", "mid": "kiosk", "uid": f"u{rnd.randint(1, 40)}",
                                                 "eventId": kind, "itemId": rnd.randint(1, 5)}))
    ev = logs.event_rows(logs.parse_logs(app_logs(spark, rows).repartition(9)))
    prof = alerts.device_window_profile(ev).where((F.size("uids") >= 4) & ~F.col("clicked"))
    expected = {(r.mid, r.window_end): (r.uids, r.itemIds, r.events) for r in prof.collect()}
    got = {(r.mid, r.window_end): (r.uids, r.itemIds, r.events) for r in alerts.coupon_alerts(ev).collect()}
    assert got == expected and got

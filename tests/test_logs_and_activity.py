"""Log intake and daily active devices on small made-up inputs."""

import json

from shopstream.operators import activity, logs

from helpers import app_logs

DAY = 86400


def startup(mid, uid, **extra):
    return {"logType": "startup", "mid": mid, "uid": uid, **extra}


def test_intake_routing_rejects_and_typing(spark):
    # Made-up log bodies: good start-ups and events, redelivered copies, junk, a
    # pretty-printed body, an event carrying "startup" in another field.
    rows = [
        (1, 0, startup("a", "u1", ts=123)),
        (1, 0, startup("a", "u1", ts=123)),
        (2, 1, {"logType": "event", "mid": "a", "uid": "u1", "eventId": "coupon", "pageId": 37, "itemId": "37"}),
        (3, 2, {"logType": "event", "mid": "a", "ref": "startup", "eventId": "share"}),
        (4, 3, {"logType": "other", "mid": "b"}),
        (5, 4, "ping"),
        (6, 5, None),
        (7, 6, "[1]"),
        (8, 7, '{"logType": "event",\n  "mid": "c"}'),
        (9, 8, {"logType": "event", "mid": 5}),
        (10, 9, {"logType": "event", "mid": ""}),
        (11, 10, {"logType": "event"}),
        (12, 11, '{"logTy'),
    ]
    parsed = logs.parse_logs(app_logs(spark, rows))
    routes = dict(logs.route_logs(parsed).collect())
    assert routes == {1: "startup_topic", 2: "event_topic", 3: "startup_topic", 4: "event_topic",
                      8: "event_topic", 9: "event_topic", 10: "event_topic", 11: "event_topic"}
    rejects = {r.log_seq: r.reason for r in logs.log_rejects(parsed).collect()}
    assert rejects == {5: "unparseable", 6: "unparseable", 7: "unparseable", 12: "unparseable",
                       9: "missing_mid", 10: "missing_mid", 11: "missing_mid"}
    st = {r.log_seq: r for r in logs.startup_logs(parsed).collect()}
    assert set(st) == {1, 3}
    assert st[1].ts == 1594771200000 and st[1].logDate == "2020-07-15" and st[1].logHour == "00"
    ev = {r.log_seq: r for r in logs.event_logs(parsed).collect()}
    assert set(ev) == {2, 4, 8}
    assert ev[2].pageId == "37" and ev[2].itemId == "37" and ev[2].nextPageId is None
    typed, rejected = set(st) | set(ev), set(rejects)
    assert not typed & rejected
    stamped = {r.log_seq: json.loads(r.value) for r in logs.stamp_logs(parsed).collect()}
    assert stamped[1] == {"logType": "startup", "mid": "a", "uid": "u1", "ts": 1594771200000}
    assert stamped[8] == {"logType": "event", "mid": "c", "ts": 1594771207000}


def dau_inputs(spark):
    # The worked example: start-ups (mid, uid, seconds after 2020-07-15 00:00 UTC).
    sample = [("a", "u1", 50), ("a", "u2", 10), ("b", "u3", 3600), ("a", "u1", 7200),
              ("c", "u4", 86399), ("c", "u4", 86400)]
    rows = [(i + 1, sec, startup(m, u)) for i, (m, u, sec) in enumerate(sample)]
    rows.append((1, 50, startup("a", "u1")))  # a redelivered copy
    return logs.startup_rows(logs.parse_logs(app_logs(spark, rows)))


def test_first_startups_and_daily_counts(spark):
    s = dau_inputs(spark)
    firsts = {(r.mid, r.logDate): r for r in activity.first_startups(s).collect()}
    assert set(firsts) == {("a", "2020-07-15"), ("b", "2020-07-15"), ("c", "2020-07-15"), ("c", "2020-07-16")}
    assert firsts[("a", "2020-07-15")].uid == "u2"
    assert activity.dau_total(s, "2020-07-15").first().dau == 3
    assert activity.dau_total(s, "2020-07-16").first().dau == 1
    assert activity.dau_total(s, "2020-07-17").first().dau == 0
    hourly = dict(activity.dau_hourly(s, "2020-07-15").collect())
    assert hourly == {"00": 1, "01": 1, "23": 1}
    assert activity.dau_hourly(s, "2020-07-17").count() == 0
    assert activity.new_devices(s, "2020-07-15").first().new_mid == 3
    assert activity.new_devices(s, "2020-07-16").first().new_mid == 0
    approx = dict(activity.dau_approx(s).collect())
    assert approx == {"2020-07-15": 3, "2020-07-16": 1}
    daily = {r.day: (r.dau, r.new_mid) for r in activity.daily_activity(s).collect()}
    assert daily == {"2020-07-15": (3, 3), "2020-07-16": (1, 0)}


def test_unseen_devices(spark):
    s = dau_inputs(spark)
    cutoff = 1594771200000 + 3600 * 1000  # start-ups before 01:00 form the seen set
    got = sorted((r.mid, r.log_seq) for r in activity.unseen_devices(s, cutoff).collect())
    # b is new; a was seen already; c's two start-ups fall on two unseen days.
    assert got == [("b", 3), ("c", 5), ("c", 6)]


def test_order_of_input_does_not_matter(spark):
    s = dau_inputs(spark)
    a = sorted(activity.first_startups(s).collect())
    b = sorted(activity.first_startups(s.orderBy("ts", ascending=False).repartition(3)).collect())
    assert a == b

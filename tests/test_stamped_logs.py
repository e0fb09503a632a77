"""Stamped logs against a direct reading of every body with Python's json module,
compared as parsed objects (white space and key order may differ)."""

import datetime as dt
import json
import os

import pytest

from shopstream.plans import logs


def expected_stamped(rows):
    out = {}
    for r in rows:
        try:
            obj = json.loads(r.body) if r.body is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        micros = (r.recv_ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
        ms = (micros.days * 86400 * 10**6 + micros.seconds * 10**6 + micros.microseconds) // 1000
        obj["ts"] = ms
        out[r.log_seq] = (ms, obj, r.recv_ts.strftime("%Y-%m-%d"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stamp_archive_and_route(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = spark.read.parquet(os.path.join(data_dir, "app_logs.parquet")).collect()
    expected = expected_stamped(raw)
    stamped = logs.stamp_logs(spark, data_dir).collect()
    assert len(stamped) == len({r.log_seq for r in stamped})
    assert {r.log_seq: (r.ts, json.loads(r.value)) for r in stamped} == {k: v[:2] for k, v in expected.items()}
    archive = logs.raw_log_archive(spark, data_dir).collect()
    assert {r.log_seq: (json.loads(r.line), r.dt) for r in archive} == {k: v[1:] for k, v in expected.items()}
    assert all("\n" not in r.line for r in archive)
    routes = dict(logs.route_logs(spark, data_dir).collect())
    bodies = {r.log_seq: r.body for r in raw}
    assert routes == {k: ("startup_topic" if '"startup"' in bodies[k] else "event_topic") for k in expected}

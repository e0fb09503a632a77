"""Builders of small input frames for tests.  Every row they build is made up."""

from __future__ import annotations

import datetime as dt
import json

from shopstream import schemas

T0 = dt.datetime(2020, 7, 15, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def app_logs(spark, rows):
    """``rows``: (log_seq, seconds after T0, body dict or raw text)."""
    data = [(seq, "c1", at(sec), body if isinstance(body, str) or body is None else json.dumps(body))
            for seq, sec, body in rows]
    return spark.createDataFrame(data, schemas.APP_LOGS)


def image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def db_changes(spark, rows):
    """``rows``: (change_seq, arrival seconds, table, event_type, [after images], database)."""
    data = []
    for r in rows:
        seq, sec, table, event, afters = r[:5]
        database = r[5] if len(r) > 5 else "shop_rt"
        changes = None
        if afters is not None:
            # An element is an after image, or a (before, after) pair.
            changes = [{"before": a[0], "after": a[1]} if isinstance(a, tuple) else {"before": None, "after": a}
                       for a in afters]
        data.append((seq, at(sec), at(sec), database, table, "ROWDATA", event, changes))
    return spark.createDataFrame(data, schemas.DB_CHANGES)


def users(spark, rows):
    """``rows``: (id, gender, level, birthday)."""
    data = [(i, f"login{i}", None, f"name{i}", None, None, lvl, bday, g, T0) for i, g, lvl, bday in rows]
    return spark.createDataFrame(data, schemas.USER_INFO)

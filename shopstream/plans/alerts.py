"""Batch plans for coupon-abuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts, followup, logs
from shopstream.plans.logs import PARSED_LOGS_SQL, parsed_logs
from shopstream.plans.orders import HEADERS_SQL, order_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies of a message collapse while events are gathered, so no separate dedup.
    return logs.event_rows(parsed_logs(spark, data_dir))


def device_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.device_window_profile(_events(spark, data_dir))


def coupon_alerts(spark: SparkSession, data_dir: str, min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    return alerts.coupon_alerts(_events(spark, data_dir), min_accounts)


def alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alerts_per_minute(coupon_alerts(spark, data_dir))


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only alert log: every alerting device-window, not reduced per minute."""
    return coupon_alerts(spark, data_dir).select("mid", "ts", "uids", "itemIds", "events")


def alerts_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting devices and stored alerts per day."""
    return followup.alerts_daily(_events(spark, data_dir))


def alert_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that a stored alert names, with its alerts, devices, orders and spending."""
    return followup.account_orders(alerts_per_minute(spark, data_dir), order_table(spark, data_dir))


def coupon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that stored alerts link with each other."""
    return followup.coupon_rings(alerts_per_minute(spark, data_dir))


# DuckDB statements that state what the alert plans return, over the input tables
# registered as views under their own names, with the default parameters.

PROFILE_CTE = "WITH " + PARSED_LOGS_SQL + """,
ev AS (
  SELECT DISTINCT log_seq, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
         json_extract_string(body, '$.eventId') AS eventId, json_extract_string(body, '$.itemId') AS itemId, ts
  FROM classified WHERE topic = 'event_topic' AND reason IS NULL
),
win AS (SELECT *, unnest(generate_series(ts // 6000 - 49, ts // 6000)) AS k FROM ev),
prof AS (
  SELECT mid, k,
    make_timestamp(k * 6000 * 1000) AS window_start,
    make_timestamp((k * 6000 + 300000) * 1000) AS window_end,
    coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE eventId = 'coupon' AND uid IS NOT NULL))), []) AS uids,
    coalesce(list_sort(list_distinct(list(itemId) FILTER (WHERE eventId = 'coupon' AND itemId IS NOT NULL))), []) AS itemIds,
    coalesce(list(eventId ORDER BY ts, eventId) FILTER (WHERE eventId IS NOT NULL), []) AS events,
    coalesce(bool_or(eventId = 'clickItem'), false) AS clicked,
    k * 6000 + 300000 AS ts
  FROM win GROUP BY mid, k
),
alerting AS (SELECT * FROM prof WHERE len(uids) >= 4 AND NOT clicked)"""

DEVICE_WINDOW_PROFILE_SQL = PROFILE_CTE + """
SELECT mid, window_start, window_end, uids, itemIds, events, clicked FROM prof"""

COUPON_ALERTS_SQL = PROFILE_CTE + """
SELECT mid, window_end, uids, itemIds, events, ts FROM alerting"""

ALERTS_PER_MINUTE_SQL = PROFILE_CTE + """
SELECT mid || ':' || CAST(ts // 60000 AS VARCHAR) AS id, mid, uids, itemIds, events, ts FROM alerting
QUALIFY row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) = 1"""

ALERT_LOG_SQL = PROFILE_CTE + """
SELECT mid, ts, uids, itemIds, events FROM alerting"""

_STORED = PROFILE_CTE + """,
stored AS (SELECT * FROM alerting QUALIFY row_number() OVER (PARTITION BY mid, ts // 60000 ORDER BY ts DESC) = 1),
link AS (SELECT DISTINCT mid, unnest(uids) AS uid FROM stored)"""

ALERTS_DAILY_SUMMARY_SQL = _STORED + """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day, count(DISTINCT mid) AS devices, count(*) AS alerts
FROM stored GROUP BY day"""

ALERT_ACCOUNT_ORDERS_SQL = _STORED + "," + HEADERS_SQL + """,
named AS (SELECT mid, ts, unnest(uids) AS uid FROM stored),
accounts AS (SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(ts) AS first_alert_ts FROM named GROUP BY uid)
SELECT a.*, count(o.id) AS orders, CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM accounts a LEFT JOIN order_table o ON o.user_id = a.uid GROUP BY ALL"""

COUPON_RINGS_SQL = _STORED.replace("WITH", "WITH RECURSIVE", 1) + """,
reach AS (
  SELECT DISTINCT uid, uid AS other FROM link
  UNION
  SELECT r.uid, far.uid FROM reach r JOIN link near ON near.uid = r.other JOIN link far ON far.mid = near.mid
),
ring AS (SELECT uid, min(other) AS ring FROM reach GROUP BY uid),
per_device AS (SELECT DISTINCT ring, s.mid, s.ts FROM stored s JOIN link USING (mid) JOIN ring USING (uid)),
sizes AS (SELECT ring, count(DISTINCT mid) AS devices, count(*) AS alerts FROM per_device GROUP BY ring)
SELECT uid, ring, count(*) OVER (PARTITION BY ring) AS accounts, devices, alerts FROM ring JOIN sizes USING (ring)"""

"""Batch plans over the app log intake."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import recv_range_for_day
from shopstream.operators import activity, logs
from shopstream.plans import defaults
from shopstream.sources import tables
from shopstream.storage import run_folder


def parsed_logs(spark: SparkSession, data_dir: str, tz: str = defaults.TZ, day: str | None = None,
                last_day: str | None = None) -> DataFrame:
    """Raw logs with their parsed body.  With ``day`` (and optionally ``last_day``), only
    logs received on those days (in ``tz``) are read: the range predicate on ``recv_ts``
    reaches the Parquet scan, where row-group statistics skip the rest."""
    raw = tables.app_logs(spark, data_dir)
    if day is not None:
        raw = raw.where(recv_range_for_day(F.col("recv_ts"), day, tz, last_day))
    return logs.parse_logs(raw, tz)


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch view of the intake as transport messages: ``(log_seq, recv_ts, value)``."""
    return tables.app_logs(spark, data_dir).select("log_seq", "recv_ts", F.col("body").alias("value"))


def stamp_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.stamp_logs(parsed_logs(spark, data_dir))


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.route_logs(parsed_logs(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_rejects(parsed_logs(spark, data_dir))


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.archive_lines(parsed_logs(spark, data_dir))


def startup_logs(spark: SparkSession, data_dir: str, tz: str = defaults.TZ) -> DataFrame:
    return logs.startup_logs(parsed_logs(spark, data_dir, tz))


def event_logs(spark: SparkSession, data_dir: str, tz: str = defaults.TZ) -> DataFrame:
    return logs.event_logs(parsed_logs(spark, data_dir, tz))


def first_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_startups(logs.startup_rows(parsed_logs(spark, data_dir)))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.device_retention(logs.startup_rows(parsed_logs(spark, data_dir)))


def weekly_monthly_devices(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (7, 30), out_path: str | None = None) -> DataFrame:
    """Active devices over a week and a month for every day.  One sketch a day is stored under
    ``out_path``; any span is then answered from the sketches, without the logs."""
    path = out_path or run_folder(spark, "daily_sketches")
    activity.daily_sketches(logs.startup_rows(parsed_logs(spark, data_dir))).write.mode("overwrite").parquet(path)
    return activity.devices_over_spans(spark.read.schema("day string, devices binary").parquet(path), spans)


def unseen_devices(spark: SparkSession, data_dir: str, cutoff: str = defaults.UNSEEN_CUTOFF) -> DataFrame:
    """Incremental DAU load: start-ups received from ``cutoff`` (UTC) on, minus devices
    already seen that day.  The cutoff becomes a ``recv_ts`` range on each side: of the time
    before it, only its own day is read, since older start-ups belong to other days."""
    instant = _dt.datetime.fromisoformat(cutoff).replace(tzinfo=_dt.timezone.utc)
    cutoff_ms = int(instant.timestamp() * 1000)
    raw = tables.app_logs(spark, data_dir)
    cut = F.lit(instant).cast("timestamp")
    midnight = F.lit(instant.replace(hour=0, minute=0, second=0, microsecond=0)).cast("timestamp")
    fresh = logs.startup_logs(logs.parse_logs(raw.where(F.col("recv_ts") >= cut)))
    earlier = logs.startup_rows(logs.parse_logs(raw.where((F.col("recv_ts") >= midnight) & (F.col("recv_ts") < cut))))
    return activity.unseen_devices(fresh, cutoff_ms, earlier)


def dau_total(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    return activity.dau_total(logs.startup_rows(parsed_logs(spark, data_dir, day=date)), date)


def dau_hourly(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    return activity.dau_hourly(logs.startup_rows(parsed_logs(spark, data_dir, day=date)), date)


def new_devices(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    # A device's first day needs its whole history, so nothing can be pruned here.
    return activity.new_devices(logs.startup_rows(parsed_logs(spark, data_dir)), date)


def dau_by_channel(spark: SparkSession, data_dir: str, dimension: str = "channel") -> DataFrame:
    """Daily active devices per channel (or another start-up attribute)."""
    return activity.dau_by(first_startups(spark, data_dir), dimension)


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dau_approx(logs.startup_rows(parsed_logs(spark, data_dir)))


# DuckDB statements that state what the log plans return, over the input tables
# registered as views under their own names, with the default parameters.

PARSED_LOGS_SQL = """
parsed AS (
  SELECT log_seq, body,
         CAST(epoch_us(recv_ts) // 1000 AS BIGINT) AS ts,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jtype,
         CASE WHEN json_valid(body) THEN json_type(body, '$.mid') END AS midtype,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.mid') END AS mid_text
  FROM app_logs
),
classified AS (
  SELECT *,
    CASE WHEN jtype = 'OBJECT' THEN
      CASE WHEN contains(body, '"startup"') THEN 'startup_topic' ELSE 'event_topic' END END AS topic,
    CASE WHEN jtype IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
         WHEN midtype IS DISTINCT FROM 'VARCHAR' OR length(mid_text) = 0 THEN 'missing_mid' END AS reason,
    strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS logDate,
    strftime(make_timestamp(ts * 1000), '%H') AS logHour
  FROM parsed
)"""

STARTUPS_SQL = PARSED_LOGS_SQL + """,
startups AS (
  SELECT DISTINCT log_seq,
    json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
    json_extract_string(body, '$.appId') AS appId, json_extract_string(body, '$.area') AS area,
    json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.channel') AS channel,
    json_extract_string(body, '$.logType') AS logType, json_extract_string(body, '$.version') AS version,
    ts, logDate, logHour
  FROM classified WHERE topic = 'startup_topic' AND reason IS NULL
)"""

ROUTE_LOGS_SQL = "WITH " + PARSED_LOGS_SQL + """
SELECT DISTINCT log_seq, topic FROM classified WHERE topic IS NOT NULL"""

LOG_REJECTS_SQL = "WITH " + PARSED_LOGS_SQL + """
SELECT DISTINCT log_seq, reason, body FROM classified WHERE reason IS NOT NULL"""

STARTUP_LOGS_SQL = "WITH " + STARTUPS_SQL + """
SELECT * FROM startups"""

EVENT_LOGS_SQL = "WITH " + PARSED_LOGS_SQL + """
SELECT DISTINCT log_seq,
  json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
  json_extract_string(body, '$.appId') AS appId, json_extract_string(body, '$.area') AS area,
  json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.logType') AS logType,
  json_extract_string(body, '$.eventId') AS eventId, json_extract_string(body, '$.pageId') AS pageId,
  json_extract_string(body, '$.nextPageId') AS nextPageId, json_extract_string(body, '$.itemId') AS itemId,
  ts, logDate, logHour
FROM classified WHERE topic = 'event_topic' AND reason IS NULL"""

FIRST_STARTUPS_SQL = "WITH " + STARTUPS_SQL + """
SELECT mid, logDate, uid, appId, area, os, channel, logType, version, ts, logHour, log_seq
FROM startups
QUALIFY row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, log_seq) = 1"""

UNSEEN_DEVICES_SQL = "WITH " + STARTUPS_SQL + """,
seen AS (SELECT DISTINCT logDate, mid FROM startups WHERE ts < 1778198400000)
SELECT s.log_seq, s.mid, s.uid, s.ts, s.logDate, s.logHour
FROM startups s ANTI JOIN seen USING (logDate, mid)
WHERE s.ts >= 1778198400000"""

DAU_TOTAL_SQL = "WITH " + STARTUPS_SQL + """
SELECT '2026-05-07' AS date, CAST(count(DISTINCT mid) AS BIGINT) AS dau
FROM startups WHERE logDate = '2026-05-07'"""

DAU_HOURLY_SQL = "WITH " + STARTUPS_SQL + """,
firsts AS (
  SELECT logHour FROM startups WHERE logDate = '2026-05-07'
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, log_seq) = 1
)
SELECT logHour, CAST(count(*) AS BIGINT) AS count FROM firsts GROUP BY logHour"""

NEW_DEVICES_SQL = "WITH " + STARTUPS_SQL + """,
first_day AS (SELECT mid, min(logDate) AS d FROM startups GROUP BY mid)
SELECT '2026-05-07' AS date, CAST(count(*) FILTER (WHERE d = '2026-05-07') AS BIGINT) AS new_mid
FROM first_day"""

DAU_BY_CHANNEL_SQL = "WITH " + STARTUPS_SQL + """,
firsts AS (
  SELECT * FROM startups QUALIFY row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, log_seq) = 1
)
SELECT logDate, channel, CAST(count(*) AS BIGINT) AS dau FROM firsts GROUP BY logDate, channel"""

DEVICE_RETENTION_SQL = "WITH " + STARTUPS_SQL + """,
active AS (SELECT DISTINCT mid, CAST(logDate AS DATE) AS day FROM startups),
firsts AS (SELECT mid, min(day) AS first FROM active GROUP BY mid),
cohorts AS (SELECT first, count(*) AS cohort FROM firsts GROUP BY first)
SELECT CAST(first AS VARCHAR) AS first_day, CAST(day - first AS INTEGER) AS days_later, count(*) AS devices,
       cohort, count(*) / cohort AS rate
FROM active JOIN firsts USING (mid) JOIN cohorts USING (first) GROUP BY first, day, cohort"""

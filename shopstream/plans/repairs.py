"""Jobs that mend earlier results: lost sales, and logs that were routed by the wrong rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import day_of
from shopstream.operators import activity, alerts, logs
from shopstream.plans import defaults, stored
from shopstream.plans.logs import parsed_logs
from shopstream.plans.sales import SALE_DETAIL_CTE, USER_DIMENSION_MERGE_SQL, merged_users, strict_date_sql
from shopstream.plans.streams import raw_log_archive, sale_detail_stream
from shopstream.storage import ensure_checkpoint_dir, run_folder


def sale_detail_repair(spark: SparkSession, data_dir: str, root: str | None = None, as_of: str = defaults.AS_OF) -> DataFrame:
    """Run the sale-detail job, then add the sales that it lost to late lines or to accounts that
    registered meanwhile.  Returns what became of every order line."""
    root = root or run_folder(spark, "sale_detail_repair")
    sale_detail_stream(spark, data_dir, root, as_of)
    return stored.repair_sales(spark, root, merged_users(spark, data_dir), as_of)


def _rebuilt(parsed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables of active devices and of alerts to ``folder``; returns the day of each row."""
    spark = parsed.sparkSession
    devices = activity.first_startups(logs.startup_rows(parsed))
    stored_alerts = alerts.alerts_per_minute(alerts.coupon_alerts(logs.event_rows(parsed)))
    for name, table in (("devices", devices), ("alerts", stored_alerts)):
        table.write.parquet(f"{folder}/{name}")
    return (spark.read.schema(devices.schema).parquet(f"{folder}/devices").select(F.col("logDate").alias("day")),
            spark.read.schema(stored_alerts.schema).parquet(f"{folder}/alerts").select(day_of(F.col("ts")).alias("day")))


def archive_reprocess(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild active devices and coupon alerts from the log archive, with logs routed by their type,
    and compare both with those that the collector's substring rule gives:
    ``(day, dau_before, dau_after, alerts_before, alerts_after)``.

    Both pairs of tables are kept under ``root``, in ``routed_by_text`` and ``routed_by_type``."""
    ensure_checkpoint_dir(spark)
    root = root or run_folder(spark, "archive_reprocess")
    raw_log_archive(spark, data_dir, f"{root}/archive")
    # The archive holds each log once, without its number; any number that tells lines apart will do.
    lines = spark.read.text(f"{root}/archive").select(F.monotonically_increasing_id().alias("log_seq"), F.lit(None).cast("string").alias("topic"), "value")
    before = _rebuilt(parsed_logs(spark, data_dir), f"{root}/routed_by_text")
    after = _rebuilt(logs.route_by_type(logs.parse_messages(lines)), f"{root}/routed_by_type")
    figures = dict(zip(("dau_before", "alerts_before", "dau_after", "alerts_after"), (*before, *after)))
    counts = [days.groupBy("day").agg(F.count("*").alias("n")).select("day", F.lit(name).alias("figure"), "n") for name, days in figures.items()]
    value = lambda name: F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("n"))), F.lit(0)).alias(name)
    return reduce(DataFrame.unionByName, counts).groupBy("day").agg(*[value(n) for n in ("dau_before", "dau_after", "alerts_before", "alerts_after")])


# DuckDB statement that states the outcome of a repair with the default parameters.

SALE_DETAIL_REPAIR_SQL = "WITH " + SALE_DETAIL_CTE + """,
merged AS (SELECT *, CAST(id AS VARCHAR) AS user_id FROM (""" + USER_DIMENSION_MERGE_SQL + """)),
explained AS (
  SELECT l.id AS order_detail_id, l.order_id, o.create_time, m.gender, m.user_level AS level, m.birthday,
         s.dt AS s_dt, s.user_gender AS s_gender, s.user_age AS s_age, s.user_level AS s_level,
         CASE WHEN s.order_detail_id IS NOT NULL THEN 'stored' WHEN o.id IS NULL THEN 'no_order'
              WHEN m.id IS NULL THEN 'unknown_user' ELSE 'repaired' END AS outcome
  FROM latest_lines l LEFT JOIN order_table o ON o.id = l.order_id
  LEFT JOIN merged m ON m.user_id = o.user_id LEFT JOIN sale s ON s.order_detail_id = l.id
)
SELECT order_detail_id, order_id, outcome,
  CASE outcome WHEN 'stored' THEN s_dt WHEN 'repaired' THEN CASE WHEN length(create_time) >= 10 THEN substr(create_time, 1, 10) END END AS dt,
  CASE outcome WHEN 'stored' THEN s_gender WHEN 'repaired' THEN gender END AS user_gender,
  CASE outcome WHEN 'stored' THEN s_age WHEN 'repaired' THEN
    CAST(trunc(date_diff('day', """ + strict_date_sql("birthday") + """, DATE '2026-05-15') / 365.0) AS INTEGER) END AS user_age,
  CASE outcome WHEN 'stored' THEN s_level WHEN 'repaired' THEN level END AS user_level
FROM explained"""

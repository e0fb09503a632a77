"""Dashboard reports: headline figures, hourly series, backfills and request logs.

The request-log plans answer every logged request in one job: the per-day and
per-hour metric tables are computed once over the whole data and joined to the
requests by day, instead of running one small query per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.dates import check_date, previous_day, strict_date
from shopstream.operators import activity, logs, orders
from shopstream.plans import defaults
from shopstream.plans.logs import STARTUPS_SQL, parsed_logs
from shopstream.plans.orders import HEADERS_SQL, order_table
from shopstream.plans.sales import strict_date_sql
from shopstream.sources import tables
from shopstream.storage import run_folder

METRICS = ("dau", "order_amount")
HEADLINES = ((1, "dau", "Daily active devices"), (2, "new_mid", "New devices"), (3, "order_amount", "Order amount"))
VALUE = "decimal(38,2)"


def _headline_rows(dau: F.Column, new_mid: F.Column, amount: F.Column) -> F.Column:
    """The three headline rows as an array of structs, values as text: counts in plain
    digits, the amount with exactly two fraction digits."""
    values = {"dau": dau.cast("bigint").cast("string"),
              "new_mid": new_mid.cast("bigint").cast("string"),
              "order_amount": amount.cast(VALUE).cast("string")}
    return F.array(*[
        F.struct(F.lit(seq).cast("int").alias("seq"), F.lit(key).alias("id"), F.lit(name).alias("name"),
                 values[key].alias("value"))
        for seq, key, name in HEADLINES
    ])


def daily_totals(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    """``(seq, id, name, value)``: DAU, new devices and order amount of ``date``."""
    check_date(date)
    # New devices need every device's whole history, so the logs are read once in full
    # and both device figures come from the same per-(day, device) aggregation.
    act = activity.daily_activity(_startups(spark, data_dir)).where(F.col("day") == date)
    dau_new = act.agg(F.coalesce(F.sum("dau"), F.lit(0)).alias("dau"),
                      F.coalesce(F.sum("new_mid"), F.lit(0)).alias("new_mid"))
    amount = orders.revenue_total(order_table(spark, data_dir), date)
    one = dau_new.crossJoin(amount)
    return one.select(F.inline(_headline_rows(F.col("dau"), F.col("new_mid"), F.col("order_amount"))))


def _startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.startup_rows(parsed_logs(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str, keep_null_hour: bool) -> DataFrame:
    """``(metric, day, hour, value)`` for both metrics over every day of the data."""
    dau = activity.hourly_activity(_startups(spark, data_dir)).select(
        F.lit("dau").alias("metric"), "day", "hour", F.col("dau_first").cast(VALUE).alias("value"))
    o = order_table(spark, data_dir).where(F.col("create_date").isNotNull())
    if not keep_null_hour:
        o = o.where(F.col("create_hour").isNotNull())
    rev = o.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(VALUE).alias("value"))
    return dau.unionByName(rev.select(F.lit("order_amount").alias("metric"), "day", "hour", "value"))


def hourly_vs_yesterday(spark: SparkSession, data_dir: str, metric: str = "dau",
                        date: str = defaults.DAY) -> DataFrame:
    """``(day_label, hour, value)`` of ``metric`` for ``date`` ('today') and the day
    before ('yesterday').  Only those two days are read."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    check_date(date)
    yesterday = previous_day(date)
    label = F.when(F.col("day") == date, F.lit("today")).otherwise(F.lit("yesterday"))
    if metric == "dau":
        raw = parsed_logs(spark, data_dir, day=yesterday, last_day=date)
        startups = logs.startup_rows(raw).where(F.col("logDate").isin(date, yesterday))
        rows = activity.hourly_activity(startups).select(
            "day", "hour", F.col("dau_first").cast(VALUE).alias("value"))
    else:
        o = order_table(spark, data_dir).where(F.col("create_date").isin(date, yesterday))
        rows = o.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour")).agg(
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(VALUE).alias("value"))
    return rows.select(label.alias("day_label"), "hour", "value")


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, dau, new_mid, order_amount, orders)`` for every day with a start-up or an
    order; each column equals the single-day report for that day."""
    act = activity.daily_activity(_startups(spark, data_dir))
    rev = orders.daily_revenue(order_table(spark, data_dir))
    return act.join(rev, "day", "full_outer").select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
        F.coalesce("order_amount", F.lit(0)).cast(VALUE).alias("order_amount"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, hour, dau_first, order_amount)`` for every day and hour with data."""
    act = activity.hourly_activity(_startups(spark, data_dir))
    rev = orders.hourly_revenue(order_table(spark, data_dir))
    return act.join(rev, ["day", "hour"], "full_outer").where(
        F.col("day").isNotNull() & F.col("hour").isNotNull()
    ).select(
        "day", "hour",
        F.coalesce("dau_first", F.lit(0)).cast("bigint").alias("dau_first"),
        F.coalesce("order_amount", F.lit(0)).cast(VALUE).alias("order_amount"),
    )


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a per-day table partitioned by ``day``, replacing only the days written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").parquet(path))


def read_by_day(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a per-day table back with the writer's schema, so ``day`` stays text."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def daily_metrics_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Recompute the headline figures of every day, write them partitioned by day, and
    return the written table."""
    path = out_path or run_folder(spark, "daily_metrics")
    df = daily_metrics(spark, data_dir)
    write_by_day(df, path)
    return read_by_day(spark, path, df)


def hourly_metrics_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    path = out_path or run_folder(spark, "hourly_metrics")
    df = hourly_metrics(spark, data_dir)
    write_by_day(df, path)
    return read_by_day(spark, path, df)


def _requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return tables.dash_requests(spark, data_dir).where(F.col("endpoint") == endpoint)


def dashboard_requests_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(req_id, seq, id, value)``: the three headline rows for each realtime-total
    request with a valid date, one error row otherwise."""
    req = _requests(spark, data_dir, "realtime-total").select(
        "req_id", strict_date(F.col("date_param")).cast("string").alias("day"))
    metrics = daily_metrics(spark, data_dir).select("day", "dau", "new_mid", "order_amount")
    j = req.join(metrics, "day", "left")
    rows = F.when(
        F.col("day").isNotNull(),
        _headline_rows(F.coalesce("dau", F.lit(0)), F.coalesce("new_mid", F.lit(0)),
                       F.coalesce("order_amount", F.lit(0))),
    ).otherwise(F.array(F.struct(F.lit(0).cast("int").alias("seq"), F.lit("error").alias("id"),
                                 F.lit(None).cast("string").alias("name"),
                                 F.lit(None).cast("string").alias("value"))))
    return j.select("req_id", F.inline(rows)).select("req_id", "seq", "id", "value")


def dashboard_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(req_id, day_label, hour, value)``: today/yesterday hourly rows for each valid
    realtime-hour request, one error row for each invalid one."""
    req = _requests(spark, data_dir, "realtime-hour").select(
        "req_id", "metric_id", strict_date(F.col("date_param")).alias("d"))
    valid = F.col("d").isNotNull() & F.coalesce(F.col("metric_id").isin(*METRICS), F.lit(False))
    ok = req.where(valid).select(
        "req_id", F.col("metric_id").alias("metric"),
        F.inline(F.array(
            F.struct(F.lit("today").alias("day_label"), F.col("d").cast("string").alias("day")),
            F.struct(F.lit("yesterday").alias("day_label"), F.date_sub("d", 1).cast("string").alias("day")),
        )),
    )
    series = hourly_series(spark, data_dir, keep_null_hour=True)
    answered = ok.join(series, ["metric", "day"]).select("req_id", "day_label", "hour", "value")
    errors = req.where(~valid).select(
        "req_id", F.lit("error").alias("day_label"), F.lit(None).cast("string").alias("hour"),
        F.lit(None).cast(VALUE).alias("value"))
    return answered.unionByName(errors)


# DuckDB statements that state what the dashboard plans return, over the input tables
# registered as views under their own names, with the default parameters.

_METRICS_CTE = "WITH " + STARTUPS_SQL + "," + HEADERS_SQL + """,
dev_day AS (SELECT logDate AS day, mid, min(ts) AS first_ts FROM startups GROUP BY ALL),
act AS (SELECT day, count(*) AS dau FROM dev_day GROUP BY day),
first_day AS (SELECT mid, strftime(make_timestamp(min(first_ts) * 1000), '%Y-%m-%d') AS day FROM dev_day GROUP BY mid),
new AS (SELECT day, count(*) AS new_mid FROM first_day GROUP BY day),
rev AS (SELECT create_date AS day, sum(total_amount) AS order_amount, count(*) AS orders
        FROM order_table WHERE create_date IS NOT NULL GROUP BY ALL),
days AS (SELECT day FROM act UNION SELECT day FROM rev),
daily AS (
  SELECT d.day, CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(new_mid, 0) AS BIGINT) AS new_mid,
         CAST(coalesce(order_amount, 0) AS DECIMAL(38,2)) AS order_amount,
         CAST(coalesce(orders, 0) AS BIGINT) AS orders
  FROM days d LEFT JOIN act USING (day) LEFT JOIN new USING (day) LEFT JOIN rev USING (day)
),
hourly_dau AS (SELECT day, strftime(make_timestamp(first_ts * 1000), '%H') AS hour, count(*) AS dau_first
               FROM dev_day GROUP BY ALL),
hourly_rev AS (SELECT create_date AS day, create_hour AS hour, sum(total_amount) AS order_amount
               FROM order_table GROUP BY ALL),
hourly AS (
  SELECT day, hour, CAST(coalesce(dau_first, 0) AS BIGINT) AS dau_first,
         CAST(coalesce(order_amount, 0) AS DECIMAL(38,2)) AS order_amount
  FROM hourly_dau FULL OUTER JOIN hourly_rev USING (day, hour)
  WHERE day IS NOT NULL AND hour IS NOT NULL
)"""

DAILY_METRICS_BACKFILL_SQL = _METRICS_CTE + """
SELECT * FROM daily"""

HOURLY_METRICS_BACKFILL_SQL = _METRICS_CTE + """
SELECT * FROM hourly"""

DAILY_TOTALS_SQL = _METRICS_CTE + """,
one AS (SELECT * FROM daily WHERE day = '2026-05-07' UNION ALL
        SELECT '2026-05-07', 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM daily WHERE day = '2026-05-07'))
SELECT 1 AS seq, 'dau' AS id, 'Daily active devices' AS name, CAST(dau AS VARCHAR) AS value FROM one
UNION ALL SELECT 2, 'new_mid', 'New devices', CAST(new_mid AS VARCHAR) FROM one
UNION ALL SELECT 3, 'order_amount', 'Order amount', CAST(order_amount AS VARCHAR) FROM one"""

HOURLY_VS_YESTERDAY_SQL = _METRICS_CTE + """
SELECT CASE day WHEN '2026-05-07' THEN 'today' ELSE 'yesterday' END AS day_label, hour,
       CAST(dau_first AS DECIMAL(38,2)) AS value
FROM hourly_dau WHERE day IN ('2026-05-07', '2026-05-06')"""

_REQUEST_CTE = _METRICS_CTE + """,
req_total AS (
  SELECT req_id, """ + strict_date_sql("date_param") + """ AS d
  FROM dash_requests WHERE endpoint = 'realtime-total'
),
req_hour AS (
  SELECT req_id, metric_id, """ + strict_date_sql("date_param") + """ AS d
  FROM dash_requests WHERE endpoint = 'realtime-hour'
),
series AS (
  SELECT 'dau' AS metric, day, hour, CAST(dau_first AS DECIMAL(38,2)) AS value FROM hourly_dau
  UNION ALL
  SELECT 'order_amount', day, hour, CAST(coalesce(order_amount, 0) AS DECIMAL(38,2)) FROM hourly_rev
  WHERE day IS NOT NULL
)"""

DASHBOARD_REQUESTS_TOTALS_SQL = _REQUEST_CTE + """,
valid AS (SELECT r.req_id, coalesce(dd.dau, 0) AS dau, coalesce(dd.new_mid, 0) AS new_mid,
                 CAST(coalesce(dd.order_amount, 0) AS DECIMAL(38,2)) AS order_amount
          FROM req_total r LEFT JOIN daily dd ON dd.day = strftime(r.d, '%Y-%m-%d') WHERE r.d IS NOT NULL)
SELECT req_id, 1 AS seq, 'dau' AS id, CAST(dau AS VARCHAR) AS value FROM valid
UNION ALL SELECT req_id, 2, 'new_mid', CAST(new_mid AS VARCHAR) FROM valid
UNION ALL SELECT req_id, 3, 'order_amount', CAST(order_amount AS VARCHAR) FROM valid
UNION ALL SELECT req_id, 0, 'error', NULL FROM req_total WHERE d IS NULL"""

DASHBOARD_REQUESTS_HOURLY_SQL = _REQUEST_CTE + """,
valid AS (SELECT req_id, metric_id AS metric, d FROM req_hour
          WHERE d IS NOT NULL AND metric_id IN ('dau', 'order_amount'))
SELECT v.req_id, x.day_label, s.hour, s.value
FROM valid v
CROSS JOIN (VALUES ('today', 0), ('yesterday', 1)) AS x(day_label, back)
JOIN series s ON s.metric = v.metric AND s.day = strftime(v.d - CAST(x.back AS INTEGER), '%Y-%m-%d')
UNION ALL
SELECT req_id, 'error', NULL, NULL FROM req_hour
WHERE d IS NULL OR metric_id IS NULL OR metric_id NOT IN ('dau', 'order_amount')"""

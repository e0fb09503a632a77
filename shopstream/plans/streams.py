"""Streaming jobs run over the input tables as files: each function starts its job
on the table folder with ``availableNow`` (process everything present, then stop),
waits for it, and returns the job's result table.

Jobs keep tables and checkpoints under a fresh run folder inside the session's
checkpoint directory unless ``root`` names another shared folder; running again
with the same ``root`` resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import changes, logs, orders, sales
from shopstream.plans import defaults
from shopstream.plans.alerts import ALERT_LOG_SQL, ALERTS_PER_MINUTE_SQL, coupon_alerts
from shopstream.plans.logs import FIRST_STARTUPS_SQL
from shopstream.plans.orders import HEADERS_SQL
from shopstream.plans.sales import SALE_DETAIL_CTE
from shopstream.schemas import EVENT_TOPIC, ORDER_LINE_TOPIC, ORDER_TOPIC, SALE_DETAIL_COLUMNS, STARTUP_TOPIC
from shopstream.sources import tables
from shopstream.storage import run_folder
from shopstream.streaming import jobs
from shopstream.streaming.sinks import AppendLog, KeyedTable, write_text_batch

AVAILABLE_NOW = jobs.AVAILABLE_NOW


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return tables.stream_input(spark, data_dir, name, max_files_per_trigger=max_files)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def topic_read(spark: SparkSession, data_dir: str, root: str | None = None, start: str = tables.BEGINNING) -> DataFrame:
    """Messages of the log intake, from its beginning or, with ``start="end"``, only those that arrive
    after the first start on ``root``."""
    root = root or run_folder(spark, "topic_read")
    stream = tables.stream_from(spark, tables.table_path(data_dir, "app_logs"), tables.TABLE_SCHEMAS["app_logs"], start, root)
    _finish(jobs.start_topic_read(stream, root, AVAILABLE_NOW))
    return jobs.topic_read_table(spark, root)


def log_collect_route(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "log_collect_route")
    _finish(jobs.start_log_collect_route(_stream(spark, data_dir, "app_logs", max_files), root, AVAILABLE_NOW))
    return jobs.routed_logs_table(spark, root)


def topic_fed_jobs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run both feeders, then the four jobs on nothing but the topics, and reconcile them: per topic
    its messages, those without the key that rows are stored under, and the rows of the table it feeds.
    Messages without a key go to ``<root>/keyless`` with their topic."""
    root = root or run_folder(spark, "topic_fed_jobs")
    collected, captured = f"{root}/collector", f"{root}/change_reader"
    _finish(jobs.start_log_collect_route(_stream(spark, data_dir, "app_logs"), collected, AVAILABLE_NOW))
    _finish(jobs.start_order_change_capture(_stream(spark, data_dir, "db_changes"), captured, AVAILABLE_NOW))
    topic = lambda name: jobs.log_topic_stream(spark, collected, name)
    for query in (
        jobs.start_dau_stream(topic(STARTUP_TOPIC), root, AVAILABLE_NOW, parse=logs.parse_messages),
        jobs.start_coupon_alert_stream(topic(EVENT_TOPIC), root, AVAILABLE_NOW, parse=logs.parse_messages),
        jobs.start_order_stream(jobs.order_topic_stream(spark, captured), root, AVAILABLE_NOW, rows=orders.message_rows),
        jobs.start_sale_detail_stream(jobs.order_topic_stream(spark, captured), lambda: tables.user_info(spark, data_dir), root,
                                      AVAILABLE_NOW, rows=orders.message_rows),
    ):
        _finish(query)
    tables_fed = {
        STARTUP_TOPIC: jobs.dau_table(spark, root), EVENT_TOPIC: jobs.stored_alerts_table(spark, root),
        ORDER_TOPIC: jobs.order_stream_table(spark, root), ORDER_LINE_TOPIC: jobs.sale_stream_table(spark, root),
    }
    counts = [df.agg(F.count("*").alias("stored")).select(F.lit(name).alias("topic"), "stored") for name, df in tables_fed.items()]
    stored = reduce(DataFrame.unionByName, counts)
    return _reconciled(jobs.routed_logs_table(spark, collected), jobs.order_messages_table(spark, captured), stored, f"{root}/keyless")


def _reconciled(log_messages: DataFrame, order_messages: DataFrame, stored: DataFrame, keyless_path: str) -> DataFrame:
    no_device = logs.parse_messages(log_messages).select("topic", F.col("body").alias("value"), F.col("reason").isNotNull().alias("keyless"))
    no_id = order_messages.select("topic", "value", F.from_json("value", "map<string,string>")["id"].isNull().alias("keyless"))
    messages = no_device.unionByName(no_id)
    messages.where("keyless").select("topic", "value").write.mode("overwrite").partitionBy("topic").parquet(keyless_path)
    counted = messages.groupBy("topic").agg(F.count("*").alias("messages"), F.count_if("keyless").alias("keyless"))
    return stored.join(counted, "topic", "left").select("topic", F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("keyless", F.lit(0)).alias("keyless"), "stored")


def raw_log_archive(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every stamped log once as a line of text in daily folders, and return the
    archived ``(dt, log_seq, line)`` rows."""
    path = out_path or run_folder(spark, "raw_log_archive")
    lines = logs.archive_lines(logs.parse_logs(tables.app_logs(spark, data_dir)))
    write_text_batch(lines.select("dt", "line"), path, "dt", 0)
    return lines


def dau_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "dau_stream")
    _finish(jobs.start_dau_stream(_stream(spark, data_dir, "app_logs"), root, AVAILABLE_NOW))
    return jobs.dau_table(spark, root)


def order_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "order_stream")
    _finish(jobs.start_order_stream(_stream(spark, data_dir, "db_changes"), root, AVAILABLE_NOW))
    return jobs.order_stream_table(spark, root)


def order_change_capture(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "order_change_capture")
    _finish(jobs.start_order_change_capture(_stream(spark, data_dir, "db_changes"), root, AVAILABLE_NOW))
    return jobs.order_messages_table(spark, root)


def sale_detail_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                       as_of: str = defaults.AS_OF) -> DataFrame:
    root = root or run_folder(spark, "sale_detail_stream")
    q = jobs.start_sale_detail_stream(
        _stream(spark, data_dir, "db_changes"), lambda: tables.user_info(spark, data_dir), root,
        AVAILABLE_NOW, as_of=as_of)
    _finish(q)
    return jobs.sale_stream_table(spark, root).select("id", *SALE_DETAIL_COLUMNS)


def sale_detail_by_arrival_batches(spark: SparkSession, data_dir: str, root: str | None = None, batch_s: int = 3,
                                   ttl: int = sales.DEFAULT_TTL_SECONDS, as_of: str = defaults.AS_OF) -> DataFrame:
    """Sale details where everything that arrives within one batch of ``batch_s`` seconds counts as
    arriving at its start.  ``order_batch`` and ``line_batch`` number the batches of a pair."""
    root = root or run_folder(spark, "sale_detail_by_arrival_batches")
    _finish(jobs.start_sale_detail_stream(_stream(spark, data_dir, "db_changes"), lambda: tables.user_info(spark, data_dir), root,
                                          AVAILABLE_NOW, ttl_seconds=ttl, as_of=as_of, batch_seconds=batch_s))
    number = lambda arrival: F.expr(f"{arrival} div {batch_s * 1_000_000}")
    return jobs.sale_stream_table(spark, root).select(
        *SALE_DETAIL_COLUMNS, number("order_arrival").alias("order_batch"), number("line_arrival").alias("line_batch"))


def coupon_alert_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        lateness: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "coupon_alert_stream")
    _finish(jobs.start_coupon_alert_stream(_stream(spark, data_dir, "app_logs"), root, AVAILABLE_NOW, lateness))
    return jobs.stored_alerts_table(spark, root)


FACT_COLUMNS = ("id", "create_date", "create_hour", "user_id", "total_amount", "change_seq")


def fact_table(root: str) -> KeyedTable:
    return KeyedTable(root, ("id",), (F.col("change_seq").desc(), F.col("row_index").desc()), "create_date")


def fact_upsert(spark: SparkSession, data_dir: str, root: str | None = None, batch_minutes: int = 60) -> DataFrame:
    """Load cleaned orders into the keyed fact table in arrival-time batches of
    ``batch_minutes`` (all batches in one distributed write), then read the table: the
    row with the largest ``(change_seq, row_index)`` per id."""
    root = root or run_folder(spark, "fact_upsert")
    rows = orders.clean_orders(orders.order_headers(tables.db_changes(spark, data_dir))).where(F.col("id").isNotNull())
    batched = rows.select(*FACT_COLUMNS, "row_index", F.floor(
        F.unix_seconds("arrival_ts") / F.lit(60 * batch_minutes)).cast("long").alias("batch_id"))
    table = fact_table(root)
    table.write_batches(batched)
    schema = batched.drop("batch_id").schema
    return table.read(spark, schema).select(*FACT_COLUMNS)


def document_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the alerting device-windows to the alert log as one batch and read the log."""
    root = root or run_folder(spark, "alert_log")
    rows = coupon_alerts(spark, data_dir).select("mid", "ts", "uids", "itemIds", "events")
    log = AppendLog(root)
    log.write_batch(rows, 0)
    return log.read(spark, rows.schema)


def batch_preview(spark: SparkSession, data_dir: str, root: str | None = None, n: int = 20) -> DataFrame:
    """Preview the first ``n`` order-insert messages of each micro-batch of the change
    stream, printing them and keeping them in a preview log."""
    root = root or run_folder(spark, "batch_preview")
    stream = changes.order_change_messages(_stream(spark, data_dir, "db_changes"), dedup=False)
    _finish(jobs.start_batch_preview(stream, root, n, AVAILABLE_NOW))
    like = changes.order_change_messages(tables.db_changes(spark, data_dir))
    return jobs.preview_table(spark, root, like.schema)



# DuckDB statements that state the final tables of the streaming jobs, over the input
# tables registered as views under their own names: each equals its batch result.

TOPIC_READ_SQL = """
SELECT log_seq, recv_ts, body AS value FROM app_logs"""

DAU_STREAM_SQL = FIRST_STARTUPS_SQL

ORDER_STREAM_SQL = "WITH " + HEADERS_SQL + """
SELECT * EXCLUDE (change_seq, row_index, arrival_ts) FROM order_table"""

FACT_UPSERT_SQL = "WITH " + HEADERS_SQL + """
SELECT id, create_date, create_hour, user_id, total_amount, change_seq FROM order_table"""

SALE_DETAIL_STREAM_SQL = "WITH " + SALE_DETAIL_CTE + """
SELECT order_id || '_' || order_detail_id AS id, * EXCLUDE (birthday) FROM sale"""

COUPON_ALERT_STREAM_SQL = ALERTS_PER_MINUTE_SQL

DOCUMENT_APPEND_SQL = ALERT_LOG_SQL

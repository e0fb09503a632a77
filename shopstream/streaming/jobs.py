"""The shop's streaming jobs.

Each ``start_*`` function takes a streaming DataFrame of the raw input, a folder for
the job's tables and checkpoints, and a trigger; it starts the query and returns
it.  The matching ``*_table`` function reads the job's result table.  Triggers are
``"3 seconds"``-style processing-time intervals, or ``"available_now"`` to process
what is there and stop (backfills and tests).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopstream.functions import json as js
from shopstream.functions.time import day_of
from shopstream.schemas import (
    B, CLAIM_EVENTS, DAU_TABLE, I, L, ORDER_FACTS, S, SALE_TABLE, STRINGS, T, WAITING_LINES, WAITING_ORDERS, struct_of,
)
from shopstream.sources import tables
from shopstream.operators import activity, alerts, changes, logs, orders, sales, users
from shopstream.streaming.sinks import AppendLog, KeyedTable, SeenKeys, preview, read_parquet_or_empty, write_text_batch
from shopstream.streaming.stored import RUN, StoredTable

ParsedLogs = Callable[..., DataFrame]

DEFAULT_TRIGGER = "3 seconds"
AVAILABLE_NOW = "available_now"
#: Micro-batches after which a job merges what it has written into its table.
COMPACT_EVERY = 200


def _start(df: DataFrame, root: str, name: str, process: Callable[[DataFrame, int], None],
           trigger: str, output_mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", os.path.join(root, "_checkpoints", name))
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


# --- log intake ---------------------------------------------------------------------

MESSAGES = struct_of(("log_seq", L), ("recv_ts", T), ("value", S))


def start_topic_read(log_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Copy the intake as transport messages ``(log_seq, recv_ts, value)`` into a Parquet
    file sink.  The sink's commit log and the checkpointed offsets make every row land
    exactly once; a restart resumes after the last committed batch."""
    out = log_stream.select("log_seq", "recv_ts", F.col("body").alias("value"))
    writer = (out.writeStream.format("parquet").option("path", os.path.join(root, "messages"))
              .option("checkpointLocation", os.path.join(root, "_checkpoints", "topic_read")))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def topic_read_table(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_or_empty(spark, MESSAGES, os.path.join(root, "messages"))


ROUTED = struct_of(("log_seq", L), ("dt", S), ("value", S), ("topic", S))
PUBLISHED = struct_of(*((f.name, f.dataType) for f in ROUTED.fields), ("batch_id", L))
REJECTS = struct_of(("log_seq", L), ("reason", S), ("body", S))


def start_log_collect_route(log_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Collector job: drop redelivered copies (same ``log_seq``, however late), stamp each log with its receive time, archive it as a line of
    text in daily folders, publish it to its topic's folder, and quarantine bodies
    that are not JSON objects."""
    seen = SeenKeys(os.path.join(root, "seen"), "log_seq", "recv_ts")
    topics = os.path.join(root, "topics")
    archive = os.path.join(root, "archive")
    rejects = AppendLog(os.path.join(root, "rejects"))

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_logs(seen.first_seen(batch, batch_id))
        stamped = parsed.where(F.col("obj").isNotNull()).select(
            "log_seq", "topic", day_of(F.col("ts")).alias("dt"),
            js.with_field(F.col("obj"), "ts", F.col("ts")).alias("value"),
        )
        (stamped.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("topic", "batch_id").parquet(topics))
        # The archive is copied from what was published, so no parsed log is held in memory or on a local disk.
        published = read_parquet_or_empty(batch.sparkSession, PUBLISHED, topics).where(F.col("batch_id") == int(batch_id))
        write_text_batch(published.select("dt", "value"), archive, "dt", batch_id)
        unparseable = logs.parse_logs(batch).where(F.col("reason") == logs.UNPARSEABLE).select("log_seq", "recv_ts", "reason", "body")
        rejects.write_batch(seen.unseen(unparseable, batch_id).select("log_seq", "reason", "body"), batch_id)

    return _start(log_stream, root, "log_collect_route", process, trigger)


def log_topic_stream(spark: SparkSession, feeder_root: str, topic: str, start: str = tables.BEGINNING, job_root: str | None = None) -> DataFrame:
    """Messages that the collector at ``feeder_root`` publishes to one topic, for ``logs.parse_messages``."""
    path = os.path.join(feeder_root, "topics")
    return tables.stream_from(spark, path, ROUTED, start, job_root).where(F.col("topic") == topic)


def routed_logs_table(spark: SparkSession, root: str) -> DataFrame:
    """``(log_seq, topic, dt, value)`` of everything published to the two topics."""
    return read_parquet_or_empty(spark, ROUTED, os.path.join(root, "topics")).select("log_seq", "topic", "dt", "value")


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    """``(dt, line)`` of the text archive."""
    return spark.read.text(os.path.join(root, "archive")).select(
        F.col("dt").cast("string").alias("dt"), F.col("value").alias("line"))


def rejects_table(spark: SparkSession, root: str) -> DataFrame:
    return AppendLog(os.path.join(root, "rejects")).read(spark, REJECTS)


# --- daily active devices -------------------------------------------------------------

def _start_upserts(stream: DataFrame, table: StoredTable, rows: Callable[[DataFrame], DataFrame], root: str, name: str,
                   trigger: str, run: int, compact_every: int) -> StreamingQuery:
    """Upsert ``rows`` of every micro-batch into ``table``.  A new ``run`` has a checkpoint of its own,
    so it may read other input than the run before, and its batches count as later ones."""
    def process(batch: DataFrame, batch_id: int) -> None:
        number = run * RUN + batch_id
        table.write_batch(rows(batch), number)
        if (batch_id + 1) % compact_every == 0:
            table.compact(batch.sparkSession, number)

    return _start(stream, root, f"{name}-{run}" if run else name, process, trigger)


def dau_stored_table(root: str) -> StoredTable:
    """Devices by day, each with its first start-up."""
    return StoredTable(os.path.join(root, "dau"), DAU_TABLE, ("mid", "logDate"), (F.col("ts").asc(), F.col("log_seq").asc()), "logDate")


def start_dau_stream(log_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER, tz: str = "UTC",
                     run: int = 0, compact_every: int = COMPACT_EVERY, parse: ParsedLogs = logs.parse_logs) -> StreamingQuery:
    """DAU job: each micro-batch's first start-up per device and day is upserted into the
    DAU table (partitioned by day), where the earliest start-up per key wins.  A late
    start-up with an earlier ``ts`` therefore replaces the kept row, and no start-up is
    dropped as late: the table, not streaming state, remembers what was seen.

    The stream holds raw logs or, with ``parse=logs.parse_messages``, those of the start-up topic."""
    firsts = lambda batch: activity.first_startups(logs.startup_rows(parse(batch, tz)))
    return _start_upserts(log_stream, dau_stored_table(root), firsts, root, "dau_stream", trigger, run, compact_every)


def dau_table(spark: SparkSession, root: str, **read) -> DataFrame:
    return dau_stored_table(root).read(spark, **read).select(*activity.FIRST_STARTUP_COLUMNS)


# --- orders ---------------------------------------------------------------------------

def order_stored_table(root: str) -> StoredTable:
    """Orders by creation day, each as inserted last."""
    return StoredTable(os.path.join(root, "orders"), ORDER_FACTS, ("id",), (F.col("change_seq").desc(), F.col("row_index").desc()), "create_date")


def order_rows(change_batch: DataFrame, rows: orders.InsertedRows = orders.inserted_rows) -> DataFrame:
    """What the order table stores of a batch of changes."""
    return orders.clean_orders(orders.order_headers(change_batch, dedup=False, rows=rows)).where(F.col("id").isNotNull())


def start_order_stream(change_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER, run: int = 0,
                       compact_every: int = COMPACT_EVERY, rows: orders.InsertedRows = orders.inserted_rows) -> StreamingQuery:
    """Order job: inserted orders, cleaned and masked, upserted by id into the order table
    partitioned by creation day; the latest insert of an id wins, updates are ignored.

    The stream holds change entries or, with ``rows=orders.message_rows``, the order topic."""
    return _start_upserts(change_stream, order_stored_table(root), lambda batch: order_rows(batch, rows), root, "order_stream", trigger, run, compact_every)


def order_stream_table(spark: SparkSession, root: str, **read) -> DataFrame:
    return orders.order_table_columns(order_stored_table(root).read(spark, **read))


MESSAGES_OUT = struct_of(("change_seq", L), ("row_index", I), ("arrival_ts", T), ("value", S), ("topic", S), ("batch_id", L))


def start_order_change_capture(change_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Change reader job: redelivered entries are dropped, however late, and each inserted order or order-line row is published as one flat
    JSON message to its topic's folder."""
    seen = SeenKeys(os.path.join(root, "seen"), "change_seq", "arrival_ts")
    out = os.path.join(root, "topics")

    def process(batch: DataFrame, batch_id: int) -> None:
        messages = changes.order_change_messages(seen.first_seen(batch, batch_id), dedup=False)
        (messages.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "batch_id").parquet(out))

    return _start(change_stream, root, "order_change_capture", process, trigger)


def order_topic_stream(spark: SparkSession, feeder_root: str, start: str = tables.BEGINNING, job_root: str | None = None) -> DataFrame:
    """Messages that the change reader at ``feeder_root`` publishes, for ``orders.message_rows``."""
    return tables.stream_from(spark, os.path.join(feeder_root, "topics"), MESSAGES_OUT, start, job_root)


def order_messages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_or_empty(spark, MESSAGES_OUT, os.path.join(root, "topics")).select(
        "topic", "change_seq", "row_index", "arrival_ts", "value")


# --- sale details ---------------------------------------------------------------------

ORDER_VERSION, LINE_VERSION = ("o_seq", "o_idx"), ("l_seq", "l_idx")
#: Length of the slots of arrival time in which both sides are stored.  A micro-batch mostly reads one of
#: them; shorter slots would mean many small files.
SLOT_SECONDS = 6 * 3600
_latest = lambda version: tuple(F.col(c).desc() for c in version)


def sale_sides(root: str) -> tuple[StoredTable, StoredTable]:
    """The orders and order lines that wait for each other, by slot of arrival time."""
    return (StoredTable(os.path.join(root, "sale_orders"), WAITING_ORDERS, ("order_id",), _latest(ORDER_VERSION), "slot"),
            StoredTable(os.path.join(root, "sale_lines"), WAITING_LINES, ("order_detail_id",), _latest(LINE_VERSION), "slot"))


def sale_stored_table(root: str) -> StoredTable:
    return StoredTable(os.path.join(root, "sale_detail"), SALE_TABLE, ("id",), _latest((*ORDER_VERSION, *LINE_VERSION)), "dt")


def sale_rows(pairs: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """What the sale-detail table stores of paired orders and lines."""
    detail = sales.sale_detail(sales.enrich_users(pairs, accounts), as_of, keep=(*ORDER_VERSION, *LINE_VERSION, "order_arrival", "line_arrival"))
    return detail.withColumn("id", F.concat_ws("_", "order_id", "order_detail_id"))


def _slot(arrival: Column) -> Column:
    return F.floor(arrival / (SLOT_SECONDS * 1_000_000))


def _waiting(changes_batch: DataFrame, rows: orders.InsertedRows, batch_seconds: int | None) -> tuple[DataFrame, DataFrame]:
    """Inserted orders and lines with their time of arrival in microseconds, and its slot."""
    arrival = F.unix_micros("arrival_ts")
    if batch_seconds:
        arrival = F.floor(F.unix_seconds("arrival_ts") / batch_seconds) * batch_seconds * 1_000_000
    slot = _slot(F.col("arrival")).cast("string")
    new_orders = orders.clean_orders(orders.order_headers(changes_batch, dedup=False, rows=rows)).where("id is not null")
    new_lines = orders.order_lines(changes_batch, dedup=False, rows=rows).where("id is not null")
    return (
        new_orders.withColumnsRenamed({"id": "order_id", "change_seq": "o_seq", "row_index": "o_idx"}).withColumn("arrival", arrival).withColumn("slot", slot),
        new_lines.withColumnsRenamed({"id": "order_detail_id", "change_seq": "l_seq", "row_index": "l_idx"}).withColumn("arrival", arrival).withColumn("slot", slot),
    )


def start_sale_detail_stream(change_stream: DataFrame, read_users: Callable[[], DataFrame], root: str,
                             trigger: str = DEFAULT_TRIGGER, ttl_seconds: int = sales.DEFAULT_TTL_SECONDS,
                             as_of: str = users.DEFAULT_AS_OF, rows: orders.InsertedRows = orders.inserted_rows,
                             batch_seconds: int | None = None, run: int = 0, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Sale-detail job: pairs order and line inserts that arrive at most ``ttl_seconds`` apart, either
    side first, enriches them with users and upserts them by ``order_id_lineid``.

    Both sides are stored in slots of arrival time.  A micro-batch is joined only with slots that its
    rows' partners can lie in, so rows expire by not being read any more, and nothing is held in memory.
    However late a row comes, it finds its partners.  The user table (``read_users``) is read anew for
    every batch.  ``batch_seconds`` rounds arrival times down to the start of such a batch."""
    order_side, line_side = sale_sides(root)
    table = sale_stored_table(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, run * RUN + batch_id
        sides = (order_side, line_side)
        for side, new in zip(sides, _waiting(batch, rows, batch_seconds)):
            side.write_batch(new, number)
        fresh = [side.read_batch(spark, number) for side in sides]
        reach = F.sequence(_slot(F.col("arrival") - ttl_seconds * 1_000_000), _slot(F.col("arrival") + ttl_seconds * 1_000_000))
        slots = fresh[0].select("arrival").union(fresh[1].select("arrival")).select(F.explode(reach).alias("slot")).distinct()
        near = {str(r.slot) for r in slots.collect()}
        near_orders, near_lines = (side.read(spark, near) for side in sides)
        pairs = sales.waiting_pairs(near_orders.join(fresh[0].select("order_id").distinct(), "order_id", "left_semi"), near_lines, ttl_seconds).unionByName(
            sales.waiting_pairs(near_orders, near_lines.join(fresh[1].select("order_detail_id").distinct(), "order_detail_id", "left_semi"), ttl_seconds))
        table.write_batch(sale_rows(pairs, users.user_dimension(read_users()), as_of), number)
        if (batch_id + 1) % compact_every == 0:
            for stored in (*sides, table):
                stored.compact(spark, number)

    return _start(change_stream, root, f"sale_detail_stream-{run}" if run else "sale_detail_stream", process, trigger)


def sale_stream_table(spark: SparkSession, root: str, **read) -> DataFrame:
    """The stored sale details.  An order or line that was inserted again since is only paired as it
    was inserted last, so pairs of earlier inserts are left out."""
    order_side, line_side = sale_sides(root)
    rows = sale_stored_table(root).read(spark, **read)
    current_orders = order_side.read(spark).select("order_id", *ORDER_VERSION)
    current_lines = line_side.read(spark).select("order_detail_id", *LINE_VERSION)
    return rows.join(current_orders, ["order_id", *ORDER_VERSION], "left_semi").join(
        current_lines, ["order_detail_id", *LINE_VERSION], "left_semi").select(SALE_TABLE.names)


# --- coupon alerts --------------------------------------------------------------------

def window_status_table(root: str) -> KeyedTable:
    return KeyedTable(os.path.join(root, "window_status"), ("mid", "ts"), (F.col("batch_id").desc(),))


def alert_events_table(root: str) -> StoredTable:
    """The events that alerts are found in, by slot of event time.  Copies of an event count once."""
    return StoredTable(os.path.join(root, "alert_events"), CLAIM_EVENTS, tuple(CLAIM_EVENTS.names), (F.col("log_seq").asc(),), "slot")


def _open_since(clock: AppendLog, spark: SparkSession, batch_id: int, lateness: str) -> int | None:
    """Windows that end by this time (epoch milliseconds) are closed: ``lateness`` before the newest event
    of all earlier batches."""
    earlier = clock.read(spark, struct_of(("batch", L), ("newest", T))).where(F.col("batch") < batch_id)
    return earlier.agg(F.unix_millis(F.max("newest") - F.expr(f"INTERVAL {lateness}"))).first()[0]


def start_coupon_alert_stream(log_stream: DataFrame, root: str, trigger: str = DEFAULT_TRIGGER,
                              lateness: str | None = None, min_accounts: int = alerts.MIN_ACCOUNTS,
                              window_ms: int = alerts.WINDOW_MS, slide_ms: int = alerts.SLIDE_MS,
                              parse: ParsedLogs = logs.parse_logs, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Coupon-abuse job on event time (the stamped receive time).

    Events are stored once, in slots of event time, and nothing is held in memory.  A micro-batch reads
    the slots around its events and derives the windows that it changes.  Windows that reach
    ``min_accounts`` are recorded per ``(mid, window end)``, the latest batch winning, so a late click can
    still veto a window.  Alerts are read as the latest alerting window per device and minute, and every
    alerting window also goes to an append-only alert log.

    Without a ``lateness`` no event is too late.  With one (``"10 minutes"``), windows that ended that long
    before the newest event of earlier batches stay as they are."""
    events, status = alert_events_table(root), window_status_table(root)
    alert_log, clock = AppendLog(os.path.join(root, "alert_log")), AppendLog(os.path.join(root, "alert_clock"))
    slot = lambda ts: F.floor(ts / (SLOT_SECONDS * 1000))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = logs.event_rows(parse(batch)).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
        events.write_batch(rows.withColumn("slot", slot(F.col("ts")).cast("string")), batch_id)
        new = events.read_batch(spark, batch_id)
        reach = F.sequence(slot(F.col("ts") - window_ms), slot(F.col("ts") + window_ms))
        near = {str(r.slot) for r in new.select(F.explode(reach).alias("slot")).distinct().collect()}
        changed = alerts.changed_windows(new, events.read(spark, near, as_of=batch_id - 1), min_accounts, window_ms, slide_ms)
        if lateness:
            since = _open_since(clock, spark, batch_id, lateness)
            changed = changed if since is None else changed.where(F.col("ts") > since)
            clock.write_batch(new.agg(F.timestamp_millis(F.max("ts")).alias("newest")).select(F.lit(batch_id).cast("long").alias("batch"), "newest"), batch_id)
        status.write_batch(changed, batch_id)
        written = status.read_batch(spark, WINDOW_STATUS, batch_id)
        alert_log.write_batch(written.where("alerting").select("mid", "ts", "uids", "itemIds", "events"), batch_id)
        if (batch_id + 1) % compact_every == 0:
            events.compact(spark, batch_id)

    return _start(log_stream, root, "coupon_alert_stream", process, trigger)


WINDOW_STATUS = struct_of(("mid", S), ("ts", L), ("window_end", T), ("uids", STRINGS), ("itemIds", STRINGS),
    ("events", STRINGS), ("alerting", B))


def stored_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """``(id, mid, uids, itemIds, events, ts)``: one alert per device and minute."""
    windows = window_status_table(root).read(spark, WINDOW_STATUS).where(F.col("alerting"))
    return alerts.alerts_per_minute(windows)


def alert_log_table(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType([f for f in WINDOW_STATUS.fields if f.name in ("mid", "ts", "uids", "itemIds", "events")])
    return AppendLog(os.path.join(root, "alert_log")).read(spark, schema)


# --- inspection -----------------------------------------------------------------------

def start_batch_preview(stream: DataFrame, root: str, n: int = 1000, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Print the first ``n`` rows of each micro-batch and keep them in a preview log."""
    log = AppendLog(os.path.join(root, "preview"))

    def process(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(n).persist()
        preview(head, n)
        log.write_batch(head, batch_id)
        head.unpersist()

    return _start(stream, root, "batch_preview", process, trigger)


def preview_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return AppendLog(os.path.join(root, "preview")).read(spark, schema)

"""Streaming jobs: over several micro-batches they end where the batch plans are, and a
restart or a replayed batch changes nothing."""

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators import activity, alerts, changes, logs, orders, sales, users
from shopstream.plans import streams
from shopstream.sources import tables
from shopstream.streaming import jobs
from shopstream.streaming.sinks import KeyedTable

from helpers import app_logs, db_changes, image
from helpers import users as user_rows
from oracle import multiset

PIECES = 4


@pytest.fixture(scope="module")
def split_dir(spark, odd_dir):
    """Small tables with the two streamed inputs cut into several files as their rows lie, out of
    time order, so that a stream reads them as several micro-batches with late rows."""
    out = tempfile.mkdtemp(prefix="shopstream-split-")
    for name in ("app_logs", "db_changes"):
        # A window over the whole (small) test table numbers the pieces in row order.
        df = tables.read_table(spark, odd_dir, name).withColumn("_row", F.monotonically_increasing_id()).withColumn(
            "_piece", F.ntile(PIECES).over(Window.orderBy("_row"))).drop("_row").persist()
        for piece in range(1, PIECES + 1):
            # Separate, successive writes: the file source takes files in the order written.
            (df.where(F.col("_piece") == piece).drop("_piece").coalesce(1)
             .write.mode("append").parquet(os.path.join(out, f"{name}.parquet")))
            time.sleep(1.1)
        df.unpersist()
    for name in ("user_info", "dash_requests"):
        tables.read_table(spark, odd_dir, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def run(start, stream, root):
    q = start(stream, root, jobs.AVAILABLE_NOW)
    q.awaitTermination()
    assert q.exception() is None
    return q


def same(a, b):
    return multiset(a.collect()) == multiset(b.select(*a.columns).collect())


def test_dau_stream_equals_batch_and_restarts(spark, split_dir):
    root = tempfile.mkdtemp(prefix="dau-")
    stream = tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1)
    q = run(jobs.start_dau_stream, stream, root)
    assert len(q.recentProgress) >= PIECES
    batch = activity.first_startups(logs.startup_rows(logs.parse_logs(tables.app_logs(spark, split_dir))))
    table = jobs.dau_table(spark, root)
    assert same(batch, table)
    # A restart on the same checkpoint finds nothing new and changes nothing.
    run(jobs.start_dau_stream, tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1), root)
    assert same(batch, jobs.dau_table(spark, root))


def test_order_stream_equals_batch(spark, split_dir):
    root = tempfile.mkdtemp(prefix="orders-")
    run(jobs.start_order_stream, tables.stream_input(spark, split_dir, "db_changes", max_files_per_trigger=1), root)
    cleaned = orders.clean_orders(orders.order_headers(tables.db_changes(spark, split_dir)))
    batch = orders.order_table_columns(orders.order_table(cleaned))
    assert same(batch, jobs.order_stream_table(spark, root))


def test_sale_detail_stream_equals_batch(spark, split_dir):
    root = tempfile.mkdtemp(prefix="sales-")
    stream = tables.stream_input(spark, split_dir, "db_changes", max_files_per_trigger=1)
    q = jobs.start_sale_detail_stream(stream, lambda: tables.user_info(spark, split_dir), root, jobs.AVAILABLE_NOW)
    q.awaitTermination()
    ch = tables.db_changes(spark, split_dir)
    batch = sales.build_sale_detail(orders.clean_orders(orders.order_headers(ch)), orders.order_lines(ch),
                                    users.user_dimension(tables.user_info(spark, split_dir)))
    table = jobs.sale_stream_table(spark, root)
    assert same(batch, table)
    assert table.where(F.col("id") != F.concat_ws("_", "order_id", "order_detail_id")).count() == 0


def test_an_order_inserted_again_loses_its_old_pairs(spark):
    """Order 1 comes again 50 minutes after its line: too late for line a, in time for line b."""
    def order(seq, minute, order_id="1"):
        return (seq, minute * 60, "order_info", "INSERT", [image(id=order_id, user_id="7", create_time="2020-07-15 08:00:00")])

    def line(seq, minute, line_id, order_id="1"):
        return (seq, minute * 60, "order_detail", "INSERT", [image(id=line_id, order_id=order_id, order_price="2.50")])

    pieces = [[order(1, 0), line(2, 1, "a")], [order(5, 51), order(6, 51, "2")], [line(3, 70, "b"), line(4, 81.01, "c", "2"), line(7, 21, "d", "2")]]
    intake, root = tempfile.mkdtemp(prefix="again-"), tempfile.mkdtemp(prefix="again-sales-")
    people = user_rows(spark, [(7, "F", "1", "1990-01-01")])
    for k, piece in enumerate(pieces):
        db_changes(spark, piece).coalesce(1).write.mode("append").parquet(intake)
        stream = tables.stream_table(spark, intake, tables.TABLE_SCHEMAS["db_changes"])
        jobs.start_sale_detail_stream(stream, lambda: people, root, jobs.AVAILABLE_NOW, compact_every=k + 1).awaitTermination()
        found = {r.id for r in jobs.sale_stream_table(spark, root).collect()}
        assert found == [{"1_a"}, set(), {"1_b", "2_d"}][k]
    changes = db_changes(spark, [row for piece in pieces for row in piece])
    batch = sales.build_sale_detail(orders.clean_orders(orders.order_headers(changes)), orders.order_lines(changes), users.user_dimension(people))
    assert same(batch, jobs.sale_stream_table(spark, root))


def test_a_reader_can_start_at_the_end_of_a_topic(spark):
    intake, root = tempfile.mkdtemp(prefix="end-"), tempfile.mkdtemp(prefix="end-job-")
    found = []
    for seq in range(3):
        app_logs(spark, [(seq, seq, {"mid": "m"})]).coalesce(1).write.mode("append").parquet(intake)
        stream = tables.stream_from(spark, intake, tables.TABLE_SCHEMAS["app_logs"], tables.END, root)
        run(jobs.start_topic_read, stream, root)
        found.append(sorted(r.log_seq for r in jobs.topic_read_table(spark, root).collect()))
        time.sleep(0.1)
    assert found == [[], [1], [1, 2]]


def test_jobs_fed_by_topics_store_what_jobs_on_raw_input_do(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="topics-")
    found = {r.topic: r for r in streams.topic_fed_jobs(spark, odd_dir, root).collect()}
    parsed = logs.parse_logs(tables.app_logs(spark, odd_dir))
    assert same(activity.first_startups(logs.startup_rows(parsed)), jobs.dau_table(spark, root))
    assert same(alerts.alerts_per_minute(alerts.coupon_alerts(logs.event_rows(parsed))), jobs.stored_alerts_table(spark, root))
    ch = tables.db_changes(spark, odd_dir)
    assert same(orders.order_table_columns(orders.order_table(orders.clean_orders(orders.order_headers(ch)))), jobs.order_stream_table(spark, root))
    batch = sales.build_sale_detail(orders.clean_orders(orders.order_headers(ch)), orders.order_lines(ch), users.user_dimension(tables.user_info(spark, odd_dir)))
    assert same(batch, jobs.sale_stream_table(spark, root))
    assert found["topic_order_detail"].stored == batch.count()
    routed = {r.topic: r["count"] for r in logs.route_logs(parsed).groupBy("topic").count().collect()}
    assert {t: found[t].messages for t in routed} == routed
    assert spark.read.parquet(f"{root}/keyless").count() == sum(r.keyless for r in found.values())


def test_coupon_alert_stream_equals_batch(spark, split_dir):
    root = tempfile.mkdtemp(prefix="alerts-")
    run(jobs.start_coupon_alert_stream, tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1),
        root)
    ev = logs.event_rows(logs.parse_logs(tables.app_logs(spark, split_dir)))
    batch = alerts.alerts_per_minute(alerts.coupon_alerts(ev))
    assert same(batch, jobs.stored_alerts_table(spark, root))


def test_alerts_follow_late_events_and_hold_no_state(spark):
    """Made-up claims of four accounts in the first batch; a late click in the third vetoes their windows."""
    claims = [(i, i * 10, {"logType": "event", "mid": "d", "uid": f"u{i}", "eventId": "coupon", "itemId": 1}) for i in range(4)]
    later = [(8, 7200, {"logType": "event", "mid": "e", "uid": "u1", "eventId": "search"})]
    click = [(9, 15, {"logType": "event", "mid": "d", "uid": "u9", "eventId": "clickItem"})]
    intake, found = tempfile.mkdtemp(prefix="late-"), {None: [], "10 minutes": []}
    roots = {lateness: tempfile.mkdtemp(prefix="late-alerts-") for lateness in found}
    for piece in (claims, later, click):
        app_logs(spark, piece).coalesce(1).write.mode("append").parquet(intake)
        for lateness, root in roots.items():
            stream = tables.stream_table(spark, intake, tables.TABLE_SCHEMAS["app_logs"])
            query = jobs.start_coupon_alert_stream(stream, root, jobs.AVAILABLE_NOW, lateness, compact_every=2)
            query.awaitTermination()
            assert not any(p.stateOperators for p in query.recentProgress)
            found[lateness].append(jobs.stored_alerts_table(spark, root).count())
    assert found == {None: [6, 6, 0], "10 minutes": [6, 6, 6]}
    assert jobs.alert_log_table(spark, roots[None]).count() == 45


def test_log_collect_route_equals_batch(spark, split_dir):
    root = tempfile.mkdtemp(prefix="collect-")
    run(jobs.start_log_collect_route, tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1),
        root)
    parsed = logs.parse_logs(tables.app_logs(spark, split_dir))
    routed = jobs.routed_logs_table(spark, root)
    assert routed.count() == routed.select("log_seq").distinct().count()
    assert multiset(routed.select("log_seq", "topic").collect()) == multiset(logs.route_logs(parsed).collect())
    stamped = {r.log_seq: json.loads(r.value) for r in logs.stamp_logs(parsed).collect()}
    assert {r.log_seq: json.loads(r.value) for r in routed.collect()} == stamped
    archived = jobs.archive_table(spark, root)
    assert archived.count() == logs.archive_lines(parsed).count()
    assert sorted(json.dumps(json.loads(r.line), sort_keys=True) for r in archived.collect()) == \
        sorted(json.dumps(v, sort_keys=True) for v in stamped.values())
    rejects = jobs.rejects_table(spark, root)
    assert {r.reason for r in rejects.collect()} <= {"unparseable"}


def test_log_archive_takes_less_room_than_its_lines(spark, tmp_path):
    """Made-up clicks, one of them delivered twice, and a body that is cut off."""
    click = {"logType": "event", "mid": "d1", "uid": "u1", "os": "android", "area": "x", "eventId": "clickItem", "itemId": 1}
    rows = [*((i, i, click) for i in range(2000)), (7, 7, click), (5000, 9, '{"mid": "d')]
    app_logs(spark, rows).coalesce(2).write.parquet(str(tmp_path / "app_logs.parquet"))
    run(jobs.start_log_collect_route, tables.stream_input(spark, str(tmp_path), "app_logs"), str(tmp_path / "job"))
    lines = [r.line for r in jobs.archive_table(spark, str(tmp_path / "job")).collect()]
    assert len(lines) == 2000
    files = [f for f in (tmp_path / "job" / "archive").rglob("part-*") if f.is_file()]
    assert sum(f.stat().st_size for f in files) < sum(map(len, lines)) / 3
    assert [tuple(r) for r in jobs.rejects_table(spark, str(tmp_path / "job")).collect()] == [(5000, "unparseable", '{"mid": "d')]


def test_replayed_batches_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(root, ("id",), (F.col("v").desc(),), "day")
    b0 = spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d1")], "id string, v int, day string")
    b1 = spark.createDataFrame([("a", 2, "d2")], "id string, v int, day string")
    table.write_batch(b1, 1)
    table.write_batch(b0, 0)
    table.write_batch(b1, 1)
    schema = b0.schema
    got = sorted((r.id, r.v, r.day) for r in table.read(spark, schema).collect())
    assert got == [("a", 2, "d2"), ("b", 1, "d1")]
    assert [r.id for r in table.read(spark, schema, F.col("day") == "d1").collect()] == ["b"]


def test_fact_upsert_and_alert_log(spark, sf_small):
    facts = streams.fact_upsert(spark, sf_small, tempfile.mkdtemp(prefix="facts-"))
    assert facts.count() == facts.select("id").distinct().count()
    log = streams.document_append(spark, sf_small, tempfile.mkdtemp(prefix="alog-"))
    assert log.count() == alerts.coupon_alerts(
        logs.event_rows(logs.parse_logs(tables.app_logs(spark, sf_small)))).count()


def test_compaction_keeps_the_latest_rows(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    table = KeyedTable(os.path.join(root, "t"), ("id",), (F.col("v").desc(),), "day")
    schema = spark.createDataFrame([], "id string, v int, day string").schema
    for batch, rows in enumerate([[("a", 1, "d1")], [("a", 3, "d1"), ("b", 2, "d2")], [("a", 2, "d1")]]):
        table.write_batch(spark.createDataFrame(rows, schema), batch)
    compacted = table.compact(spark, schema, os.path.join(root, "t2"))
    got = sorted((r.id, r.v, r.day) for r in compacted.read(spark, schema).collect())
    assert got == [("a", 3, "d1"), ("b", 2, "d2")]
    assert spark.read.schema(schema).parquet(compacted.path).count() == 2


def test_jobs_on_an_empty_stream(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    root = tempfile.mkdtemp(prefix="empty-dau-")
    stream = spark.readStream.schema(tables.TABLE_SCHEMAS["app_logs"]).parquet(empty)
    run(jobs.start_dau_stream, stream, root)
    assert jobs.dau_table(spark, root).count() == 0


def test_topic_read_and_collector_resume_without_repeats(spark, split_dir):
    root = tempfile.mkdtemp(prefix="topic-")
    for _ in range(2):
        run(jobs.start_topic_read, tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1), root)
    messages = jobs.topic_read_table(spark, root)
    raw = tables.app_logs(spark, split_dir)
    assert multiset(messages.collect()) == multiset(raw.select("log_seq", "recv_ts", F.col("body").alias("value")).collect())
    root2 = tempfile.mkdtemp(prefix="collect2-")
    for _ in range(2):
        run(jobs.start_log_collect_route,
            tables.stream_input(spark, split_dir, "app_logs", max_files_per_trigger=1), root2)
    routed = jobs.routed_logs_table(spark, root2)
    assert routed.count() == routed.select("log_seq").distinct().count()


def test_preview_shows_the_first_rows_of_every_batch(spark, split_dir, capsys):
    root = tempfile.mkdtemp(prefix="preview-")
    stream = changes.order_change_messages(tables.stream_input(spark, split_dir, "db_changes", max_files_per_trigger=1), dedup=False)
    jobs.start_batch_preview(stream, root, 3, jobs.AVAILABLE_NOW).awaitTermination()
    messages = changes.order_change_messages(tables.db_changes(spark, split_dir))
    shown = jobs.preview_table(spark, root, messages.schema)
    assert shown.count() == 3 * PIECES
    assert set(map(tuple, shown.collect())) <= set(map(tuple, messages.collect()))
    assert capsys.readouterr().out.count("|topic ") == PIECES

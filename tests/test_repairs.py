"""Repairs of stored results, on small made-up input and against the reports they correct."""

from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import logs, users as user_operators
from shopstream.plans import alerts, logs as log_plans, repairs, stored
from shopstream.streaming import jobs

from helpers import app_logs, db_changes, image, users


def test_sales_are_repaired_once(spark, tmp_path):
    line = lambda i, order: image(id=i, order_id=order, sku_id="7", sku_name="x", order_price="2.50", sku_num="1")
    order = lambda i, user: image(id=i, user_id=user, create_time="2020-07-15 00:00:00")
    changes = db_changes(spark, [
        (1, 0, "order_info", "INSERT", [order("1", "5"), order("2", "6"), order("3", "9")]),
        (2, 10, "order_detail", "INSERT", [line("a", "1"), line("c", "2"), line("d", "3"), line("e", "4"), line("f", None)]),
        (3, 1860, "order_detail", "INSERT", [line("b", "1")]),
    ])
    changes.write.parquet(str(tmp_path / "changes"))
    known = users(spark, [(5, "F", "1", "1990-01-01")])
    stream = spark.readStream.schema(schemas.DB_CHANGES).parquet(str(tmp_path / "changes"))
    root = str(tmp_path / "tables")
    jobs.start_sale_detail_stream(stream, lambda: known, root, jobs.AVAILABLE_NOW).awaitTermination()
    later = user_operators.user_dimension(known.unionByName(users(spark, [(6, "M", "2", None)])))
    outcomes = lambda: {r.order_detail_id: (r.outcome, r.user_gender, r.dt) for r in stored.repair_sales(spark, root, later).collect()}
    day, none = "2020-07-15", (None, None)
    expected = {"a": ("stored", "F", day), "b": ("repaired", "F", day), "c": ("repaired", "M", day),
                "d": ("unknown_user", *none), "e": ("no_order", *none), "f": ("no_order", *none)}
    assert outcomes() == expected
    table = sorted(map(tuple, jobs.sale_stream_table(spark, root).collect()))
    assert outcomes() == {k: ("stored" if v[0] == "repaired" else v[0], *v[1:]) for k, v in expected.items()}
    assert sorted(map(tuple, jobs.sale_stream_table(spark, root).collect())) == table and len(table) == 3


def test_rerouted_events_change_devices_and_alerts(spark, tmp_path):
    claim = lambda uid, **more: {"logType": "event", "mid": "m", "eventId": "coupon", "uid": uid, "itemId": 1, **more}
    rows = [
        (1, 0, {"logType": "startup", "mid": "a"}),
        (2, 10, claim("1")), (3, 11, claim("2")), (4, 12, claim("3")),
        (5, 13, claim("4", page="startup")),  # an event that mentions the word
        (5, 13, claim("4", page="startup")),
        (6, 14, "not json"),
        (7, 86400, {"logType": 7, "mid": "b", "page": "startup"}),
    ]
    app_logs(spark, rows).write.parquet(str(tmp_path / "app_logs.parquet"))
    found = {r.day[-2:]: tuple(r)[1:] for r in repairs.archive_reprocess(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert {day: f[:2] for day, f in found.items()} == {"15": (2, 1), "16": (1, 0)}
    assert found["15"][2] == 0 and found["15"][3] > 0 and found["16"][2:] == (0, 0)


def test_archive_figures_equal_the_reports(spark, sf_small):
    found = repairs.archive_reprocess(spark, sf_small).collect()
    devices = {r.logDate: r.n for r in log_plans.first_startups(spark, sf_small).groupBy("logDate").agg(F.count("*").alias("n")).collect()}
    daily = {r.day: r.alerts for r in alerts.alerts_daily_summary(spark, sf_small).collect()}
    assert {r.day: r.dau_before for r in found if r.dau_before} == devices
    assert {r.day: r.alerts_before for r in found if r.alerts_before} == daily
    typed = logs.route_by_type(log_plans.parsed_logs(spark, sf_small))
    active = logs.startup_rows(typed).select("logDate", "mid").distinct().groupBy("logDate").count().collect()
    assert {r.day: r.dau_after for r in found if r.dau_after} == {r[0]: r[1] for r in active}

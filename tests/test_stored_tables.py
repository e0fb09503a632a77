"""Tables that jobs compact while they run: readers see the same rows throughout."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity, logs
from shopstream.plans import logs as log_plans
from shopstream.plans import orders as order_plans
from shopstream.plans import stored
from shopstream.schemas import L, S, struct_of
from shopstream.sources import tables
from shopstream.streaming import jobs
from shopstream.streaming.stored import StoredTable

SCHEMA = struct_of(("id", S), ("v", L), ("day", S))


def new_table(keys=("id",), path=None):
    return StoredTable(path or tempfile.mkdtemp(prefix="stored-"), SCHEMA, keys, (F.col("v").desc(),), "day")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reads_match_a_dictionary_of_rows(spark):
    """Random upserts that also move keys between days, with compactions in between."""
    rng, table, held, then = random.Random(2), new_table(), {}, {}
    days = ["2020-01-01", "2020-01-02", None, "odd/day"]
    for batch in range(8):
        new = [(f"k{rng.randrange(12)}", batch * 100 + i, rng.choice(days)) for i in range(6)]
        table.write_batch(spark.createDataFrame(new, SCHEMA), batch)
        held |= {k: (k, v, d) for k, v, d in new}
        then[batch] = sorted(held.values(), key=str)
        if batch in (1, 2, 5):
            table.compact(spark, batch)
        assert rows(table.read(spark)) == then[batch]
        for day in days:
            assert rows(table.read(spark, days=[day])) == [r for r in then[batch] if r[2] == day]
    assert rows(table.read(spark, as_of=5)) == then[5]
    assert rows(table.read(spark, as_of=6)) == then[6]
    # A replay of a batch that has long been merged changes nothing.
    table.write_batch(spark.createDataFrame([("k0", 0, days[0])], SCHEMA), 0)
    assert rows(table.read(spark)) == then[7]


def test_a_crash_while_compacting_loses_nothing(spark, monkeypatch):
    table = new_table()
    for batch, v in enumerate((1, 3, 2)):
        table.write_batch(spark.createDataFrame([("a", v, f"d{v}"), (f"b{v}", v, "d1")], SCHEMA), batch)
    table.compact(spark, 0)
    before = rows(table.read(spark))

    def stop(*_):
        raise RuntimeError("the job dies here")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(table, "_publish", stop)
        table.compact(spark, 2)
    assert rows(table.read(spark)) == before
    again = new_table(path=table.path)
    again.compact(spark, 2)
    assert rows(again.read(spark)) == before
    assert again.day_files(spark, again.version(spark), 2).agg(F.sum("rows")).first()[0] == len(before)


def test_readers_that_began_earlier_can_finish(spark):
    table = new_table()
    table.write_batch(spark.createDataFrame([("a", 1, "d")], SCHEMA), 0)
    table.compact(spark, 0)
    reader = table.read(spark)
    table.write_batch(spark.createDataFrame([("a", 2, "d")], SCHEMA), 1)
    table.compact(spark, 1)
    assert rows(reader) == [("a", 1, "d")]
    table.write_batch(spark.createDataFrame([("a", 3, "d")], SCHEMA), 2)
    table.compact(spark, 2)
    assert len(os.listdir(f"{table.path}/days")) == 2


def test_a_day_is_read_from_its_folders(spark, capsys):
    table = new_table(keys=("id", "day"))
    table.write_batch(spark.createDataFrame([("a", 1, "d1"), ("a", 2, "d2")], SCHEMA), 0)
    table.compact(spark, 0)
    table.read(spark, days=["d1"]).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert scans and all("d1" in line for line in scans)


def test_dau_job_compacts_stops_and_starts_anew(spark, odd_dir):
    """The second run replays everything with a checkpoint of its own; no batch is left in a cache."""
    root, intake = tempfile.mkdtemp(prefix="dau-"), tempfile.mkdtemp(prefix="intake-")
    tables.app_logs(spark, odd_dir).repartition(5).write.mode("append").parquet(intake)
    want = rows(activity.first_startups(logs.startup_rows(logs.parse_logs(tables.app_logs(spark, odd_dir)))))
    stream = lambda: tables.stream_table(spark, intake, tables.TABLE_SCHEMAS["app_logs"], max_files_per_trigger=1)
    for run in (0, 1):
        query = jobs.start_dau_stream(stream(), root, jobs.AVAILABLE_NOW, run=run, compact_every=2)
        query.awaitTermination()
        assert query.exception() is None
        assert rows(jobs.dau_table(spark, root)) == want
    assert jobs.dau_stored_table(root).version(spark).number > 0


@pytest.mark.parametrize("start, name", [(jobs.start_log_collect_route, "app_logs"), (jobs.start_order_change_capture, "db_changes")])
def test_feeders_leave_no_batch_in_memory(spark, odd_dir, start, name):
    spark.catalog.clearCache()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    query = start(tables.stream_input(spark, odd_dir, name), tempfile.mkdtemp(prefix="feed-"), jobs.AVAILABLE_NOW)
    query.awaitTermination()
    assert query.exception() is None
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_reports_from_stored_tables(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="reports-")
    for start, name in ((jobs.start_dau_stream, "app_logs"), (jobs.start_order_stream, "db_changes")):
        start(tables.stream_input(spark, odd_dir, name), root, jobs.AVAILABLE_NOW, compact_every=1).awaitTermination()
    for date in ("2026-05-07", "2026-05-08", "1999-01-01"):
        assert rows(stored.dau_total(spark, root, date)) == rows(log_plans.dau_total(spark, odd_dir, date))
        assert rows(stored.dau_hourly(spark, root, date)) == rows(log_plans.dau_hourly(spark, odd_dir, date))
        assert rows(stored.revenue_total(spark, root, date)) == rows(order_plans.revenue_total(spark, odd_dir, date))
        assert rows(stored.revenue_hourly(spark, root, date)) == rows(order_plans.revenue_hourly(spark, odd_dir, date))
    # Loading what the tables hold already changes no figure.
    assert rows(stored.load_backlog(spark, root, tables.app_logs(spark, odd_dir), tables.db_changes(spark, odd_dir))) == []

"""Reports over the tables that the streaming jobs keep.

Each reads the stored days that it needs, never the raw logs or changes.  ``root`` is the folder of
the jobs' tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.dates import check_date
from shopstream.operators import activity, logs, orders, sales
from shopstream.operators.users import DEFAULT_AS_OF
from shopstream.streaming import jobs
from shopstream.streaming.stored import RUN, StoredTable


def dau_total(spark: SparkSession, root: str, date: str) -> DataFrame:
    """``(date, dau)``: devices active on ``date``."""
    return activity.dau_total(jobs.dau_table(spark, root, days=[check_date(date)]), date)


def dau_hourly(spark: SparkSession, root: str, date: str) -> DataFrame:
    """``(logHour, count)``: devices by the hour of their first start-up on ``date``."""
    return jobs.dau_table(spark, root, days=[check_date(date)]).groupBy("logHour").count()


def revenue_total(spark: SparkSession, root: str, date: str) -> DataFrame:
    """``(date, order_amount)`` of the orders created on ``date``."""
    return orders.revenue_total(jobs.order_stream_table(spark, root, days=[check_date(date)]), date)


def revenue_hourly(spark: SparkSession, root: str, date: str) -> DataFrame:
    """``(create_hour, order_amount)`` of the orders created on ``date``."""
    return orders.revenue_hourly(jobs.order_stream_table(spark, root, days=[check_date(date)]), date)


def hourly_figures(devices: DataFrame, order_rows: DataFrame) -> DataFrame:
    """``(day, hour, dau, order_amount)`` of every day and hour with an active device or an order."""
    dau = devices.groupBy(F.col("logDate").alias("day"), F.col("logHour").alias("hour")).agg(F.count("*").alias("dau"))
    both = dau.join(orders.hourly_revenue(order_rows), ["day", "hour"], "full_outer").where("day is not null and hour is not null")
    return both.select("day", "hour", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("order_amount", F.lit(0)).cast(orders.SUM_AMOUNT).alias("order_amount"))


def _load(spark: SparkSession, table: StoredTable, rows: DataFrame) -> tuple[int, Iterable[str | None]]:
    """Write ``rows`` as a run of their own.  Returns the last batch before, and the days touched."""
    before = table.last_batch(spark)
    batch = (before // RUN + 1) * RUN
    table.write_batch(rows, batch)
    return before, table.touched_days(spark, table.read_batch(spark, batch))


def load_backlog(spark: SparkSession, root: str, app_logs: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Load logs and changes that the jobs have missed, and return the hourly figures that this
    changes: ``(day, hour, dau_before, dau_after, order_amount_before, order_amount_after)``.

    Only days that the backlog touches are read, before and after.  Loading rows that the tables
    hold already changes nothing.  Stop the jobs first, and give them a later ``run`` afterwards."""
    devices, order_facts = jobs.dau_stored_table(root), jobs.order_stored_table(root)
    dau_before, dau_days = _load(spark, devices, activity.first_startups(logs.startup_rows(logs.parse_logs(app_logs))))
    orders_before, order_days = _load(spark, order_facts, jobs.order_rows(db_changes))
    days = set(dau_days) | set(order_days)
    before = hourly_figures(devices.read(spark, days, dau_before), order_facts.read(spark, days, orders_before))
    after = hourly_figures(devices.read(spark, days), order_facts.read(spark, days))
    old, new = (df.select("day", "hour", F.col("dau").alias(f"dau_{when}"), F.col("order_amount").alias(f"order_amount_{when}")) for df, when in ((before, "before"), (after, "after")))
    columns = ("dau_before", "dau_after", "order_amount_before", "order_amount_after")
    joined = old.join(new, ["day", "hour"], "full_outer").select(
        "day", "hour", *[F.coalesce(c, F.lit(0)).cast("bigint" if c.startswith("dau") else orders.SUM_AMOUNT).alias(c) for c in columns])
    return joined.where("dau_before != dau_after or order_amount_before != order_amount_after")


def repair_sales(spark: SparkSession, root: str, accounts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add the sales that the sale-detail job lost because line and order arrived too far apart or the
    account was not known yet, and say of every order line what became of it.

    Returns ``(order_detail_id, order_id, outcome, dt, user_gender, user_age, user_level)``.  ``outcome``
    is ``stored`` (the table held the line), ``repaired``, ``no_order`` or ``unknown_user``.  Stored rows
    stay as they are, so a second repair adds nothing.  ``accounts`` are users with their id as text in
    ``user_id``.  Only what the job keeps is read, never the change stream.  Stop the job first, and give
    it a later ``run`` afterwards."""
    order_side, line_side = jobs.sale_sides(root)
    placed, lines, table = order_side.read(spark), line_side.read(spark), jobs.sale_stored_table(root)
    before = table.last_batch(spark)
    batch = (before // RUN + 1) * RUN
    held = jobs.sale_stream_table(spark, root, as_of=before)
    missing = lines.join(held.select("order_detail_id"), "order_detail_id", "left_anti")
    table.write_batch(jobs.sale_rows(sales.waiting_pairs(placed, missing, None), accounts, as_of), batch)
    values = ("dt", "user_gender", "user_age", "user_level")
    rows = [df.select("order_detail_id", *values, F.lit(outcome).alias("found")) for df, outcome in ((held, "stored"), (table.read_batch(spark, batch), "repaired"))]
    known = placed.select("order_id", F.lit("unknown_user").alias("known"))
    explained = lines.select("order_detail_id", "order_id").join(rows[0].unionByName(rows[1]), "order_detail_id", "left").join(known, "order_id", "left")
    return explained.select("order_detail_id", "order_id", F.coalesce("found", "known", F.lit("no_order")).alias("outcome"), *values)


def startups_since(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """The table of active devices, with ``previous_ts``: the first start-up that it held for the
    device and day after ``batch``, null if none."""
    earlier = jobs.dau_table(spark, root, as_of=batch).select("mid", "logDate", F.col("ts").alias("previous_ts"))
    return jobs.dau_table(spark, root).join(earlier, ["mid", "logDate"], "left").select(*activity.FIRST_STARTUP_COLUMNS, "previous_ts")


def compaction_report(spark: SparkSession, table: StoredTable) -> DataFrame:
    """What the last compaction of ``table`` did, by day: the rows that readers find, the rows that
    its files hold, and the number of files before and after."""
    newest = table.version(spark)
    before = table.day_files(spark, table.version(spark, newest.number - 1), newest.number)
    after = table.day_files(spark, newest, newest.number)
    found = table.read(spark, as_of=newest.number).groupBy(F.col(table.day).alias("day")).agg(F.count("*").alias("found"))
    return found.join(after.select("day", F.col("rows").alias("stored_rows"), F.col("files").alias("files_after")), "day").join(
        before.select("day", F.col("files").alias("files_before")), "day").select("day", "found", "stored_rows", "files_before", "files_after")

"""Orders and order lines from the change stream, and revenue.

Inserted rows are typed from their after images.  The order table keeps one row per
order id: the one with the largest ``(change_seq, row_index)``.  Order updates are
ignored on purpose, so status stays as inserted and cancelled orders still count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.dates import check_date
from shopstream.functions.images import count_rows, image_map, image_value
from shopstream.functions.text import mask_name, mask_phone, plain_decimal, slice_text
from shopstream.operators.changes import (
    INSERT, ORDER_INSERT_TOPICS, ORDER_LINE_TABLE, ORDER_TABLE, changed_rows, row_entries,
)

AMOUNT = "decimal(18,2)"
SUM_AMOUNT = "decimal(38,2)"

InsertedRows = Callable[[DataFrame, str], DataFrame]

ORDER_COLUMNS = (
    *schemas.ORDER_TEXT_COLUMNS, "total_amount", *schemas.ORDER_TEXT_COLUMNS_AFTER_AMOUNT,
)


def inserted_rows(changes: DataFrame, table: str) -> DataFrame:
    """``(change_seq, row_index, arrival_ts, image)`` of every row inserted into
    ``table`` of the shop database, one per distinct ``(change_seq, row_index)``."""
    entries = row_entries(changes).where(
        (F.col("table_name") == table) & (F.col("event_type") == INSERT)
        & (count_rows(F.col("row_changes")) > 0)
    )
    return (
        changed_rows(entries, "arrival_ts")
        .select("change_seq", "row_index", "arrival_ts", image_map(F.col("after")).alias("image"))
    )


def message_rows(messages: DataFrame, table: str) -> DataFrame:
    """The same from flat JSON messages ``(topic, change_seq, row_index, arrival_ts, value)``."""
    rows = messages.where(F.col("topic") == ORDER_INSERT_TOPICS[table])
    return rows.select("change_seq", "row_index", "arrival_ts", F.from_json("value", "map<string,string>").alias("image"))


def order_headers(changes: DataFrame, dedup: bool = True, rows: InsertedRows = inserted_rows) -> DataFrame:
    """Typed inserted orders; ``total_amount`` is a decimal, null for text that is not a
    plain decimal number.  The other 17 columns are copied as text.  With
    ``dedup=False`` redelivered copies stay (for sinks that resolve them by key).
    ``rows`` says how inserts are read: from change entries, or with ``message_rows``."""
    img = F.col("image")
    cols = []
    for name in ORDER_COLUMNS:
        value = image_value(img, name)
        cols.append((plain_decimal(value, AMOUNT) if name == "total_amount" else value).alias(name))
    found = rows(changes, ORDER_TABLE).select("change_seq", "row_index", "arrival_ts", *cols)
    return found.distinct() if dedup else found


def order_lines(changes: DataFrame, dedup: bool = True, rows: InsertedRows = inserted_rows) -> DataFrame:
    """Typed inserted order lines; every column stays text.  Lines have no time of
    their own: ``arrival_ts`` is that of their change entry."""
    img = F.col("image")
    found = rows(changes, ORDER_LINE_TABLE).select(
        "change_seq", "row_index", "arrival_ts",
        *[image_value(img, n).alias(n) for n in schemas.ORDER_LINE_COLUMNS])
    return found.distinct() if dedup else found


def clean_orders(headers: DataFrame) -> DataFrame:
    """Add ``create_date``/``create_hour`` sliced from the creation text (no parsing)
    and mask the recipient's name and phone."""
    ct = F.col("create_time")
    return headers.withColumns({
        "consignee": mask_name(F.col("consignee")),
        "consignee_tel": mask_phone(F.col("consignee_tel")),
        "create_date": slice_text(ct, 1, 10),
        "create_hour": slice_text(ct, 12, 2),
    })


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("change_seq", "row_index")) -> DataFrame:
    """One row per non-null key: the one with the largest ``order`` tuple.  Copies of
    a row collapse here too, so callers need no separate dedup."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (
        df.where(cond)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def order_table(cleaned: DataFrame) -> DataFrame:
    """The order table: one cleaned order per id, latest insert winning."""
    return latest_per_key(cleaned, ["id"])


def order_table_columns(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS, "create_date", "create_hour")


def revenue_total(orders: DataFrame, date: str) -> DataFrame:
    """``(date, order_amount)``: exact sum of amounts of orders created on ``date``,
    whatever their status; 0.00 when there are none."""
    check_date(date)
    return orders.where(F.col("create_date") == date).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("order_amount")
    ).select(F.lit(date).alias("date"), "order_amount")


def revenue_hourly(orders: DataFrame, date: str) -> DataFrame:
    """``(create_hour, order_amount)`` for the orders created on ``date``."""
    check_date(date)
    return orders.where(F.col("create_date") == date).groupBy("create_hour").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("order_amount")
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """``(day, order_amount, orders)`` for every non-null creation day."""
    return orders.where(F.col("create_date").isNotNull()).groupBy(F.col("create_date").alias("day")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("order_amount"),
        F.count("*").alias("orders"),
    )


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """``(day, hour, order_amount)`` for every non-null creation day and hour."""
    return orders.where(F.col("create_date").isNotNull() & F.col("create_hour").isNotNull()).groupBy(
        F.col("create_date").alias("day"), F.col("create_hour").alias("hour")
    ).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("order_amount"))

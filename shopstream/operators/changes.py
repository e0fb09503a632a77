"""The decoded database change stream.

Each entry carries ``change_seq`` (its log position), commit and arrival times, the
database, table, entry and event types, and ``row_changes``: one element per
changed row with its before and after images.  Redelivered entries repeat the whole
row with the same ``change_seq``.  Filters on the entry columns come first so that
they reach the Parquet scan.  Redelivered copies are identical rows, so outputs drop
them with a ``distinct`` (a hash aggregation) of what survives the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.images import count_rows, image_json, image_map, image_value

SHOP_DATABASE = "shop_rt"
ROWDATA = "ROWDATA"
INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
ORDER_TABLE, ORDER_LINE_TABLE, USER_TABLE = "order_info", "order_detail", "user_info"

ORDER_INSERT_TOPICS = {ORDER_TABLE: schemas.ORDER_TOPIC, ORDER_LINE_TABLE: schemas.ORDER_LINE_TOPIC}


def row_entries(changes: DataFrame, database: str | None = SHOP_DATABASE) -> DataFrame:
    """Row-data entries, optionally of one database (compared exactly)."""
    cond = F.col("entry_type") == ROWDATA
    if database is not None:
        cond = cond & (F.col("database") == database)
    return changes.where(cond)


def change_log_scan(changes: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """One row per distinct row-data entry of ``database``; schema changes included."""
    return (
        row_entries(changes, database)
        .select(
            "change_seq", "exec_ts", "arrival_ts", "table_name", "event_type",
            count_rows(F.col("row_changes")).cast("int").alias("n_rows"),
        )
        .distinct()
    )


def _topic_of_insert() -> F.Column:
    table = F.col("table_name")
    expr = None
    for name, topic in ORDER_INSERT_TOPICS.items():
        expr = (F.when if expr is None else expr.when)(table == name, F.lit(topic))
    return expr


def order_insert_entries(changes: DataFrame) -> DataFrame:
    """Non-empty INSERT entries on the order and order-line tables, with their topic."""
    return row_entries(changes).where(
        (F.col("event_type") == INSERT)
        & F.col("table_name").isin(list(ORDER_INSERT_TOPICS))
        & (count_rows(F.col("row_changes")) > 0)
    ).withColumn("topic", _topic_of_insert())


def route_order_inserts(changes: DataFrame) -> DataFrame:
    """``(change_seq, table_name, topic, n_rows)`` for each entry inserting order or
    order-line rows; updates, deletes, empty inserts and other tables give nothing."""
    return (
        order_insert_entries(changes)
        .select("change_seq", "table_name", "topic",
                count_rows(F.col("row_changes")).cast("int").alias("n_rows"))
        .distinct()
    )


def changed_rows(entries: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``row_changes`` with its 0-based ``row_index`` and after
    image; elements without an after image (deleted rows) are dropped."""
    return (
        entries.select("change_seq", *keep, F.posexplode("row_changes").alias("row_index", "rc"))
        .where(F.col("rc.after").isNotNull())
        .select("change_seq", F.col("row_index").cast("int"), *keep, F.col("rc.after").alias("after"))
    )


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Every after image of every row-data entry as one flat JSON object of text."""
    return (
        changed_rows(row_entries(changes, None), "database", "table_name", "event_type")
        .select("change_seq", "row_index", "database", "table_name", "event_type",
                image_json(F.col("after")).alias("value"))
        .distinct()
    )


def order_change_messages(changes: DataFrame, dedup: bool = True) -> DataFrame:
    """``(topic, change_seq, row_index, arrival_ts, value)``: one flat JSON message per
    row inserted into the order or order-line table.  Streams pass ``dedup=False`` and
    drop redelivered entries before this step, under a watermark."""
    rows = (
        changed_rows(order_insert_entries(changes), "topic", "arrival_ts")
        .select("topic", "change_seq", "row_index", "arrival_ts", image_json(F.col("after")).alias("value"))
    )
    return rows.distinct() if dedup else rows


def order_status_timeline(changes: DataFrame) -> DataFrame:
    """``(order_id, step, order_status, since, until)``: every unbroken stretch of one status of each
    order, in the order of the change log.

    A stretch ends when another status or a delete follows; ``until`` is null while it lasts.  Changes
    without a status leave it as it is, so they are dropped before orders are compared row by row."""
    entries = row_entries(changes).where((F.col("table_name") == ORDER_TABLE) & F.col("event_type").isin(INSERT, UPDATE, DELETE))
    rows = entries.select("change_seq", "exec_ts", (F.col("event_type") == DELETE).alias("deleted"), F.posexplode("row_changes").alias("row_index", "rc"))
    image = image_map(F.when(F.col("deleted"), F.col("rc.before")).otherwise(F.col("rc.after")))
    rows = rows.select("change_seq", "row_index", "exec_ts", "deleted", image.alias("image")).select(
        image_value(F.col("image"), "id").alias("order_id"), "change_seq", "row_index", "exec_ts", "deleted",
        F.when(~F.col("deleted"), image_value(F.col("image"), "order_status")).alias("order_status"),
    ).where(F.col("order_id").isNotNull() & (F.col("deleted") | F.col("order_status").isNotNull())).distinct()
    in_order = Window.partitionBy("order_id").orderBy("change_seq", "row_index")
    turns = rows.withColumn("before", F.lag("order_status").over(in_order)).where(~F.col("order_status").eqNullSafe(F.col("before")))
    stretches = turns.withColumn("until", F.lead("exec_ts").over(in_order)).where(~F.col("deleted"))
    return stretches.select("order_id", F.row_number().over(in_order).alias("step"), "order_status", F.col("exec_ts").alias("since"), "until")


def route_user_changes(changes: DataFrame) -> DataFrame:
    """Inserts and updates of user rows as flat JSON messages for the user topic; update
    images carry only the key and the changed columns."""
    entries = row_entries(changes).where(
        (F.col("table_name") == USER_TABLE)
        & F.col("event_type").isin(INSERT, UPDATE)
        & (count_rows(F.col("row_changes")) > 0)
    )
    return (
        changed_rows(entries, "event_type")
        .select(F.lit(schemas.USER_TOPIC).alias("topic"), "change_seq", "row_index", "event_type",
                image_json(F.col("after")).alias("value"))
        .distinct()
    )

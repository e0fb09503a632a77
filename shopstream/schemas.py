"""Declared schemas.  Every input is read with one of these; none is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def struct_of(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, T = StringType(), LongType(), IntegerType(), TimestampType()
B = BooleanType()
STRINGS = ArrayType(StringType())

APP_LOGS = struct_of(("log_seq", L), ("collector", S), ("recv_ts", T), ("body", S))

IMAGE = ArrayType(struct_of(("name", S), ("value", S)))
DB_CHANGES = struct_of(
    ("change_seq", L), ("exec_ts", T), ("arrival_ts", T), ("database", S), ("table_name", S),
    ("entry_type", S), ("event_type", S),
    ("row_changes", ArrayType(struct_of(("before", IMAGE), ("after", IMAGE)))),
)

USER_INFO = struct_of(
    ("id", L), ("login_name", S), ("nick_name", S), ("name", S), ("phone_num", S), ("email", S),
    ("user_level", S), ("birthday", S), ("gender", S), ("create_time", T),
)

DASH_REQUESTS = struct_of(
    ("req_id", L), ("req_ts", T), ("endpoint", S), ("date_param", S), ("metric_id", S),
    ("keyword", S), ("startpage", I), ("size", I),
)

# Fields of a start-up message, read by exact key name.
STARTUP_FIELDS = ("mid", "uid", "appId", "area", "os", "channel", "logType", "version")

# Fields of an event message, read by exact key name.
EVENT_FIELDS = (
    "mid", "uid", "appId", "area", "os", "logType", "eventId", "pageId", "nextPageId", "itemId",
)

# Text columns of an order row, in the order of the order record.
ORDER_TEXT_COLUMNS = (
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url",
)
ORDER_TEXT_COLUMNS_AFTER_AMOUNT = (
    "expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
    "parent_order_id", "out_trade_no", "trade_body",
)

# Columns of an order-line row.
ORDER_LINE_COLUMNS = ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")

# Columns of a user row that change events may carry.
USER_COLUMNS = (
    "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender",
)

SALE_DETAIL_COLUMNS = (
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt",
)

# Topics of the transport, one per message kind.
STARTUP_TOPIC = "startup_topic"
EVENT_TOPIC = "event_topic"
ORDER_TOPIC = "topic_order_info"
ORDER_LINE_TOPIC = "topic_order_detail"
USER_TOPIC = "topic_user_info"

# Tables that the streaming jobs keep.
DAU_TABLE = struct_of(
    *((name, S) for name in ("mid", "logDate", "uid", "appId", "area", "os", "channel", "logType", "version")),
    ("ts", L), ("logHour", S), ("log_seq", L),
)
ORDER_FACTS = struct_of(
    ("change_seq", L), ("row_index", I), ("arrival_ts", T), *((name, S) for name in ORDER_TEXT_COLUMNS),
    ("total_amount", DecimalType(18, 2)), *((name, S) for name in ORDER_TEXT_COLUMNS_AFTER_AMOUNT),
    ("create_date", S), ("create_hour", S),
)
_WAITING = (("arrival", L), ("slot", S))
WAITING_ORDERS = struct_of(
    *((name, S) for name in ("order_id", "user_id", "order_status", "create_time")), ("o_seq", L), ("o_idx", I), *_WAITING)
WAITING_LINES = struct_of(
    *((name, S) for name in ("order_detail_id", "order_id", "sku_id", "sku_name", "order_price")), ("l_seq", L), ("l_idx", I), *_WAITING)
SALE_TABLE = struct_of(
    ("id", S), *((name, {"user_age": I, "sku_price": DoubleType()}.get(name, S)) for name in SALE_DETAIL_COLUMNS),
    ("o_seq", L), ("o_idx", I), ("l_seq", L), ("l_idx", I), ("order_arrival", L), ("line_arrival", L))
CLAIM_EVENTS = struct_of(*((name, S) for name in ("mid", "uid", "eventId", "itemId")), ("ts", L), ("log_seq", L), ("slot", S))

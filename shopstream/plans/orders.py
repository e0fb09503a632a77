"""Batch plans over the database change stream: entries, orders, lines, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import changes, orders, search
from shopstream.plans import defaults
from shopstream.sources import tables


def change_log_scan(spark: SparkSession, data_dir: str, database: str = changes.SHOP_DATABASE) -> DataFrame:
    return changes.change_log_scan(tables.db_changes(spark, data_dir), database)


def route_order_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.route_order_inserts(tables.db_changes(spark, data_dir))


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.flatten_changes(tables.db_changes(spark, data_dir))


def route_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.route_user_changes(tables.db_changes(spark, data_dir))


def order_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.order_change_messages(tables.db_changes(spark, data_dir))


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.order_status_timeline(tables.db_changes(spark, data_dir))


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_headers(tables.db_changes(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_lines(tables.db_changes(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.clean_orders(order_headers(spark, data_dir))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table, one cleaned order per id (what the order stream stores).  The
    latest-per-id step collapses redelivered copies too, so no separate dedup runs."""
    headers = orders.order_headers(tables.db_changes(spark, data_dir), dedup=False)
    return orders.order_table(orders.clean_orders(headers))


def latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, one per line id, copies collapsed by the latest-per-id step."""
    return orders.latest_per_key(orders.order_lines(tables.db_changes(spark, data_dir), dedup=False), ["id"])


def order_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_table_columns(order_table(spark, data_dir))


def revenue_total(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    return orders.revenue_total(order_table(spark, data_dir), date)


def revenue_hourly(spark: SparkSession, data_dir: str, date: str = defaults.DAY) -> DataFrame:
    return orders.revenue_hourly(order_table(spark, data_dir), date)


def sku_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.sku_tokens(latest_lines(spark, data_dir))


# DuckDB statements that state what the change-stream plans return, over the input
# tables registered as views under their own names, with the default parameters.

ENTRIES_SQL = """
entries AS (
  SELECT * FROM db_changes
  QUALIFY row_number() OVER (PARTITION BY change_seq) = 1
)"""


def _inserted_rows_sql(table: str) -> str:
    return ENTRIES_SQL + f""",
rows_{table} AS (
  SELECT change_seq, arrival_ts, unnest(row_changes) AS rc,
         unnest(generate_series(0, len(row_changes) - 1)) AS row_index
  FROM entries
  WHERE database = 'shop_rt' AND entry_type = 'ROWDATA' AND table_name = '{table}'
    AND event_type = 'INSERT' AND len(row_changes) > 0
)"""


def _image_value_sql(name: str) -> str:
    return f"list_filter(rc.after, lambda x: x.name = '{name}')[-1].value"


_ORDER_TEXT = ("id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
               "payment_way", "user_id", "img_url")
_ORDER_TEXT_2 = ("expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
                 "parent_order_id", "out_trade_no", "trade_body")

HEADERS_SQL = _inserted_rows_sql("order_info") + """,
headers AS (
  SELECT change_seq, CAST(row_index AS INTEGER) AS row_index, arrival_ts,
    """ + ",\n    ".join(f"{_image_value_sql(c)} AS {c}" for c in _ORDER_TEXT) + """,
    CASE WHEN regexp_full_match(""" + _image_value_sql("total_amount") + """, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(""" + _image_value_sql("total_amount") + """ AS DECIMAL(18,2)) END AS total_amount,
    """ + ",\n    ".join(f"{_image_value_sql(c)} AS {c}" for c in _ORDER_TEXT_2) + """
  FROM rows_order_info WHERE rc.after IS NOT NULL
),
cleaned AS (
  SELECT * REPLACE (
      CASE WHEN consignee IS NOT NULL THEN concat(left(consignee, 1), '**') END AS consignee,
      regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\\1****\\2', 'g') AS consignee_tel),
    CASE WHEN length(create_time) >= 10 THEN substr(create_time, 1, 10) END AS create_date,
    CASE WHEN length(create_time) >= 13 THEN substr(create_time, 12, 2) END AS create_hour
  FROM headers
),
order_table AS (
  SELECT * FROM cleaned WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC, row_index DESC) = 1
)"""

LINES_SQL = _inserted_rows_sql("order_detail") + """,
lines AS (
  SELECT change_seq, CAST(row_index AS INTEGER) AS row_index, arrival_ts,
    """ + ",\n    ".join(f"{_image_value_sql(c)} AS {c}" for c in
                         ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")) + """
  FROM rows_order_detail WHERE rc.after IS NOT NULL
),
latest_lines AS (
  SELECT * FROM lines WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC, row_index DESC) = 1
)"""

CHANGE_LOG_SCAN_SQL = "WITH " + ENTRIES_SQL + """
SELECT change_seq, exec_ts, arrival_ts, table_name, event_type,
       CAST(coalesce(len(row_changes), 0) AS INTEGER) AS n_rows
FROM entries WHERE database = 'shop_rt' AND entry_type = 'ROWDATA'"""

ROUTE_ORDER_INSERTS_SQL = "WITH " + ENTRIES_SQL + """
SELECT change_seq, table_name,
       CASE table_name WHEN 'order_info' THEN 'topic_order_info' ELSE 'topic_order_detail' END AS topic,
       CAST(len(row_changes) AS INTEGER) AS n_rows
FROM entries
WHERE database = 'shop_rt' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
  AND table_name IN ('order_info', 'order_detail') AND len(row_changes) > 0"""

ORDER_HEADERS_SQL = "WITH " + HEADERS_SQL + """
SELECT * FROM headers"""

ORDER_LINES_SQL = "WITH " + LINES_SQL + """
SELECT change_seq, row_index, arrival_ts, id, order_id, sku_name, sku_id, order_price, img_url, sku_num
FROM lines"""

CLEAN_ORDERS_SQL = "WITH " + HEADERS_SQL + """
SELECT * FROM cleaned"""

REVENUE_TOTAL_SQL = "WITH " + HEADERS_SQL + """
SELECT '2026-05-07' AS date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM order_table WHERE create_date = '2026-05-07'"""

REVENUE_HOURLY_SQL = "WITH " + HEADERS_SQL + """
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
FROM order_table WHERE create_date = '2026-05-07' GROUP BY create_hour"""

SKU_TOKENS_SQL = "WITH " + LINES_SQL + """
SELECT id AS order_detail_id,
  coalesce(regexp_extract_all(regexp_replace(lower(sku_name), '(\\p{Han})', ' \\1 ', 'g'),
                              '[\\p{L}\\p{N}]+'), []) AS tokens
FROM latest_lines"""

# A flat JSON object of an after image: one key per name (the later pair wins), every
# value as JSON text or null.
_IMAGE_JSON_SQL = ("to_json(map_from_entries(list_filter(rc.after, lambda x, i: x.name IS NOT NULL AND "
                   "NOT list_contains(list_transform(rc.after[i + 1:], lambda y: y.name), x.name))))")

_ALL_ROWS_SQL = ENTRIES_SQL + """,
all_rows AS (
  SELECT change_seq, arrival_ts, database, table_name, event_type, unnest(row_changes) AS rc,
         unnest(generate_series(0, len(row_changes) - 1)) AS row_index
  FROM entries WHERE entry_type = 'ROWDATA' AND len(row_changes) > 0
)"""

FLATTEN_CHANGES_SQL = "WITH " + _ALL_ROWS_SQL + """
SELECT change_seq, CAST(row_index AS INTEGER) AS row_index, database, table_name, event_type,
       """ + _IMAGE_JSON_SQL + """ AS value
FROM all_rows WHERE rc.after IS NOT NULL"""

ROUTE_USER_CHANGES_SQL = "WITH " + _ALL_ROWS_SQL + """
SELECT 'topic_user_info' AS topic, change_seq, CAST(row_index AS INTEGER) AS row_index, event_type,
       """ + _IMAGE_JSON_SQL + """ AS value
FROM all_rows
WHERE database = 'shop_rt' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
  AND rc.after IS NOT NULL"""

ORDER_CHANGE_CAPTURE_SQL = "WITH " + _ALL_ROWS_SQL + """
SELECT CASE table_name WHEN 'order_info' THEN 'topic_order_info' ELSE 'topic_order_detail' END AS topic,
       change_seq, CAST(row_index AS INTEGER) AS row_index, arrival_ts, """ + _IMAGE_JSON_SQL + """ AS value
FROM all_rows
WHERE database = 'shop_rt' AND event_type = 'INSERT' AND table_name IN ('order_info', 'order_detail')
  AND rc.after IS NOT NULL"""

ORDER_STATUS_TIMELINE_SQL = "WITH " + ENTRIES_SQL + """,
images AS (
  SELECT change_seq, exec_ts, event_type, unnest(generate_series(0, len(row_changes) - 1)) AS i,
         CASE WHEN event_type = 'DELETE' THEN unnest(row_changes).before ELSE unnest(row_changes).after END AS image
  FROM entries
  WHERE database = 'shop_rt' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND len(row_changes) > 0
),
states AS (
  SELECT change_seq, i, exec_ts, event_type = 'DELETE' AS deleted,
         list_filter(image, lambda x: x.name = 'id')[-1].value AS order_id,
         CASE WHEN event_type != 'DELETE' THEN list_filter(image, lambda x: x.name = 'order_status')[-1].value END AS status
  FROM images
),
turns AS (
  SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY change_seq, i) AS before
  FROM states WHERE order_id IS NOT NULL AND (deleted OR status IS NOT NULL)
  QUALIFY status IS DISTINCT FROM before
),
stretches AS (SELECT *, lead(exec_ts) OVER (PARTITION BY order_id ORDER BY change_seq, i) AS until FROM turns)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY change_seq, i) AS INTEGER) AS step,
       status AS order_status, exec_ts AS since, until
FROM stretches WHERE NOT deleted"""

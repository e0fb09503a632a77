"""Sale details: orders joined to their lines and enriched with users.

Joins run on order id (text, exact) and on the order's ``user_id``.  Neither side is
broadcast by hand: sizes grow with the data, so the join strategy is left to adaptive
execution, which broadcasts a side only once its measured size is under the
threshold and splits skewed partitions (a heavy buyer) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import plain_decimal, slice_text
from shopstream.operators.orders import SUM_AMOUNT, latest_per_key
from shopstream.operators.users import DEFAULT_AS_OF
from shopstream.functions.dates import age_in_365_day_years

DEFAULT_TTL_SECONDS = 1800


def latest_orders(headers: DataFrame) -> DataFrame:
    """Orders (typed or cleaned), one per id, the latest insert winning."""
    return latest_per_key(headers, ["id"])


def latest_lines(lines: DataFrame) -> DataFrame:
    """Order lines, one per line id, the latest insert winning."""
    return latest_per_key(lines, ["id"])


def order_line_full_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(order_id, order_detail_id, match)`` of a full outer join on order id, with
    ``match`` one of ``both``, ``order_only`` and ``line_only``."""
    o = orders.select(F.col("id").alias("_oid"))
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_loid"))
    j = o.join(ln, o["_oid"] == ln["_loid"], "full_outer")
    return j.select(
        F.coalesce("_oid", "_loid").alias("order_id"),
        "order_detail_id",
        F.when(F.col("_oid").isNotNull() & F.col("order_detail_id").isNotNull(), F.lit("both"))
        .when(F.col("_oid").isNotNull(), F.lit("order_only"))
        .otherwise(F.lit("line_only")).alias("match"),
    )


def order_line_interval_join(
    orders: DataFrame, lines: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Inner join of orders and lines on order id where the two change entries arrived at
    most ``ttl_seconds`` apart, either side first (bound inclusive).

    Keeps the order's ``user_id``, ``order_status`` and ``create_time`` and the line's
    ``sku_id``, ``sku_name`` and ``order_price`` for the enrichment that follows."""
    o = orders.select(
        F.col("id").alias("order_id"), F.col("arrival_ts").alias("order_arrival_ts"),
        "user_id", "order_status", "create_time",
    )
    ln = lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("_line_order_id"),
        F.col("arrival_ts").alias("line_arrival_ts"), "sku_id", "sku_name", "order_price",
    )
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    cond = (
        (o["order_id"] == ln["_line_order_id"])
        & (ln["line_arrival_ts"] >= o["order_arrival_ts"] - ttl)
        & (ln["line_arrival_ts"] <= o["order_arrival_ts"] + ttl)
    )
    return o.join(ln, cond, "inner").drop("_line_order_id")


def waiting_pairs(orders: DataFrame, lines: DataFrame, ttl_seconds: int | None = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The same join for stored orders and lines, whose ``arrival`` is in microseconds; without
    ``ttl_seconds`` however far apart they arrived."""
    o = orders.drop("slot").withColumnRenamed("arrival", "order_arrival")
    ln = lines.drop("slot").withColumnRenamed("arrival", "line_arrival")
    pairs = o.join(ln, "order_id")
    return pairs if ttl_seconds is None else pairs.where(F.abs(F.col("order_arrival") - F.col("line_arrival")) <= ttl_seconds * 1_000_000)


def product_sales_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(day, sku_id, lines, units, amount)`` of orders and lines with equal order ids, however far
    apart they arrived.  A line without a readable number of units counts as a line only, and one
    without a readable price adds no amount."""
    units = F.when(F.col("sku_num").rlike(r"^[0-9]+\z"), F.col("sku_num").try_cast("bigint"))
    sold = lines.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id", units.alias("units"), plain_decimal(F.col("order_price")).alias("price"))
    days = orders.where(F.col("create_date").isNotNull()).select(F.col("id").alias("order_id"), F.col("create_date").alias("day"))
    return sold.join(days, "order_id").groupBy("day", "sku_id").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0)).cast(SUM_AMOUNT).alias("amount"))


def enrich_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of the pairs' ``user_id`` to the user dimension; pairs of unknown
    accounts vanish.  Adds ``user_gender``, ``user_level`` and ``birthday``."""
    u = users.select(
        F.col("user_id").alias("_uid"), F.col("gender").alias("user_gender"),
        "user_level", "birthday",
    )
    return pairs.join(u, pairs["user_id"] == u["_uid"], "inner").drop("_uid")


def sale_detail(enriched: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide sale-detail row of each enriched pair, plus the columns in ``keep``."""
    return enriched.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "user_gender",
        age_in_365_day_years(F.col("birthday"), as_of).alias("user_age"),
        "user_level",
        plain_decimal(F.col("order_price"), "double").alias("sku_price"),
        "sku_name",
        slice_text(F.col("create_time"), 1, 10).alias("dt"),
        *keep,
    )


def build_sale_detail(
    headers: DataFrame, lines: DataFrame, users: DataFrame,
    ttl_seconds: int = DEFAULT_TTL_SECONDS, as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Orders and lines (latest per id) → interval join → users → wide rows."""
    pairs = order_line_interval_join(latest_orders(headers), latest_lines(lines), ttl_seconds)
    return sale_detail(enrich_users(pairs, users), as_of)

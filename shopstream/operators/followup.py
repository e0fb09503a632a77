"""What to do about coupon alerts: figures per day, the accounts behind them, and rings of abuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import day_of
from shopstream.operators.alerts import MILLIS_PER_MINUTE, MIN_ACCOUNTS, SLIDE_MS, WINDOW_MS, alerting_windows
from shopstream.operators.components import components
from shopstream.operators.orders import SUM_AMOUNT
from shopstream.storage import kept


def alerts_daily(events: DataFrame, min_accounts: int = MIN_ACCOUNTS, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """``(day, devices, alerts)``: alerting devices and stored alerts of each UTC day.

    At most one alert is stored per device and clock minute, so counting the minutes in which alerting
    windows end is enough, and no evidence is gathered."""
    ts = F.col("k") * slide_ms + window_ms
    minutes = alerting_windows(events, min_accounts, window_ms, slide_ms).select("mid", F.floor(ts / MILLIS_PER_MINUTE).alias("minute")).distinct()
    # Per device first: a count of distinct devices then needs no second copy of the rows.
    devices = minutes.groupBy(day_of(F.col("minute") * MILLIS_PER_MINUTE).alias("day"), "mid").agg(F.count("*").alias("alerts"))
    return devices.groupBy("day").agg(F.count("*").alias("devices"), F.sum("alerts").alias("alerts"))


def account_orders(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """``(uid, alerts, devices, first_alert_ts, orders, order_amount)`` of each account that an alert names.

    ``orders`` holds each order once.  Both sides are summed up by account before they are joined."""
    per_device = alerts.select("mid", "ts", F.explode("uids").alias("uid")).groupBy("uid", "mid").agg(F.count("*").alias("alerts"), F.min("ts").alias("ts"))
    accounts = per_device.groupBy("uid").agg(F.sum("alerts").alias("alerts"), F.count("*").alias("devices"), F.min("ts").alias("first_alert_ts"))
    spent = orders.groupBy(F.col("user_id").alias("uid")).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount"))
    return accounts.join(spent, "uid", "left").select(
        "uid", "alerts", "devices", "first_alert_ts", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("order_amount", F.lit(0)).cast(SUM_AMOUNT).alias("order_amount"))


def coupon_rings(alerts: DataFrame) -> DataFrame:
    """``(uid, ring, accounts, devices, alerts)``: accounts that alerts link through shared devices,
    directly or through others, form a ring, named after its smallest account.

    All accounts of a device are linked to its smallest one instead of to each other, so links grow
    with the alerts and not with their square."""
    named = kept(alerts.select("mid", "uids"), "alert_accounts")
    links = named.select("mid", F.explode("uids").alias("uid")).distinct()
    devices = named.groupBy("mid").agg(F.min(F.array_min("uids")).alias("first"), F.count("*").alias("alerts"))
    members = kept(components(links.join(devices, "mid").select(F.col("uid").alias("a"), F.col("first").alias("b"))), "rings")
    members = members.select(F.col("node").alias("uid"), F.col("component").alias("ring"))
    found = devices.join(members, F.col("first") == F.col("uid")).groupBy("ring").agg(F.count("*").alias("devices"), F.sum("alerts").alias("alerts"))
    sizes = members.groupBy("ring").agg(F.count("*").alias("accounts"))
    return members.join(sizes.join(found, "ring"), "ring").select("uid", "ring", "accounts", "devices", "alerts")

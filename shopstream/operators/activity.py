"""Daily active devices (DAU).

A device is active on a day when it has a start-up that day.  The DAU table keeps
each device's first start-up per day; counts per day and per hour of that first
start-up are read from it.  All operators here tolerate redelivered copies, and
all aggregate map-side before shuffling, so a very busy device costs one partial
row per task rather than one group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.dates import check_date
from shopstream.functions.time import day_of, hour_of

FIRST_STARTUP_COLUMNS = (
    "mid", "logDate", "uid", "appId", "area", "os", "channel", "logType", "version", "ts",
    "logHour", "log_seq",
)


def first_startups(startups: DataFrame) -> DataFrame:
    """One row per ``(mid, logDate)``: the start-up with the smallest ``ts``, ties to the
    smaller ``log_seq``.  ``row_number() = 1`` lets Spark cut each group to one row on the
    map side (a partial window group limit) before the shuffle."""
    w = Window.partitionBy("mid", "logDate").orderBy("ts", "log_seq")
    return (
        startups.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*FIRST_STARTUP_COLUMNS)
    )


def unseen_devices(startups: DataFrame, cutoff_ms: int, earlier: DataFrame | None = None) -> DataFrame:
    """Start-ups received at or after ``cutoff_ms`` whose ``(logDate, mid)`` was not seen
    in start-ups received before it; several of one device and day all remain.

    ``earlier`` may supply the start-ups received before the cutoff separately (each
    side then reads only its own time range); by default both come from ``startups``."""
    earlier = startups if earlier is None else earlier
    seen = earlier.where(F.col("ts") < cutoff_ms).select("logDate", "mid").distinct()
    fresh = startups.where(F.col("ts") >= cutoff_ms)
    return fresh.join(seen, ["logDate", "mid"], "left_anti").select(
        "log_seq", "mid", "uid", "ts", "logDate", "logHour"
    )


def dau_total(startups: DataFrame, date: str) -> DataFrame:
    """``(date, dau)``: distinct devices with a start-up on ``date``; 0 when none."""
    check_date(date)
    return startups.where(F.col("logDate") == date).agg(
        F.count_distinct("mid").alias("dau")
    ).select(F.lit(date).alias("date"), "dau")


def first_start_per_device(startups: DataFrame, by_day: bool = True) -> DataFrame:
    """Smallest start-up ``ts`` per device (per day when ``by_day``).  A hash aggregate of
    one long per key, with a map-side partial step."""
    keys = ["logDate", "mid"] if by_day else ["mid"]
    return startups.where(F.col("mid").isNotNull()).groupBy(*keys).agg(F.min("ts").alias("first_ts"))


def dau_hourly(startups: DataFrame, date: str, tz: str = "UTC") -> DataFrame:
    """``(logHour, count)``: devices by the hour of their first start-up on ``date``."""
    check_date(date)
    firsts = first_start_per_device(startups.where(F.col("logDate") == date))
    return firsts.groupBy(hour_of(F.col("first_ts"), tz).alias("logHour")).agg(
        F.count("*").alias("count")
    )


def new_devices(startups: DataFrame, date: str, tz: str = "UTC") -> DataFrame:
    """``(date, new_mid)``: devices whose first-ever start-up day is ``date``."""
    check_date(date)
    firsts = first_start_per_device(startups, by_day=False)
    return firsts.agg(
        F.count_if(day_of(F.col("first_ts"), tz) == F.lit(date)).alias("new_mid")
    ).select(F.lit(date).alias("date"), "new_mid")


def dau_approx(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(logDate, dau_approx)`` from a HyperLogLog++ sketch per day: mergeable, so each
    task ships one small sketch per day instead of its distinct devices."""
    return startups.groupBy("logDate").agg(
        F.approx_count_distinct("mid", rsd).alias("dau_approx")
    )


def daily_activity(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(day, dau, new_mid)`` for every day with a start-up, in one pass: per
    (device, day) first start-ups give DAU; per device first days give new devices."""
    per_day = first_start_per_device(startups)
    dau = per_day.groupBy(F.col("logDate").alias("day")).agg(F.count("*").alias("dau"))
    first_day = per_day.groupBy("mid").agg(F.min("first_ts").alias("first_ts"))
    new = first_day.groupBy(day_of(F.col("first_ts"), tz).alias("day")).agg(
        F.count("*").alias("new_mid")
    )
    return dau.join(new, "day", "left").select(
        "day", "dau", F.coalesce("new_mid", F.lit(0)).alias("new_mid")
    )


def hourly_activity(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(day, hour, dau_first)`` for every day and hour holding a first start-up."""
    per_day = first_start_per_device(startups)
    return per_day.groupBy(
        F.col("logDate").alias("day"), hour_of(F.col("first_ts"), tz).alias("hour")
    ).agg(F.count("*").alias("dau_first"))


SLICES = ("channel", "version", "area", "os", "appId")


def dau_by(firsts: DataFrame, dimension: str = "channel") -> DataFrame:
    """``(logDate, <dimension>, dau)``: active devices per day split by an attribute of
    the device's first start-up that day (channel, version, area, os or app).  Each
    device counts once per day, under the value of its first start-up."""
    if dimension not in SLICES:
        raise ValueError(f"dimension must be one of {SLICES}")
    return firsts.groupBy("logDate", dimension).agg(F.count("*").alias("dau"))


def device_retention(startups: DataFrame) -> DataFrame:
    """``(first_day, days_later, devices, cohort, rate)``: how many of the devices new on a day have a
    start-up so many calendar days later.  Each device brings the set of its active days, so the
    start-ups are never joined with themselves."""
    per_device = startups.where(F.col("mid").isNotNull()).groupBy("mid").agg(F.min("logDate").alias("first_day"), F.collect_set("logDate").alias("days"))
    back = per_device.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.datediff(F.to_date("day"), F.to_date("first_day")).alias("days_later")).agg(F.count("*").alias("devices"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return back.withColumn("cohort", cohort).withColumn("rate", F.col("devices") / F.col("cohort"))


#: Base-2 logarithm of a sketch's size; estimates are then off by about 1% at most times.
SKETCH_SIZE = 14


def daily_sketches(startups: DataFrame) -> DataFrame:
    """``(day, devices)``: a mergeable sketch of each day's active devices, a few kilobytes long."""
    return startups.groupBy(F.col("logDate").alias("day")).agg(F.hll_sketch_agg("mid", SKETCH_SIZE).alias("devices"))


def devices_over_spans(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """``(day, days, devices)``: about how many devices were active in the ``days`` days that end with
    ``day``, for every calendar day between the first and the last sketch."""
    dates = sketches.select(F.to_date("day").alias("seen"), "devices")
    calendar = dates.agg(F.min("seen").alias("a"), F.max("seen").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    wanted = calendar.withColumn("days", F.explode(F.array(*map(F.lit, spans))))
    # One row for each day of a span, so the sketches are found by an equality.
    parts = wanted.select("day", "days", F.explode(F.sequence(F.date_add("day", 1 - F.col("days")), "day")).alias("seen"))
    merged = parts.join(dates, "seen", "left").groupBy("day", "days").agg(F.hll_union_agg("devices").alias("devices"))
    return merged.select(F.date_format("day", "yyyy-MM-dd").alias("day"), "days", F.coalesce(F.hll_sketch_estimate("devices"), F.lit(0)).alias("devices"))

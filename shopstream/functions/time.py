"""Instants, days and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.dates import check_date

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, floored (microseconds are dropped)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Shift epoch milliseconds so that UTC arithmetic on the result gives wall-clock
    time in ``tz``.  Independent of the session time zone."""
    if tz.upper() == "UTC":
        return ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(ms), tz)
    return F.unix_millis(shifted)


def day_of(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond instant in zone ``tz``."""
    local = local_millis(ms, tz)
    return F.date_from_unix_date(F.floor(local / F.lit(MILLIS_PER_DAY)).cast("int")).cast("string")


def hour_of(ms: Column, tz: str = "UTC") -> Column:
    """Two-digit hour (``00``..``23``) of an epoch-millisecond instant in zone ``tz``."""
    local = local_millis(ms, tz)
    hour = F.floor(F.pmod(local, F.lit(MILLIS_PER_DAY)) / F.lit(MILLIS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def day_bounds_utc(date: str, tz: str = "UTC", slack_hours: int = 14) -> tuple[str, str]:
    """A UTC timestamp range, as SQL literals, that surely contains every instant whose
    day in ``tz`` is ``date``.  Used to turn a day predicate into a range predicate on the
    stored timestamp, which Parquet can prune by row-group statistics."""
    lo = f"timestamp'{date} 00:00:00 UTC' - INTERVAL {slack_hours} HOURS"
    hi = f"timestamp'{date} 00:00:00 UTC' + INTERVAL {24 + slack_hours} HOURS"
    return lo, hi


def recv_range_for_day(ts: Column, date: str, tz: str = "UTC", last_date: str | None = None) -> Column:
    """Range predicate on a TIMESTAMP column covering the local days ``date`` ..
    ``last_date`` (inclusive; default ``date``) in ``tz``.  Dates must be
    ``yyyy-MM-dd`` calendar days; anything else raises ``ValueError``."""
    last_date = check_date(last_date or date)
    check_date(date)
    if tz.upper() == "UTC":
        lo = F.expr(f"timestamp'{date} 00:00:00 UTC'")
        hi = F.expr(f"timestamp'{last_date} 00:00:00 UTC' + INTERVAL 1 DAY")
    else:
        lo = F.expr(day_bounds_utc(date, tz)[0])
        hi = F.expr(day_bounds_utc(last_date, tz)[1])
    return (ts >= lo) & (ts < hi)

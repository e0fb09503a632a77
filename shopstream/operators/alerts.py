"""Coupon-abuse alerts over sliding event-time windows.

A device is suspicious in a window when at least ``min_accounts`` accounts claimed
coupons on it and no event in the window viewed an item.  Windows are
``[start, start + 300 s)`` with ``start`` a multiple of the 6 s slide, so every
event lies in 50 windows.

Rather than copy every event into its 50 windows, events are dealt by device and block
of windows, an hour's worth at the default slide.  Few events lie in the windows of two
blocks, so most are shuffled once, as narrow rows, and even the busiest device's blocks
spread over all tasks.  Within its task, a block is cut into stretches: as many successive
windows as one window has slides.  The windows of a stretch are then derived one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_MS = 300_000
SLIDE_MS = 6_000
MIN_ACCOUNTS = 4
COUPON = "coupon"
CLICK = "clickItem"
MILLIS_PER_MINUTE = 60_000


def _panes_per_window(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    return window_ms // slide_ms


#: Stretches of windows in a block.
BLOCK = 12


def _dealt(events: DataFrame, n: int, slide_ms: int) -> DataFrame:
    """Events by device and block, with a copy for each block whose windows hold them.  Only claims keep
    their account and item."""
    pane = F.floor(F.col("ts") / F.lit(slide_ms))
    blocks = F.sequence(F.floor((pane - (n - 1)) / (n * BLOCK)), F.floor(pane / (n * BLOCK)))
    claimed = lambda name: F.when(F.col("eventId") == COUPON, F.col(name))
    rows = events.where(F.col("mid").isNotNull()).withColumns({"uid": claimed("uid"), "itemId": claimed("itemId")})
    return rows.withColumn("block", F.explode(blocks)).repartition("mid", "block")


def _gathered(events: DataFrame, n: int, slide_ms: int, new: Column | None = None) -> DataFrame:
    """Per ``(mid, stretch)``, where stretch ``s`` has the windows ``s * n`` to ``s * n + n - 1``, counted
    in slides since the epoch: all that these windows hold.  ``panes``, ``clicks`` and ``changed`` are
    slides with an event, with a click and with a ``new`` event, ``uids`` and ``items`` the accounts and
    items of claims by slide, and ``evs`` the events in order, where redelivered copies count once."""
    event = F.struct("ts", "eventId", "log_seq", "uid", "itemId", "new")
    blocks = _dealt(events.withColumn("new", F.lit(True) if new is None else new), n, slide_ms).groupBy("mid", "block").agg(F.array_sort(F.collect_set(event)).alias("block_evs"))
    begin = F.col("stretch") * n * slide_ms
    stretches = blocks.withColumn("stretch", F.explode(F.sequence(F.col("block") * BLOCK, F.col("block") * BLOCK + (BLOCK - 1)))).select(
        "mid", "stretch", F.filter("block_evs", lambda e: (e["ts"] >= begin) & (e["ts"] < begin + (2 * n - 1) * slide_ms)).alias("held"))
    pane = lambda e: F.floor(e["ts"] / F.lit(slide_ms))
    panes = lambda kept: F.array_distinct(F.transform(F.filter("held", kept), pane))
    claims = lambda name: F.transform(F.filter("held", lambda e: e[name].isNotNull()), lambda e: F.struct(pane(e).alias("pane"), e[name].alias("value")))
    same = lambda e, before: e["ts"].eqNullSafe(before["ts"]) & e["eventId"].eqNullSafe(before["eventId"]) & e["log_seq"].eqNullSafe(before["log_seq"])
    return stretches.where(F.size("held") > 0).select(
        "mid", "stretch",
        panes(lambda e: F.lit(True)).alias("panes"), panes(lambda e: e["eventId"] == CLICK).alias("clicks"), panes(lambda e: e["new"]).alias("changed"),
        claims("uid").alias("uids"), claims("itemId").alias("items"),
        F.filter("held", lambda e, i: e["eventId"].isNotNull() & ((i == 0) | ~same(e, F.get("held", i - 1)))).alias("evs"),
    )


def _values(claims: str | Column) -> Column:
    return F.array_distinct(F.transform(claims, lambda e: e["value"]))


def _windows(gathered: DataFrame, n: int, slide_ms: int, holding: str = "panes") -> DataFrame:
    """The windows ``k`` of each stretch that hold one of the slides in ``holding``, with their evidence."""
    k, start_ms = F.col("k"), F.col("k") * F.lit(slide_ms)
    within = lambda pane: pane.between(k, k + (n - 1))
    held = F.filter(F.sequence(F.col("stretch") * n, F.col("stretch") * n + (n - 1)),
                    lambda first: F.exists(holding, lambda pane: pane.between(first, first + (n - 1))))
    in_window = lambda name: F.filter(name, lambda e: within(e["pane"]))
    events = F.filter("evs", lambda e: (e["ts"] >= start_ms) & (e["ts"] < start_ms + n * slide_ms))
    return gathered.withColumn("k", F.explode(held)).select(
        "mid",
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + n * slide_ms).alias("window_end"),
        F.array_sort(_values(in_window("uids"))).alias("uids"),
        F.array_sort(_values(in_window("items"))).alias("itemIds"),
        F.transform(events, lambda e: e["eventId"]).alias("events"),
        F.exists("clicks", within).alias("clicked"),
    )


def device_window_profile(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """One row per ``(mid, window)`` holding an event: sorted distinct coupon accounts and
    items, every ``eventId`` ordered by ``(ts, eventId)``, and whether an item was viewed."""
    n = _panes_per_window(window_ms, slide_ms)
    return _windows(_gathered(events, n, slide_ms), n, slide_ms)


#: Windows of one device that are swept together; an hour's worth at the default slide.
SWEEP = 600


def alerting_windows(events: DataFrame, min_accounts: int = MIN_ACCOUNTS, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """``(mid, k)``: windows with at least ``min_accounts`` coupon accounts and no click.

    A claim is one interval of windows, not 50 copies.  It ends early where the account's next claim
    takes over, so an account counts once in every window.  Intervals are then turned into steps up and
    down, and a running sum over the steps tells how many accounts and clicks each window has.  Sweeps
    are cut into stretches of ``SWEEP`` windows, so no device is swept by one task alone."""
    n = _panes_per_window(window_ms, slide_ms)
    pane = F.floor(F.col("ts") / F.lit(slide_ms))
    uid = F.when(F.col("eventId") == COUPON, F.col("uid"))
    marks = events.where(F.col("mid").isNotNull() & (uid.isNotNull() | (F.col("eventId") == CLICK))).select(
        "mid", uid.alias("uid"), pane.alias("last")).distinct()
    # Clicks have no account.  They may overlap, and the pane in their key keeps them spread.
    account = Window.partitionBy("mid", "uid", F.when(F.col("uid").isNull(), F.col("last"))).orderBy("last")
    spans = marks.select(
        "mid", F.col("uid").isNotNull().cast("int").alias("accounts"), (F.col("last") - (n - 1)).alias("first"),
        F.least("last", F.lead("last").over(account) - n).alias("last"))
    cut = spans.withColumn("sweep", F.explode(F.sequence(F.floor(F.col("first") / SWEEP), F.floor(F.col("last") / SWEEP))))
    begin, end = F.greatest("first", F.col("sweep") * SWEEP), F.least("last", F.col("sweep") * SWEEP + SWEEP - 1)
    steps = cut.select("mid", "sweep", "accounts", F.explode(F.array(F.struct(begin.alias("k"), F.lit(1).alias("up")), F.struct((end + 1).alias("k"), F.lit(-1).alias("up")))).alias("step"))
    steps = steps.groupBy("mid", "sweep", "step.k").agg(
        F.sum(F.col("accounts") * F.col("step.up")).alias("accounts"), F.sum((1 - F.col("accounts")) * F.col("step.up")).alias("clicks"))
    swept = Window.partitionBy("mid", "sweep").orderBy("k")
    stretches = steps.select("mid", "k", F.sum("accounts").over(swept).alias("accounts"), F.sum("clicks").over(swept).alias("clicks"), F.lead("k").over(swept).alias("next"))
    return stretches.where((F.col("accounts") >= min_accounts) & (F.col("clicks") == 0)).select("mid", F.explode(F.sequence("k", F.col("next") - 1)).alias("k"))


def _crowded_windows(gathered: DataFrame, min_accounts: int, n: int, slide_ms: int, holding: str = "panes") -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts.  Only stretches with that many are split."""
    crowded = gathered.where(F.size(_values("uids")) >= min_accounts)
    return _windows(crowded, n, slide_ms, holding).where(F.size("uids") >= min_accounts).withColumn("ts", F.unix_millis("window_end"))


def coupon_alerts(events: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts and no click, with their
    evidence and ``ts``, the window end in epoch milliseconds."""
    n = _panes_per_window(window_ms, slide_ms)
    return _crowded_windows(_gathered(events, n, slide_ms), min_accounts, n, slide_ms).where(~F.col("clicked")).select(
        "mid", "window_end", "uids", "itemIds", "events", "ts")


def changed_windows(new: DataFrame, earlier: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                    window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """The windows with at least ``min_accounts`` coupon accounts that hold a ``new`` event, as they are
    with the ``earlier`` events.  ``alerting`` is false if an item was viewed; evidence is then left out."""
    n = _panes_per_window(window_ms, slide_ms)
    both = new.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    gathered = _gathered(both, n, slide_ms, F.col("new"))
    found = _crowded_windows(gathered.where(F.size("changed") > 0), min_accounts, n, slide_ms, "changed")
    shown = [F.when(~F.col("clicked"), F.col(name)).alias(name) for name in ("uids", "itemIds", "events")]
    return found.select("mid", "ts", "window_end", *shown, (~F.col("clicked")).alias("alerting"))


def alerts_per_minute(alerts: DataFrame) -> DataFrame:
    """At most one alert per device and clock minute of ``ts``: the latest one, stored
    under id ``mid:minute``.  An alert ending exactly on a minute boundary belongs to
    the minute that starts there."""
    minute = F.floor(F.col("ts") / F.lit(MILLIS_PER_MINUTE))
    w = Window.partitionBy("mid", "_minute").orderBy(F.col("ts").desc())
    return (
        alerts.withColumn("_minute", minute)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            F.concat_ws(":", F.col("mid"), F.col("_minute").cast("string")).alias("id"),
            "mid", "uids", "itemIds", "events", "ts",
        )
    )

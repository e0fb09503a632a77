"""App log intake: parse, stamp, route, quarantine and type the raw messages.

Input rows are ``(log_seq, collector, recv_ts, body)``.  The intake is at least
once: a redelivered message repeats the whole row with the same ``log_seq``.  Each
row-level output therefore keeps one row per distinct ``log_seq``.  Copies are
identical whole rows, so the dedup is a ``distinct`` of the output columns: a hash
aggregation with a map-side step, run after the body has been reduced to narrow
typed columns.  Aggregating operators downstream are insensitive to copies and skip
the dedup altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions import json as js
from shopstream.functions.time import day_of, epoch_millis, hour_of

# The routing rule tests the raw body for these nine characters, quotes included.
STARTUP_MARKER = '"startup"'

UNPARSEABLE = "unparseable"
MISSING_MID = "missing_mid"


def parse_logs(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the parsed body and the derived routing columns to raw log rows.

    Adds ``obj`` (VARIANT of the body when it is a JSON object, else null), ``ts``
    (receive time in epoch milliseconds, the time stamped into the log), ``topic``
    (null for unparseable bodies), ``reason`` (null for accepted messages) and
    ``logDate``/``logHour`` of ``ts`` in ``tz``.
    """
    df = js.parsed_once(
        raw.select("log_seq", "recv_ts", "body", epoch_millis(F.col("recv_ts")).alias("ts")),
        "obj", js.parse_json_object(F.col("body")),
    )
    startup_text = F.coalesce(F.col("body").contains(STARTUP_MARKER), F.lit(False))
    topic = F.when(startup_text, F.lit(schemas.STARTUP_TOPIC)).otherwise(F.lit(schemas.EVENT_TOPIC))
    return _routed(df.withColumn("topic", F.when(F.col("obj").isNotNull(), topic)), tz)


def parse_messages(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """The same for messages ``(log_seq, topic, value)`` that were stamped and routed before: the
    time comes from the message and the topic is the one it was published to."""
    df = js.parsed_once(messages.select("log_seq", "topic", F.col("value").alias("body")), "obj", js.parse_json_object(F.col("body")))
    ts = F.try_variant_get("obj", "$.ts", "long")
    return _routed(df.select("log_seq", F.timestamp_millis(ts).alias("recv_ts"), "body", ts.alias("ts"), "obj", "topic"), tz)


def _routed(df: DataFrame, tz: str) -> DataFrame:
    return df.select(
        "*",
        F.when(F.col("obj").isNull(), F.lit(UNPARSEABLE))
        .when(~js.is_nonempty_string_field(F.col("obj"), "mid"), F.lit(MISSING_MID))
        .alias("reason"),
        day_of(F.col("ts"), tz).alias("logDate"),
        hour_of(F.col("ts"), tz).alias("logHour"),
    )


def route_by_type(parsed: DataFrame) -> DataFrame:
    """The same rows, routed by their type: only a log whose ``logType`` is the text ``startup`` is a
    start-up, wherever else that word stands."""
    is_startup = js.field_text(F.col("obj"), "logType") == "startup"
    return parsed.withColumn("topic", F.when(is_startup, F.lit(schemas.STARTUP_TOPIC)).otherwise(F.lit(schemas.EVENT_TOPIC)))


def stamp_logs(parsed: DataFrame) -> DataFrame:
    """``(log_seq, ts, value)`` for every JSON-object body, with key ``ts`` set to the
    receive time; the client's ``ts`` is discarded and every other key kept."""
    return (
        parsed.where(F.col("obj").isNotNull())
        .select("log_seq", "ts", js.with_field(F.col("obj"), "ts", F.col("ts")).alias("value"))
        .distinct()
    )


def route_logs(parsed: DataFrame) -> DataFrame:
    """``(log_seq, topic)`` for every JSON-object body, by the substring rule: a body
    containing ``"startup"`` anywhere goes to start-ups, everything else to events."""
    return parsed.where(F.col("topic").isNotNull()).select("log_seq", "topic").distinct()


def log_rejects(parsed: DataFrame) -> DataFrame:
    """``(log_seq, reason, body)`` of messages that cannot be typed: unparseable bodies
    and objects without a non-empty string ``mid``."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("log_seq", "reason", "body")
        .distinct()
    )


def archive_lines(parsed: DataFrame) -> DataFrame:
    """``(dt, log_seq, line)``: each stamped log as one line of JSON, by UTC receive day."""
    return (
        parsed.where(F.col("obj").isNotNull())
        .select(
            day_of(F.col("ts")).alias("dt"),
            "log_seq",
            js.with_field(F.col("obj"), "ts", F.col("ts")).alias("line"),
        )
        .distinct()
    )


def _typed(parsed: DataFrame, fields: tuple[str, ...], startup: bool) -> DataFrame:
    topic = schemas.STARTUP_TOPIC if startup else schemas.EVENT_TOPIC
    cols = [js.field_text(F.col("obj"), f).alias(f) for f in fields]
    return parsed.where((F.col("topic") == topic) & F.col("reason").isNull()).select(
        "log_seq", *cols, "ts", "logDate", "logHour"
    )


def startup_rows(parsed: DataFrame) -> DataFrame:
    """Start-up rows without the per-``log_seq`` dedup, for aggregations that are
    insensitive to redelivered copies."""
    return _typed(parsed, schemas.STARTUP_FIELDS, startup=True)


def event_rows(parsed: DataFrame) -> DataFrame:
    """Event rows without the per-``log_seq`` dedup."""
    return _typed(parsed, schemas.EVENT_FIELDS, startup=False)


def startup_logs(parsed: DataFrame) -> DataFrame:
    """Typed start-up rows, one per distinct ``log_seq``."""
    return startup_rows(parsed).distinct()


def event_logs(parsed: DataFrame) -> DataFrame:
    """Typed event rows, one per distinct ``log_seq``; numeric ids become text."""
    return event_rows(parsed).distinct()

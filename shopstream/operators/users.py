"""The user dimension: snapshot scan, ages, and merging user changes into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.dates import age_in_365_day_years
from shopstream.functions.images import count_rows, image_map, image_value
from shopstream.operators.changes import DELETE, INSERT, UPDATE, USER_TABLE, row_entries

DEFAULT_AS_OF = "2026-05-15"


def user_dimension(users: DataFrame) -> DataFrame:
    """Every user row as stored, plus ``user_id``: the id as decimal text, which is how
    orders and logs name accounts."""
    return users.select(
        "id", F.col("id").cast("string").alias("user_id"), "login_name", "nick_name", "name",
        "phone_num", "email", "user_level", "birthday", "gender", "create_time",
    )


def user_ages(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(id, birthday, age)``: whole 365-day periods from birthday to ``as_of``."""
    return users.select("id", "birthday", age_in_365_day_years(F.col("birthday"), as_of).alias("age"))


def user_change_images(changes: DataFrame) -> DataFrame:
    """``(id, seq, row_index, kind, image)`` for each changed user row, one per distinct
    ``(change_seq, row_index)``.  Deletes take their id from the before image."""
    entries = row_entries(changes).where(
        (F.col("table_name") == USER_TABLE)
        & F.col("event_type").isin(INSERT, UPDATE, DELETE)
        & (count_rows(F.col("row_changes")) > 0)
    )
    rows = entries.select(
        "change_seq", F.col("event_type").alias("kind"),
        F.posexplode("row_changes").alias("row_index", "rc"),
    )
    after = image_map(F.col("rc.after"))
    before = image_map(F.col("rc.before"))
    id_text = F.coalesce(image_value(after, "id"), image_value(before, "id"))
    return rows.select(
        id_text.try_cast("bigint").alias("id"), "change_seq", F.col("row_index").cast("int"), "kind",
        F.when(F.col("kind") != DELETE, after).alias("image"),
    ).where(F.col("id").isNotNull()).dropDuplicates(["change_seq", "row_index"])


def merge_user_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply user inserts, updates and deletes, in ``(change_seq, row_index)`` order, to
    the snapshot.

    Per id, the state after the last delete is what counts: a column takes the value of
    the latest image after that delete naming it (null included); unnamed columns keep
    the snapshot value when the id was never deleted.  An id is present when it was never
    deleted, or when an insert follows its last delete.  Everything is an aggregation per
    ``(id, column)`` or per id, so a busy account never lands whole in one task.
    """
    imgs = user_change_images(changes).withColumn("pos", F.struct("change_seq", "row_index"))
    per_id = imgs.groupBy("id").agg(
        F.max(F.when(F.col("kind") == DELETE, F.col("pos"))).alias("last_delete"),
        F.max(F.when(F.col("kind") == INSERT, F.col("pos"))).alias("last_insert"),
    )
    pairs = imgs.where(F.col("kind") != DELETE).select(
        "id", "pos", F.explode(F.map_entries("image")).alias("kv")
    ).where(F.col("kv.key").isin(*schemas.USER_COLUMNS))
    pairs = pairs.join(per_id.select("id", "last_delete"), "id").where(
        F.col("last_delete").isNull() | (F.col("pos") > F.col("last_delete"))
    )
    latest = pairs.groupBy("id", F.col("kv.key").alias("col")).agg(
        F.max_by(F.struct(F.col("kv.value").alias("v")), F.col("pos")).alias("named")
    )
    wide = latest.groupBy("id").pivot("col", list(schemas.USER_COLUMNS)).agg(F.first("named"))
    changed = per_id.join(wide, "id", "left")
    snap = snapshot.select("id", *[F.col(c).alias(f"_s_{c}") for c in schemas.USER_COLUMNS])
    merged = snap.join(changed, "id", "full_outer")
    present = F.col("last_delete").isNull() | (
        F.col("last_insert").isNotNull() & (F.col("last_insert") > F.col("last_delete"))
    )
    out = []
    for c in schemas.USER_COLUMNS:
        named = F.col(c) if c in wide.columns else F.lit(None)
        out.append(
            F.when(named.isNotNull(), named["v"])
            .when(F.col("last_delete").isNull(), F.col(f"_s_{c}"))
            .alias(c)
        )
    return merged.where(present).select("id", *out)

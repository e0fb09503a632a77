"""Dense row numbers (1, 2, 3 ... without ties) that never put a whole group in one task.

``row_number()`` over a window sends every row of a group to a single task, which
fails when one group (a popular keyword, a kiosk device) holds a large share of the
data.  Here the rows are range-partitioned on ``(group, order)`` instead, so Spark's
sampling splits a large group over many tasks; each task numbers its rows locally,
and per-task counts (one small row per group and task) give each task's offset.

The numbered rows are checkpointed to the session's checkpoint directory so that
the two reads of them (counts and final join) see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add column ``name``: the 1-based position of each row within its ``group`` by
    ``order``.  ``order`` must be a total order within a group for ranks to be stable."""
    group = list(group)
    sort_cols = [F.col(g).asc() for g in group] + list(order)
    tagged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(*group, "_pid").agg(
        F.count("*").alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_g_{g}") for g in group], F.col("_pid").alias("_opid"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    conds = [tagged["_pid"] == offsets["_opid"]] + [
        tagged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group
    ]
    joined = tagged.join(offsets, reduce(lambda a, b: a & b, conds))
    rank = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, rank.cast("bigint")).select(*df.columns, name)

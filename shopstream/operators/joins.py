"""Joins of a small side to a large one, with the names of the join they stand for.

Spark measures both sides while the job runs.  It sends the small side to every task when that
fits ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and shuffles both sides otherwise, so a
dimension that outgrows the limit costs a shuffle instead of failing executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def broadcast_inner_join(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Inner join keeping repeated keys on both sides; null keys never match."""
    return small.join(large, key, "inner")


def broadcast_right_join(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Every row of ``large`` with each matching ``small`` row, or once with nulls."""
    return small.join(large, key, "right")


def broadcast_left_join(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Every ``small`` row with each matching ``large`` row, or once with nulls."""
    return small.join(large, key, "left")

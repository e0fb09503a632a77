"""Idempotent table sinks on plain Parquet.

Each micro-batch is written to its own ``batch_id=N`` partition (under the table's
own partition column) with dynamic partition overwrite: replaying batch ``N`` after
a failure rewrites exactly the same folders, so nothing is added twice.

``KeyedTable`` gives upsert semantics without a table format: readers resolve the
latest row per key across batches, and ``compact`` rewrites the table to one row
per key as an ordinary Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COL = "batch_id"


def read_parquet_or_empty(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a sink's Parquet folder with its declared schema; a sink that no batch has
    written yet (an empty input) reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet", **options) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
       .partitionBy(*partition_cols).format(fmt).save(path))


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with upsert-by-key semantics.

    ``order`` ranks the rows of one key; the first row wins.  ``partition_by`` is the
    table's own partition column (for example a day)."""

    path: str
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    partition_by: str | None = None

    def _partitions(self) -> list[str]:
        return ([self.partition_by] if self.partition_by else []) + [BATCH_COL]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; writing the same batch again changes nothing."""
        _overwrite_partitions(df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")),
                              self.path, self._partitions())

    def write_batches(self, df: DataFrame) -> None:
        """Write rows that already carry ``batch_id``, many batches in one job."""
        _overwrite_partitions(df, self.path, self._partitions())

    def read(self, spark: SparkSession, schema: StructType, where: Column | None = None) -> DataFrame:
        """Latest row per key.  ``schema`` is the written schema (batch id excluded)."""
        full = StructType(schema.fields + [_batch_field()])
        rows = read_parquet_or_empty(spark, full, self.path)
        w = Window.partitionBy(*self.keys).orderBy(*self.order)
        latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        if where is not None:
            latest = latest.where(where)
        return latest

    def read_batch(self, spark: SparkSession, schema: StructType, batch_id: int) -> DataFrame:
        """The rows of one batch as written."""
        full = StructType(schema.fields + [_batch_field()])
        return read_parquet_or_empty(spark, full, self.path).where(F.col(BATCH_COL) == int(batch_id)).drop(BATCH_COL)

    def compact(self, spark: SparkSession, schema: StructType, new_path: str) -> "KeyedTable":
        """Rewrite to one row per key in a new folder (as batch 0) and return it."""
        target = KeyedTable(new_path, self.keys, self.order, self.partition_by)
        target.write_batch(self.read(spark, schema).drop(BATCH_COL), 0)
        return target


def _batch_field() -> StructField:
    return StructField(BATCH_COL, LongType(), True)


@dataclass(frozen=True)
class AppendLog:
    """An append-only Parquet log; each batch lands in its own folder, so a replayed
    batch replaces its own rows instead of adding them again."""

    path: str
    partition_by: str | None = None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        parts = ([self.partition_by] if self.partition_by else []) + [BATCH_COL]
        _overwrite_partitions(df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")), self.path, parts)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType(schema.fields + [_batch_field()])
        return read_parquet_or_empty(spark, full, self.path).drop(BATCH_COL)


@dataclass(frozen=True)
class SeenKeys:
    """The keys that a job's batches have handled, in daily folders.

    Redelivered copies carry the time of their first delivery, so a batch is compared with the
    folders of its own days only.  No row is too late, and nothing is held in memory."""

    path: str
    key: str
    time: str

    def _unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        # Dealt by key first: copies are then found among few rows, not by sorting all that a task reads.
        rows = df.repartition(self.key).dropDuplicates([self.key]).withColumn("_day", F.to_date(self.time).cast("string"))
        days = [r[0] for r in rows.select("_day").distinct().collect()]
        schema = StructType([df.schema[self.key], StructField("_day", StringType()), _batch_field()])
        earlier = read_parquet_or_empty(df.sparkSession, schema, self.path).where(F.col("_day").isin(days) & (F.col(BATCH_COL) < int(batch_id)))
        return rows.join(earlier.select(self.key), self.key, "left_anti")

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """One row for each key of ``df`` that no batch before ``batch_id`` had; remembers nothing."""
        return self._unseen(df, batch_id).drop("_day").select(df.columns)

    def first_seen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """One row for each key of the batch that no earlier batch had; remembers those keys."""
        # Not cached: nobody could tell when the caller is done with it, and the comparison is cheap to repeat.
        fresh = self._unseen(df, batch_id)
        _overwrite_partitions(fresh.select(self.key, "_day", F.lit(int(batch_id)).cast("long").alias(BATCH_COL)), self.path, ["_day", BATCH_COL])
        return fresh.drop("_day").select(df.columns)


def write_text_batch(df: DataFrame, path: str, partition_by: str, batch_id: int) -> None:
    """Write a one-column text frame as compressed lines under ``partition_by`` and batch folders;
    replaying the batch rewrites the same folders."""
    _overwrite_partitions(df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")),
                          path, [partition_by, BATCH_COL], fmt="text", compression="gzip")


def preview(df: DataFrame, n: int = 1000) -> None:
    """Print the first ``n`` rows of a micro-batch for inspection."""
    df.show(n, truncate=False)


def publish_to_kafka(df: DataFrame, bootstrap_servers: str) -> None:
    """Publish rows ``(topic, value)`` to their topics, without keys, in one batch write.
    Needs Spark's Kafka connector on the cluster; inside ``foreachBatch`` this is the
    topic sink of the collector and change-reader jobs."""
    (df.select("topic", F.col("value").cast("string").alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())

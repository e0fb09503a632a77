"""Batch and streaming readers of the four inputs.

Batch reads go through ``spark.read.schema(...).parquet``, so filters and column
selections reach the Parquet scan.  Stream reads use the file source with the same
schema; a Kafka topic with the same columns can replace it (see ``topic_stream``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "app_logs": schemas.APP_LOGS,
    "db_changes": schemas.DB_CHANGES,
    "user_info": schemas.USER_INFO,
    "dash_requests": schemas.DASH_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log intake.  Parsing JSON bodies dominates every plan over it."""
    return read_table(spark, data_dir, "app_logs")


def db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def dash_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dash_requests")


def _stream_glob(path: str) -> str:
    """The file source needs a directory or a glob; a single file becomes a glob that
    matches only itself."""
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """Read Parquet files under ``path`` as a stream.  Offsets (the set of files read)
    are committed in the query's checkpoint, so a restart resumes after the last
    committed batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader.parquet(_stream_glob(path))


BEGINNING, END = "beginning", "end"


def stream_from(spark: SparkSession, path: str, schema: StructType, start: str = BEGINNING, job_root: str | None = None, **options) -> DataFrame:
    """Read the files under ``path`` as a stream from its beginning, or from its end: then only what
    arrives after the start is read.

    A job that starts at the end keeps that position under ``job_root``, beside its checkpoint.  When it
    starts again it resumes after its last committed batch, so nothing that came in between is lost."""
    if start not in (BEGINNING, END):
        raise ValueError(f"start must be {BEGINNING!r} or {END!r}, got {start!r}")
    stream = stream_table(spark, path, schema, **options)
    if start == BEGINNING:
        return stream
    if job_root is None:
        raise ValueError("a job that starts at the end needs a folder for its position")
    position = os.path.join(job_root, "_start")
    try:
        last = spark.read.schema("modified timestamp").parquet(position).first()[0]
    except AnalysisException:
        files = spark.read.schema(schema).parquet(path)
        last = files.agg(F.max("_metadata.file_modification_time")).first()[0]
        spark.createDataFrame([(last,)], "modified timestamp").coalesce(1).write.parquet(position)
    return stream if last is None else stream.where(F.col("_metadata.file_modification_time") > F.lit(last))


def stream_input(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **options)


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Subscribe to one Kafka topic and keep the message value as text, starting at the
    latest offset when the checkpoint holds none.  Requires the Spark Kafka connector on
    the cluster's classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .selectExpr("CAST(value AS STRING) AS value", "timestamp AS arrival_ts", "topic")
    )


def user_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "user_info",
    num_partitions: int = 64,
    lower_id: int | None = None,
    upper_id: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the whole user table over JDBC, split into ``num_partitions`` id ranges so
    that executors read it in parallel instead of one connection pulling every row.
    Without bounds the whole table is read by one task.  The result has the columns of
    ``schemas.USER_INFO``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_id is not None and upper_id is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", lower_id)
                  .option("upperBound", upper_id).option("numPartitions", num_partitions))
    return reader.load().select(*[f.name for f in schemas.USER_INFO.fields])

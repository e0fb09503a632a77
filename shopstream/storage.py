"""Where jobs keep what they write: under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant folder; jobs
read it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; ``ValueError`` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured checkpoint directory."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.  Later steps then
    neither repeat the work nor depend on files of an executor that may be lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, in whatever store Spark keeps it.  Callers pass only folders that they wrote
    themselves in the same run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

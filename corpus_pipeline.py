"""A corpus pipeline: from raw documents to the token ids of clean, distinct ones.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the
same columns; the last returns ids.  ``run`` writes every stage's result as Parquet under the
session's checkpoint folder, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontamination, near_duplicates, pieces, secret_scan, toxicity
from shopstream.storage import kept


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.toxicity(rows, model).where("toxicity < 0.5").select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as structs ``doc``, with a number ``row`` that tells them all apart, also
    those with equal or null ids.  Numbers depend on how a table is read, so they are written once."""
    return kept(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row if
    several have that id.  A document without an id stays only if none of its group has one."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "doc.text"), shingle_words=5, percent=80, id_column="row")
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    rows = numbered(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.benchmark_matches(rows.select("row", "doc.text"), items, id_column="row")
    return rows.join(leaks.select("row").distinct(), "row", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by their kind; the number of characters follows.  Reviewed findings teach what a
    secret looks like."""
    masked = secret_scan.redact_secrets(docs, secret_scan.fit(spark.read.parquet(f"{folder}/secret_findings.parquet")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ids, and the byte span of each piece in the text."""
    return pieces.encode(docs.select("doc_id", "text"), pieces.model_path()).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

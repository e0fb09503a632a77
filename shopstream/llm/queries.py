"""The operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark``,
``pages``, ``embeddings`` and ``secret_findings``, each a Parquet file or folder.  Every query reads its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.storage import kept, run_folder

from . import collocations, decontamination, licenses, near_duplicates, neighbours, pages, periodic_runs, pieces, secret_review, secret_scan, token_files, toxicity
from . import quality as text_quality


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(of: int) -> Column:
    """A document's part of a split into ``of`` parts, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def _decided(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document.  One third of the ids is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), _part(3) == 1
    model = text_quality.fit(docs, _table(spark, folder, "labels"), keep=~held_out)
    return _decided(text_quality.quality(docs.select("doc_id", "text"), model), "quality", held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  One fifth of the ids is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), _part(5) == 0
    model = toxicity.fit(docs, _table(spark, folder, "labels"), keep=~held_out)
    return _decided(toxicity.toxicity(docs.select("doc_id", "text"), model), "toxicity", held_out)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and of the text
    decoded from them, to compare encodings across systems."""
    model = pieces.model_path()
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    ids = F.col("pieces.ids")
    return encoded.select("doc_id", ids.alias("ids"), pieces.decode(ids, model).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.fit(docs))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by rule, the rules' spans as a digest, and all spans."""
    found = F.col("secrets")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    model = secret_scan.fit(_table(spark, folder, "secret_findings"))
    return secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"), model).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter(found, lambda s: s["kind"] != "other")).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans"),
    )


def reviewed_secrets(spark: SparkSession, folder: str, threshold: float = 0.5, report_path: str | None = None) -> DataFrame:
    """The secrets that the network adds to those found by rules.  Their precision and recall by the
    reviewers' verdicts are written to ``report_path``."""
    reviewed = kept(secret_review.review_findings(_table(spark, folder, "secret_findings"), threshold), "secret_review")
    secret_review.added_quality(reviewed).write.parquet(report_path or run_folder(spark, "secret_review_report"))
    return reviewed


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read each back by its key, and return its place and
    the CRC-32 of its ids."""
    docs, path = _table(spark, folder, "documents"), run_folder(spark, "token_files")
    token_files.write_tokens(docs, path, token_files.tokenizer_path(), end_id=0)
    return token_files.read_tokens(spark, path, docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, and its length."""
    found = pages.main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.top_collocations(_table(spark, folder, "documents"), top=2000)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``docs``: how many each document has, its longest one, and digests of all
    runs and of the text with one period left of each."""
    longest = lambda a, b: F.when(b["length"] > a["length"], b).otherwise(a)
    rows = periodic_runs.periodic_runs(docs).withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), longest))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

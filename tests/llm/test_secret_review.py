"""Secrets that the network adds.  Findings made here are invented."""

import os

from pyspark.sql import functions as F

from shopstream.llm import queries, secret_review, secret_scan

SCHEMA = "finding_id long, line string, start int, length int, rule string, is_secret boolean"


def test_added_secrets_by_verdicts(spark, sf_medium, tmp_path):
    report = str(tmp_path / "report")
    rows = queries.reviewed_secrets(spark, sf_medium, report_path=report).collect()
    findings = {r.finding_id: r for r in spark.read.parquet(os.path.join(sf_medium, "secret_findings.parquet")).collect() if r.rule is None}
    assert {r.finding_id for r in rows} == findings.keys() and len(rows) == len(findings)
    assert all(r.candidate == findings[r.finding_id].line[findings[r.finding_id].start :][: findings[r.finding_id].length] for r in rows)
    share = lambda verdict: sum(r.added for r in rows if r.is_secret is verdict) / sum(r.is_secret is verdict for r in rows)
    assert share(True) >= 0.9 and share(False) <= 0.1
    stated = spark.read.parquet(report).first()
    assert stated.recall == share(True) and stated.precision == stated.right / stated.added


def test_verdicts_do_not_reach_their_own_line(spark, sf_small):
    findings = spark.read.parquet(os.path.join(sf_small, "secret_findings.parquet"))
    line = findings.where("rule is null and is_secret").orderBy("finding_id").first().line
    turned = findings.withColumn("is_secret", F.when(F.col("line") == line, ~F.col("is_secret")).otherwise(F.col("is_secret")))
    before, after = ({r.finding_id: r.score for r in secret_review.review_findings(f).join(findings.where(F.col("line") == line), "finding_id").select("finding_id", "score").collect()} for f in (findings, turned))
    assert before and before == after


def test_findings_without_verdicts_and_no_findings(spark):
    key = "q8ZrT2vLw9XkB4nM" * 8
    rows = [(1, f"pwd {key}", 4, len(key), None, None), (2, f"pwd {key}", 4, len(key), None, None), (3, "\U0001f527 x", 2, 1, "assigned", None)]
    found = secret_review.review_findings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.finding_id, r.candidate) for r in found} == {(1, key), (2, key)} and found[0].score == found[1].score
    assert secret_review.review_findings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_all_of_a_long_candidate_is_read():
    model = secret_scan.default_model()
    plain, key = "summer-garden-" * 8, "q8ZrT2vLw9XkB4nMh3Yc7Vd5Js1Pf6Gt0RbA2mKx9WzQ4eUn"
    score = lambda text: float(model.scores(text, [("other", 0, len(text))])[0])
    assert score(key + plain) > score(plain) and score(plain + key + plain) > score(plain)

"""What a character network adds to the secrets that rules find, measured by reviewers' verdicts.

Findings are split into parts by their line.  Each part is scored by a network that learned from the
other parts, so no score depends on a verdict on its own line, and the figures hold for new lines.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.storage import kept

from .secret_scan import TRAINING_FINDINGS, Model, default_model, train_on

PARTS = 4
_PLACE = ("line", "start", "length")


def _part(line: str = "line"):
    return F.pmod(F.xxhash64(line), F.lit(PARTS)).cast("int")


def models_by_part(findings: DataFrame, max_rows: int = TRAINING_FINDINGS) -> dict[int, Model]:
    """For each part, a network trained on findings of the others, in a task of its own.  At most
    ``max_rows`` reviewed findings train one network; they are chosen by a hash of their line."""
    reviewed = findings.select(*_PLACE, "is_secret").dropna().withColumn("own", _part())
    place = F.row_number().over(Window.partitionBy("own").orderBy(F.xxhash64(*_PLACE), *_PLACE, "is_secret"))
    chosen = reviewed.withColumn("place", place).where(F.col("place") <= max_rows // (PARTS - 1))
    others = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).where("part != own")

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        model = train_on(rows.sort_values(["own", "place"]).to_dict("records"))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "model": [pickle.dumps(model)]})

    found = others.groupBy("part").applyInPandas(trained, "part int, model binary").collect()
    return {r.part: pickle.loads(r.model) for r in found}


def review_findings(findings: DataFrame, threshold: float = 0.5, max_rows: int = TRAINING_FINDINGS) -> DataFrame:
    """``(finding_id, candidate, is_secret, score, added)`` of the findings that no rule made.

    ``findings`` have a ``line``, ``start`` and ``length`` of the candidate in code points (never null), the
    ``rule`` that flagged them and ``is_secret``, both possibly null.  All reviewed findings train, those
    of rules too; without any, the network knows generated ones only.  ``added`` says whether the score
    reaches ``threshold``.  Equal places in equal lines are scored once."""
    models = models_by_part(findings, max_rows)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["line"], batch["start"], batch["length"], batch["part"])
            batch["score"] = [float(models.get(part, default_model()).scores(line, [("other", start, start + length)])[0]) for line, start, length, part in rows]
            yield batch.drop(columns="part")

    open_findings = findings.where(F.col("rule").isNull())
    places = open_findings.select(*_PLACE).distinct().withColumn("part", _part())
    scores = kept(places.mapInPandas(scored, "line string, start int, length int, score double"), "secret_scores")
    return open_findings.join(scores, list(_PLACE)).select(
        "finding_id", F.substring("line", F.col("start") + 1, F.col("length")).alias("candidate"), "is_secret", "score",
        (F.col("score") >= threshold).alias("added"))


def added_quality(reviewed: DataFrame) -> DataFrame:
    """One row ``(added, right, secrets, precision, recall)`` over the findings with a verdict; a share
    of nothing is null."""
    counts = reviewed.where(F.col("is_secret").isNotNull()).agg(
        F.count_if("added").alias("added"), F.count_if(F.col("added") & F.col("is_secret")).alias("right"), F.count_if("is_secret").alias("secrets"))
    return counts.select("*", F.try_divide("right", "added").alias("precision"), F.try_divide("right", "secrets").alias("recall"))

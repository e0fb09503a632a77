"""The stages of the corpus pipeline on made-up documents, keys and insults included."""

import os
import random

import corpus_pipeline


def small_corpus(spark, folder):
    """Documents with columns that stages might use themselves, null and repeated ids, and odd texts."""
    rng = random.Random(1)
    words = [a + b for a in ("ka", "lo", "mi", "ne") for b in ("ro", "su", "ta", "ve", "zu")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item, long = text(40), text(300)
    rows = [(k, f"vile filth {text(20)} vile filth" if k % 3 == 0 else text(60)) for k in range(120)]
    rows += [(200, long), (201, long + " end"), (202, f"{text(30)} {item} {text(30)}"), (203, text(30) + " password: aB3xY9kLm2Qr7 " + text(9))]
    rows += [(204, None), (204, ""), (None, text(25)), (205, text(200_000))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "x", 0.9) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row int, doc string, toxicity double")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 3 == 0)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    findings = [("pwd q8ZrT2vLw9XkB4nM", 4, 16, True), ("commit 5f2a9c01d7e3b846", 7, 16, False)]
    spark.createDataFrame(findings, "line string, start int, length int, is_secret boolean").write.parquet(f"{folder}/secret_findings.parquet")
    return dict(rows), long


def test_stages(spark, tmp_path):
    folder = os.path.join(tmp_path, "corpus")
    texts, long = small_corpus(spark, folder)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.kept(stage(spark, docs, folder), "stage")
        kept[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == columns
            assert {(r.row, r.doc, r.toxicity) for r in kept[name]} == {(7, "x", 0.9)}
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not [i for i in ids["toxicity"] if i is not None and i < 120 and i % 3 == 0]
    assert {k for k in range(120) if k % 3} | {200, 201, 202, 203, 205, None} <= set(ids["toxicity"])
    assert 200 in ids["near duplicates"] and 201 not in ids["near duplicates"]
    assert set(ids["near duplicates"]) - set(ids["benchmark decontamination"]) == {202}
    masked = {r.doc_id: r for r in kept["secrets"]}
    assert "aB3xY9kLm2Qr7" not in masked[203].text and masked[203].n_chars == len(masked[203].text)
    assert masked[200].text == long
    assert len(kept["encoding"]) == len(kept["secrets"])

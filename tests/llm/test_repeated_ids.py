"""Rows with equal or null ids, on small made-up tables."""

import random
import zlib

import corpus_pipeline
from shopstream.llm import token_files

ROWS = [(3, "three"), (1, "one"), (1, "one"), (1, "another one"), (None, "without an id"), (None, None), (2, "")]


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "store"), token_files.tokenizer_path())
    found = token_files.read_tokens(spark, str(tmp_path / "store"), docs.select("doc_id")).orderBy("start").collect()
    ids = lambda t: b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    order = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(((r.key, bytes(r.ids)) for r in found), key=order) == sorted(((i, ids(t)) for i, t in ROWS), key=order)
    assert [r.key for r in found] == [None, None, 1, 1, 1, 2, 3]
    assert [r.start for r in found] == [sum(len(r.ids) // 4 for r in found[:i]) for i in range(len(found))]


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, leak = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (5, c), (5, d), (5, leak), (None, leak + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    order = lambda r: zlib.crc32(repr(tuple(r)).encode())
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=order) == sorted([(1, a), (None, b), (5, c), (5, d), (5, leak)], key=order)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=order) == sorted(rows[:8], key=order)

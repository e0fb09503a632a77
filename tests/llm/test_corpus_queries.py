"""The corpus queries against plain Python over whole small tables, odd rows included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shopstream.llm import pieces, queries, token_files


def tables():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, name) for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, name))]


@pytest.fixture(scope="module", params=tables(), ids=os.path.basename)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_digests(spark, folder, texts):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    found = by_id(queries.piece_digests(spark, folder))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        ids = processor.encode(t)
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(processor.decode(ids)))


def test_secret_spans(spark, folder, texts):
    rules = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    found = by_id(queries.secret_spans(spark, folder))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        spans = [(m.start(), n, k, m.end()) for n, (k, (p, g, least)) in enumerate(rules.items()) for m in re.finditer(p, t) if len(m[g]) >= least]
        want = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
        assert found[i].base_sha256 == sha(want)
        assert set(want.split(",")) - {""} <= set(found[i].spans.split(","))
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s[2] == k for s in spans) for k in rules)


def test_near_duplicate_documents(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, both in shared.items():
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_nearest_vectors(spark, folder):
    import numpy as np

    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    good = {i: np.array(v, float) for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert found.keys() == {i for i in good if i % 20 == 0}
    for q, got in found.items():
        want = sorted(((-sum(good[q] * v), i) for i, v in good.items() if i != q))[:20]
        assert [g[:2] for g in got] == [(n + 1, i) for n, (_, i) in enumerate(want)]
        assert all(math.isclose(g[2], -s, rel_tol=1e-12, abs_tol=1e-12) for g, (s, _) in zip(got, want))


def test_token_file_digests(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    found = by_id(queries.token_file_digests(spark, folder))
    assert found.keys() == texts.keys()
    start = 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]
        raw = b"".join(x.to_bytes(4, "little") for x in ids)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)


def test_benchmark_leaks(spark, folder, texts):
    plain = lambda t: " ".join((t or "").lower().split())
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    whole = {(d, i) for d, t in texts.items() for i, item in items.items() if item and f" {item} " in f" {plain(t)} "}
    assert whole <= found
    assert len(found - whole) <= len(whole) / 5


def test_license_notices(spark, folder, texts):
    lines = {(d, n): line for d, t in texts.items() for n, line in enumerate(t.split("\n"))}
    found = {(r.doc_id, r.paragraph): r for r in queries.license_notices(spark, folder).collect()}
    stated = {k for k, line in lines.items() if re.fullmatch(r"(This work is licensed|Licensed|Released) under .*(License|4\.0).*", line)}
    assert stated <= found.keys()
    assert all(found[k].confirmed for k in stated)
    assert all(r.family in ("Apache", "MIT", "GPL", "CC BY-NC", "CC BY") for k, r in found.items() if k in stated)
    assert not [lines[k] for k, r in found.items() if r.confirmed and "licen" not in lines[k].lower() and "reserved" not in lines[k].lower()]


@pytest.mark.parametrize("query, parts, part, label", [("quality_scores", 3, 1, "quality"), ("toxicity_scores", 5, 0, "toxic")])
def test_scores(spark, folder, texts, query, parts, part, label):
    found = by_id(getattr(queries, query)(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r[label] is not None}
    held = [i for i in labels if i in found and found[i].held_out]
    assert sum(found[i].predicted == labels[i] for i in held) >= 0.8 * len(held)

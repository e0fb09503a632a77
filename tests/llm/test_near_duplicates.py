"""Groups of near duplicates against all pairs, on made-up texts around the similarity threshold."""

import random

import numpy as np

from shopstream.llm import near_duplicates


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(sets, percent):
    """Component of each id, by comparing every pair."""
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_texts_around_a_large_group(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(90)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two")]
    for i in range(6, 300):
        words = list(base)
        for at in rng.sample(range(90), i % 13):
            words[at] = f"w{rng.randrange(400)}"
        rows.append((i, " ".join(words)))
    # Columns named like those the operator uses inside must not disturb it.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, key int")
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=2, percent=80).collect()
    sets = {i: shingles(t, 2) for i, t in rows}
    want = smallest_reachable(sets, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)
    assert 50 < len(set(want.values())) < 290


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).collect() == []


def test_sketches_never_differ_in_more_bits_than_sets_do():
    rng = np.random.default_rng(3)
    for size in (1, 40, 300, 5000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 4 :], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)])
        bits = sum(int(x).bit_count() for x in (near_duplicates.parity_sketch(a) ^ near_duplicates.parity_sketch(b)).view(np.uint64))
        assert bits <= len(set(a.tolist()) ^ set(b.tolist()))

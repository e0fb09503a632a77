"""Runs against a search that tries every period.  All texts are made up."""

import random

from shopstream.llm import periodic_runs, queries


def by_hand(text):
    """All runs, from all stretches in which words ``q`` apart are equal."""
    words, runs = (text or "").encode().split(), set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any((i, j - i + q) == r[:2] for r in runs):
                runs.add((i, j - i + q, q))
            i = j + 1
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return sorted(runs), b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \t ", "a", "a " * 6, "a " * 5, "a b " * 4, "a b " * 3, "x " * 3000, "é　b " * 9, "A a " * 2 + "a a a", "a\x1fb " * 7]
    for _ in range(400):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 30))]
        more = [rng.choice("abc") for _ in range(rng.randrange(12))]
        texts.append(" ".join(more + words * rng.randrange(1, 9) + words[: rng.randrange(len(words))] + more))
    long = [str(rng.randrange(9000)) for _ in range(700)]
    return texts + [" ".join(["head"] + long * 5 + ["tail"]), " ".join((["p", "q", "q"] * 8 + ["r"]) * 6)] + texts[-3:]


def test_runs_match_trying_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 300 or None, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(4)
    found = periodic_runs.periodic_runs(docs).collect()
    want = sorted((i % 300 or -1, *map(repr, by_hand(t))) for i, t in enumerate(texts))
    assert sorted((r.doc_id or -1, repr([tuple(x) for x in r.runs]), repr(r.collapsed)) for r in found) == want


def test_longest_run_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c d d d d d d d d"), (2, "no run")], "doc_id long, text string")
    first, second = queries.run_digests(docs).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 8, 2, 4000)
    assert second[1:6] == (0, None, None, None, None)
    assert queries.run_digests(docs.where("doc_id = 3")).collect() == []

"""Phrase mining against counting by hand.  All texts are made up."""

import random
import re
from collections import Counter

import pyarrow as pa

from shopstream.llm import collocations


def by_hand(rows, min_count, max_words, top):
    """Every phrase of a language counted one by one."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    inside = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
              if j - i < len(w) and counts[lang, w[i:j]] == a}
    found = []
    for (lang, w), a in frequent.items():
        if (lang, w) not in inside:
            cuts = [(1000 * a * total[lang] // (counts[lang, w[:k]] * counts[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]], total[lang]))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


def made_up_rows():
    rng = random.Random(3)
    words = ["a", "a", "a", "New", "york", "city", "é", "x-y", "Ünder", "of", "the"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "the new york city marathon of winter")] * 40
    return [*rows, ("en", None), (None, None), ("en", ""), ("fr", " . , "), ("en", "a " * 3000), ("de", "　wide a\x1fb")]


def test_phrases_match_counting_by_hand(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, row int").repartition(5)
    for min_count, top in ((20, 50), (3, 10_000)):
        found = collocations.top_collocations(docs, top=top, min_count=min_count)
        assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1])) == by_hand(rows, min_count, 5, top)


def test_large_counts_stay_exact(spark):
    counts = spark.createDataFrame([(3 * 10**12 + 1, 7 * 10**15 + 3, [10**13 + 1, 1], [10**13 + 7, 1])], "total long, n long, heads array<long>, tails array<long>")
    best = counts.select(collocations._weakest_cut(2).alias("best")).first().best
    assert best.score == 1000 * (3 * 10**12 + 1) * (7 * 10**15 + 3) // ((10**13 + 1) * (10**13 + 7))


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.top_collocations(docs).collect() == []


def test_word_places_take_little_room():
    """Words are numbered from the most frequent one, so most numbers fit one or two bytes."""
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(200_000)]
    gathered = collocations._Gathered()
    gathered.add(pa.array([" ".join(words)]))
    codes, distinct, counts = gathered.block()
    assert [distinct[i - 1].as_py() for i in codes[:-1].tolist()] == words and codes[-1] == 0
    assert counts.tolist() == sorted(Counter(words).values(), reverse=True)
    packed = collocations._packed(codes)
    assert (collocations._unpacked(packed) == codes).all()
    assert len(packed) < 0.7 * len(codes)

"""Benchmark matches on small made-up texts."""

import random

from shopstream.llm import decontamination


def made_up_words(rng, count):
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(count)]


def test_document_that_begins_inside_an_item(spark):
    rng = random.Random(1)
    items = [made_up_words(rng, 20) for _ in range(12)]
    rows = []
    for i, words in enumerate(items):
        rows.append((2 * i, " ".join(made_up_words(rng, 30))))
        rows.append((2 * i + 1, " ".join(words[1 + i % 2 :] + made_up_words(rng, 30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(2 * i + 1, i, 0) for i in range(len(items))}


def other_letter(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice("0123456789") + word[at + 1 :]


def test_edited_items_are_found(spark):
    rng = random.Random(2)
    edits = {
        "a letter of every word": (30, lambda words: [other_letter(rng, w) for w in words]),
        "a letter of every other word": (30, lambda words: [other_letter(rng, w) if i % 2 else w for i, w in enumerate(words)]),
        "a letter of every word, short": (4, lambda words: [other_letter(rng, w) for w in words]),
        "words replaced": (15, lambda words: [w[::-1] if i % 5 == 2 else w for i, w in enumerate(words)]),
    }
    items, rows, kinds = [], [], []
    for kind, (count, edit) in edits.items():
        for _ in range(100):
            # Words of at least six letters keep one changed letter below the threshold.
            words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(6, 8))) for _ in range(count)]
            items.append((len(items), " ".join(words)))
            rows.append((len(rows), " ".join(made_up_words(rng, 25) + edit(words) + made_up_words(rng, 25))))
            kinds.append(kind)
    docs, benchmark = (spark.createDataFrame(r, f"{c} long, text string") for r, c in ((rows, "doc_id"), (items, "item_id")))
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id for r in found)
    named = {r.doc_id for r in found}
    assert len(found) == len(named)
    for kind in edits:
        own = [i for i, k in enumerate(kinds) if k == kind]
        assert len(named & set(own)) >= 0.97 * len(own), kind


def test_items_without_spaces(spark):
    rng = random.Random(3)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    long, short, tiny = text(40), text(8), text(4)
    edited = long[:10] + "x" + long[11:25] + long[27:]
    docs = [(1, text(300) + long + text(300)), (2, text(50) + edited), (3, short + text(20)), (4, text(500)), (5, text(9) + tiny)]
    items = [(1, long), (2, short), (3, tiny)]
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 1, 0), (2, 1, 3), (3, 2, 0)}


def by_hand(wanted, letters):
    """Least edit distance of the item to any stretch, one cell of the table after the other."""
    row = [0] * (len(letters) + 1)
    for i, a in enumerate(wanted, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(letters, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_distances_by_hand():
    rng = random.Random(4)
    for _ in range(300):
        wanted, passage = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (70, 90))
        distance, start, end = decontamination.best_stretch(wanted, passage)
        assert distance == by_hand(wanted, passage)
        assert distance == by_hand(wanted, passage[start:end])

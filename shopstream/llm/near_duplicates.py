"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full sets.

A document's set holds its distinct word shingles.  Its signature holds, for each of 98 hash
functions, 16 bits of the smallest hash.  Two sets of Jaccard similarity s differ in about
(1 - s) * 98 symbols, so pairs of interest lie within a bounded signature distance.

The signature is cut into 14 chunks of 7 symbols.  By the pigeonhole principle a pair that
differs in at most 27 symbols has a chunk with at most one differing symbol.  Leaving out each
symbol of a chunk in turn enumerates those errors: such a pair shares at least one of the 98
keys.  Pairs further apart mostly do so too: at similarity 0.8, all but 6 in a million share one.

Only links that can join two groups are tested, so a group of near copies costs a number of
tests in proportion to its size.  Documents with equal sets become one class.  Classes are
tested against the first class of one of their keys, then against the first class of each key
that still spans several groups, and at last all classes of such keys with each other.  Beside a
large group there can be many texts that are almost similar enough to join it.  A parity sketch
rules them out where keys meet: each shingle flips one of 512 bits, so two sets differ in at least
as many shingles as their sketches do in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.components import components
from shopstream.storage import kept

from . import text

CHUNKS, SYMBOLS = 14, 7
LENGTH = CHUNKS * SYMBOLS
#: Pairs further apart aren't compared in full; at similarity 0.8 that is more than 4 deviations off.
MAX_DISTANCE = 38

#: Columns of 64 bits each that hold a set's parity sketch.
SKETCH = [f"parity_{i}" for i in range(8)]

_codes = np.random.default_rng(11)
_FACTORS = (_codes.integers(0, 1 << 31, (LENGTH, 1), dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _codes.integers(0, 1 << 32, (LENGTH, 1), dtype=np.uint32)
_KEY_CODES = _codes.integers(0, 1 << 63, (CHUNKS, SYMBOLS), dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words.  A text with fewer
    words has one shingle, the whole sequence; a text without words has none."""
    t = text.tokens(column)
    n = len(t.hashes)
    joined = np.zeros(max(n - size + 1, 0), np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + t.hashes[i : i + len(joined)]
    joined = text.mix(joined)
    sets = []
    for a, b in zip(t.first[:-1], t.first[1:]):
        if 0 < b - a < size:
            whole = np.uint64(b - a)
            for h in t.hashes[a:b]:
                whole = text.mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.unique(joined[a : max(a, b - size + 1)]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit symbol for each hash function, from the set's smallest value under it."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(LENGTH, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit, 64 bits to a value."""
    bits = len(SKETCH) * 64
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk with each of its symbols left out in turn."""
    parts = text.mix(signatures.reshape(-1, CHUNKS, SYMBOLS).astype(np.uint64) ^ _KEY_CODES)
    return text.mix(parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts + _KEY_CODES).reshape(len(parts), LENGTH)


def _prints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text.blocks(batch, "text"):
                sets = shingle_sets(block.column("text"), size)
                counts = np.array([len(s) for s in sets])
                signatures = np.stack([signature(s) for s in sets])
                sketches = np.stack([parity_sketch(s) for s in sets])
                filled = counts > 0
                yield pa.RecordBatch.from_arrays([
                    block.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(text.mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    text.lists(signatures[filled].view(np.int16).ravel(), filled * LENGTH),
                    *(pa.array(part) for part in sketches.T),
                ], ["id", "n_shingles", "set_a", "set_b", "signature", *SKETCH])

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            signatures = part.column("signature").flatten().to_numpy().view(np.uint16).reshape(-1, LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("id").to_numpy(), LENGTH)), pa.array(signature_keys(signatures).view(np.int64).ravel())],
                ["id", "key"],
            )


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text.blocks(batch, "text"):
                sets = shingle_sets(block.column("text"), size)
                flat = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([block.column("id"), text.lists(flat, [len(s) for s in sets])], ["id", "shingles"])

    return run


def _close(a: str, b: str) -> Column:
    """Whether two signature columns are close enough for a full comparison."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda x: x)) <= MAX_DISTANCE


def _confirmed(pairs: DataFrame, prints: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose signatures are close enough and whose full sets are similar."""
    signatures = prints.select("id", "signature", "n_shingles")
    side = lambda df, end: df.select([F.col(c).alias(c if c == end else f"{c}_{end}") for c in df.columns])
    near = (
        pairs.join(side(signatures.withColumnRenamed("id", "a"), "a"), "a")
        .join(side(signatures.withColumnRenamed("id", "b"), "b"), "b")
        .where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
        .where(_close("signature_a", "signature_b"))
        .select("a", "b")
    )
    near = kept(near, "near_pairs")
    named = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = kept(texts.join(named, "id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>"), "shingle_sets")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        near.join(side(sets.withColumnRenamed("id", "a"), "a"), "a")
        .join(side(sets.withColumnRenamed("id", "b"), "b"), "b")
        .where(both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * percent)
        .select("a", "b")
    )


def _may_link(size_a: str, size_b: str, sketch_b: list[str], percent: int) -> Column:
    """False only for sets whose sizes or sketches prove them less similar than ``percent``."""
    apart = sum((F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(SKETCH, sketch_b)), F.lit(0))
    sizes = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return sizes & (apart * (100 + percent) <= (F.col(size_a) + F.col(size_b)) * (100 - percent))


def _open_pairs(members: DataFrame, groups: DataFrame, single: DataFrame, with_first: bool, percent: int) -> DataFrame:
    """Pairs ``a, b`` that share a key, are in different groups, and could be similar by their sizes
    and sketches: each class with the first of the key, or with all."""
    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    classes = grouped.join(mixed, "key").join(single.select("id", "n_shingles", *SKETCH), "id")
    sketch_b = [f"{c}_b" for c in SKETCH]
    others = classes.select(
        "key", F.col("id").alias("b"), F.col("component").alias("component_b"), F.col("n_shingles").alias("n_b"),
        *(F.col(c).alias(b) for c, b in zip(SKETCH, sketch_b)),
    )
    if with_first:
        others = others.join(members.select("key", F.col("first").alias("b")).distinct(), ["key", "b"], "left_semi")
    similar = _may_link("n_shingles", "n_b", sketch_b, percent)
    apart = (F.col("component") != F.col("component_b")) if with_first else (F.col("component") < F.col("component_b"))
    return classes.join(others, (classes["key"] == others["key"]) & apart & similar).select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  Two documents
    are linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100 (80 or more; below that the signatures promise less).

    Returns one row for each row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that id).
    Ids must be integers and unique.  A null or empty text has no shingles and no links.
    Equal texts are always linked.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = kept(
        texts.mapInArrow(
            _prints(shingle_words),
            "id long, n_shingles long, set_a long, set_b long, signature array<short>, " + ", ".join(f"{c} long" for c in SKETCH),
        ),
        "prints",
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = prints.where("n_shingles > 0")
    classes = filled.groupBy(same_set).agg(F.min("id").alias("class"))
    single = filled.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    keys = single.select("id", "signature").mapInArrow(_keys, "id long, key long")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = kept(keys.join(shared.select("key", "first"), "key"), "key_members")

    links, groups = None, None
    for step in ("one", "first", "all"):
        if groups is None:
            pairs = members.groupBy("id").agg(F.min("first").alias("first")).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
        else:
            pairs = _open_pairs(members, groups, single, step == "first", percent)
        found = kept(_confirmed(pairs, single, texts, shingle_words, percent), "links")
        if links is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = components(links)

    merged = classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
    found = filled.join(merged, same_set).select("id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    empty = prints.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(empty).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )

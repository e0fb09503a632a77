"""Token ids in files with constant-time access by document.

A store is a Parquet folder whose rows are shards: runs of documents in ascending key order.
A shard holds the raw little-endian ids of its documents one after another, and an index from
distinct keys to places in them.  Documents with the same key stand next to each other, and those
without a key come first, in shards of their own.  The index is a minimal perfect hash: each level marks the bits that
exactly one remaining key falls on, and the number of marked bits before a key's own bit is its
slot.  A slot holds the key's fingerprint, which no other key has and which turns away keys that
the shard doesn't have, and the key's number, by which the shard finds its documents.  Spark writes and reads the folder, so it can lie on any file
system that Spark knows.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import text
from .segments import Encoder

#: A shard ends when it holds this many ids; a longer document has a shard of its own.
SHARD_IDS = 2_000_000
SHARDS = (
    "shard long, first_key long, last_key long, documents int, ids long, id_bytes int, payload binary, "
    "ends binary, level_bits array<int>, bits binary, slots binary, fingerprints binary, firsts binary, key_blocks array<long>"
)
_BLOCK_BITS = 12
_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
_SCHEMA = pa.schema([(part.split()[0], _KINDS[part.split()[1]]) for part in SHARDS.split(", ")])


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    return text.mix(keys.view(np.uint64) ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class KeyIndex(NamedTuple):
    """A minimal perfect hash of a set of keys, with a fingerprint and a value for each slot."""

    level_bits: np.ndarray
    bits: np.ndarray
    slots: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """An index of distinct keys; the value of ``keys[i]`` is ``i``."""
        left, levels, marked, order = np.arange(len(keys)), [], [], []
        while len(left):
            size = -(-len(left) * 3 // 2 // 64) * 64
            places = (_spread(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            own = alone[places]
            order.append(left[own][np.argsort(places[own])])
            levels.append(size)
            marked.append(alone)
            left = left[~own]
        slots = np.concatenate([*order, np.zeros(0, np.int64)]).astype(np.uint32)
        bits = np.packbits(np.concatenate([*marked, np.zeros(0, bool)]), bitorder="little").view(np.uint64)
        return cls(np.array(levels, np.int32), bits, slots, _spread(keys[slots], 99))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1 for those that aren't in the set."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.level_bits.tolist()):
            places = start + (_spread(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            rank = before[places >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = rank[hit]
            left, start = left[~hit], start + size
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == _spread(keys[known], 99)
        return np.where(known, self.slots[np.where(known, found, 0)].astype(np.int64) if len(self.slots) else -1, -1)


def _shard(number: int, keys: np.ndarray | None, ids: np.ndarray, counts: np.ndarray, id_bytes: int) -> dict:
    """A shard of documents in ascending order of their keys, or of documents without any (None)."""
    distinct, firsts = np.unique(np.zeros(0, np.int64) if keys is None else keys, return_index=True)
    index = KeyIndex.build(distinct)
    return {
        "shard": number, "first_key": None if keys is None else int(keys[0]), "last_key": None if keys is None else int(keys[-1]),
        "documents": len(counts), "ids": len(ids), "id_bytes": id_bytes,
        "payload": ids.astype(f"<u{id_bytes}").tobytes(), "ends": np.cumsum(counts, dtype="<i8").tobytes(),
        "level_bits": index.level_bits, "bits": index.bits.tobytes(), "slots": index.slots.tobytes(),
        "fingerprints": index.fingerprints.tobytes(), "firsts": np.append(firsts, len(counts)).astype("<u4").tobytes(),
        "key_blocks": [None] if keys is None else np.unique(distinct >> _BLOCK_BITS),
    }


def shard_ids(shard: dict, keys: np.ndarray) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``key, start, ids`` of each document that has one of the keys; ``start`` counts from the
    shard's begin.  A shard of documents without keys gives them all."""
    ends, ids = np.frombuffer(shard["ends"], "<i8"), np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
    if shard["first_key"] is None:
        found = [(None, 0, len(ends))]
    else:
        index = KeyIndex(np.array(shard["level_bits"], np.int32), *(np.frombuffer(shard[k], t) for k, t in (("bits", np.uint64), ("slots", np.uint32), ("fingerprints", np.uint64))))
        firsts = np.frombuffer(shard["firsts"], "<u4").tolist()
        found = [(key, firsts[n], firsts[n + 1]) for key, n in zip(keys.tolist(), index.find(keys).tolist()) if n >= 0]
    for key, first, last in found:
        for number in range(first, last):
            start = int(ends[number - 1]) if number else 0
            yield key, start, ids[start : ends[number]]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> tuple[Encoder, int]:
    """The encoder of a byte-level tokenizer file, loaded once per worker, and its bytes per id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    words = tokenizer.get_vocab()
    widths = np.zeros(max(words.values()) + 1, np.int64)
    for word, number in words.items():
        widths[number] = len(word)  # one letter stands for each byte
    return Encoder(lambda s: tokenizer.encode_batch_fast([s], add_special_tokens=False)[0].ids, widths), 2 if len(widths) <= 1 << 16 else 4


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with a byte-level tokenizer file of the tokenizers library, add
    ``end_id``, and write the ids to a new store at ``path`` in ascending order of the id column
    (integers).  Rows with a null id come first, and rows with the same id stand in the order of a
    hash of their texts.  A null or empty text has the end id alone.  Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, id_bytes = encoder(tokenizer)
        keys, ids, counts, held, written, keyed = [], [], [], 0, 0, False

        def shard() -> pa.RecordBatch:
            # Partitions and their shards are both in ascending order of keys.
            number = (TaskContext.get().partitionId() << 32) + written
            return pa.RecordBatch.from_pylist([_shard(number, np.concatenate(keys) if keyed else None, np.concatenate(ids), np.concatenate(counts), id_bytes)], _SCHEMA)

        for batch in batches:
            without = batch.column("id").null_count
            for part in (batch.slice(0, without), batch.slice(without)):
                for block in text.blocks(part, "text"):
                    own, sizes = encode(block.column("text"))
                    own = np.insert(own, np.cumsum(sizes), end_id)
                    has_keys = not block.column("id").null_count
                    if held and (held + len(own) > SHARD_IDS or has_keys != keyed):
                        yield shard()
                        keys, ids, counts, held, written = [], [], [], 0, written + 1
                    keyed = has_keys
                    if keyed:
                        keys.append(block.column("id").to_numpy())
                    ids.append(own.astype(f"<u{id_bytes}"))
                    counts.append(sizes + 1)
                    held += len(own)
        if held:
            yield shard()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SHARDS).write.option("compression", "lz4").parquet(path)


_FOUND = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = batch.slice(row, 1).to_pylist()[0]
            rows, size = [], 0
            for key, start, ids in shard_ids(shard, np.array(shard["keys"], np.int64)):
                rows.append({"key": key, "start": shard["before"] + start, "ids": ids.astype("<u4").tobytes()})
                size += len(ids)
                if size > 1 << 19:
                    yield pa.RecordBatch.from_pylist(rows, _FOUND)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _FOUND)


def read_tokens(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The documents of a store that ``keys`` (one integer column) names: ``key``, ``start`` (ids of
    all documents before it in the store) and ``ids`` (little-endian, four bytes each).  A key that
    several documents have gives a row for each, and a null key those without one.  Keys that are
    not in the store are left out; a repeated key counts once."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One small row per shard: counts of the shards before it.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    blocks = shards.select("shard", "first_key", "last_key", F.explode("key_blocks").alias("block"))
    wanted = keys.toDF("key").distinct().withColumn("wanted", F.shiftright("key", _BLOCK_BITS))
    found = wanted.join(blocks, F.col("wanted").eqNullSafe(F.col("block"))).where("key is null or key between first_key and last_key")
    named = found.groupBy("shard").agg(F.collect_list("key").alias("keys"))
    return shards.drop("key_blocks").join(starts, "shard").join(named, "shard").mapInArrow(_documents, "key long, start long, ids binary")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

"""Phrases whose words keep company: set-oriented mining of frequent word sequences.

The corpus is kept as a relation of occurrences, sorted by place.  A phrase of ``k + 1`` words
occurs where two phrases of ``k`` words begin at neighbouring words of one piece of text, so each
length comes from the one before it by a merge join of the relation with itself, shifted by one
word.  Spark counts the results, drops those below the limit, and a semi-join leaves the relation of
the next length.  No list of phrases is ever broadcast, and every count is exact.

The relation is stored in blocks of text.  A block holds one number per place (0: no phrase of that
length begins here, or the piece ends), packed into bytes, and the ids that the numbers stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.storage import kept

from . import text

MIN_COUNT = 100
MAX_WORDS = 5
#: Words of a block: fewer, larger blocks have fewer distinct phrases to count.
BLOCK_WORDS = 3_000_000
#: Rows that a task hands to Spark at once.
SLICE_ROWS = 1 << 16
#: Blocks that one task may number; a block's number and a place in it fill one 64-bit id.
TASK_BLOCKS = 1 << 11

_ENDS = np.zeros(256, np.int64)
_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 1
_WORDS = text.WORDS.copy()
_WORDS[_ENDS > 0] = 0


def _packed(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes.  Only one of several zeros in a row is kept.  The lowest bytes of all
    codes come first, then the next ones: most codes are small, so the higher bytes take little room."""
    codes = codes[(codes > 0) | np.concatenate([[False], codes[:-1] > 0])] if len(codes) else codes
    return len(codes).to_bytes(8, "little") + pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, np.int32)
    parts = np.frombuffer(pa.decompress(data[8:], size * 4, codec="zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(parts.T).view("<i4").ravel()


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches ``data[start:end]`` as an Arrow string column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


class _Gathered:
    """Texts of one language, word by word, until there are enough for a block."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []
        self.distinct = self.size = 0

    def add(self, column: pa.Array) -> None:
        t = text.tokens(column, _WORDS)
        if not len(t.starts):
            return
        hashes, at, word, counts = np.unique(t.hashes, return_index=True, return_inverse=True, return_counts=True)
        pieces = np.concatenate([[0], np.cumsum(_ENDS[t.data])])
        ended = np.append(pieces[t.ends[:-1]] != pieces[t.starts[1:]], True)
        ended[t.first[(t.first > 0) & (t.first < len(t.starts))] - 1] = True
        codes = np.insert(word.astype(np.int32) + self.distinct, np.flatnonzero(ended) + 1, -1)
        self.parts.append((codes, hashes, counts, _strings(text.LOWER[t.data], t.starts[at], t.ends[at])))
        self.distinct += len(hashes)
        self.size += len(codes)

    def block(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Word numbers from 1 of all texts in a row, with a 0 where a piece ends; the distinct
        words, with A-Z in lower case; and how often each occurs.  Frequent words have small numbers."""
        codes, hashes, counts, words = zip(*self.parts)
        _, at, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        totals = np.bincount(word, np.concatenate(counts)).astype(np.int64)
        order = np.argsort(-totals, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(1, len(order) + 1)
        return np.append(ranks[word], np.int32(0))[np.concatenate(codes)], pa.concat_arrays(words).take(pa.array(at[order])), totals[order]


def _joined(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge join of a block's places with the places after them: where two phrases meet, and the pair
    there as ``first * (largest code + 1) + second``."""
    places = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    return places, codes[places].astype(np.int64) * (int(codes.max(initial=0)) + 1) + codes[places + 1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() * TASK_BLOCKS
    numbers = iter(range(first, first + TASK_BLOCKS))
    gathered: dict[str, _Gathered] = {}

    def block(language: str) -> pa.RecordBatch:
        codes, words, counts = gathered.pop(language).block()
        number = next(numbers, None)
        if number is None:
            raise ValueError(f"a task reads more than {TASK_BLOCKS} blocks of text; lower spark.sql.files.maxPartitionBytes")
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([language], pa.string()), pa.array([_packed(codes)], pa.binary()),
             pa.ListArray.from_arrays([0, len(words)], words), text.lists(counts, [len(counts)])],
            ["block", "lang", "codes", "words", "counts"],
        )

    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            for part in text.blocks(batch.filter(pc.equal(batch.column("lang"), language)), "text"):
                gathered.setdefault(language, _Gathered()).add(part.column("text"))
                if gathered[language].size >= BLOCK_WORDS:
                    yield block(language)
        while sum(g.size for g in gathered.values()) > 2 * BLOCK_WORDS:
            yield block(max(gathered, key=lambda name: gathered[name].size))
    for language in [name for name, g in gathered.items() if g.parts]:
        yield block(language)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that are one word longer than those of each block, as pairs of their ids."""
    for batch in batches:
        for block, data, ids in zip(batch.column("block").to_pylist(), batch.column("codes"), batch.column("ids")):
            codes, ids = _unpacked(data.as_py()), ids.values.to_numpy()
            pairs, counts = np.unique(_joined(codes)[1], return_counts=True)
            width = int(codes.max(initial=0)) + 1
            for i in range(0, len(pairs), SLICE_ROWS):
                part = pairs[i : i + SLICE_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(i, i + len(part)) + (block << 32)), pa.array(ids[part // width - 1]), pa.array(ids[part % width - 1]),
                     pa.array(counts[i : i + SLICE_ROWS])],
                    ["row", "a", "b", "n"],
                )


def _semi_join(longer: bool):
    """Leave the places where a frequent phrase begins: one of the block's own words or, if
    ``longer``, one of the pairs that its phrases form."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, frequent in zip(batch.column("block"), batch.column("codes"), batch.column("frequent")):
                codes = _unpacked(data.as_py())
                rows, ids = (frequent.values.field(k).to_numpy() for k in ("row", "id"))
                order = np.argsort(rows)
                if longer:
                    places, pairs = _joined(codes)
                    pairs, which = np.unique(pairs, return_inverse=True)
                    numbers = np.zeros(len(pairs), np.int32)
                    numbers[rows[order] & 0xFFFFFFFF] = np.arange(1, len(rows) + 1)
                    codes = np.zeros(len(codes), np.int32)
                    codes[places] = numbers[which]
                else:
                    numbers = np.zeros(int(codes.max()) + 1, np.int32)
                    numbers[(rows[order] & 0xFFFFFFFF) + 1] = np.arange(1, len(rows) + 1)
                    codes = numbers[codes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int64()), pa.array([_packed(codes)], pa.binary()), text.lists(ids[order], [len(ids)])],
                    ["block", "codes", "ids"],
                )

    return extend


def _frequent(rows: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """Rows whose key occurs ``min_count`` times in all, with its count and the key's id: the
    smallest of its row numbers.  Only that row keeps the key."""
    same = Window.partitionBy(*keys)
    counted = rows.withColumns({"total": F.sum("n").over(same), "id": F.min("row").over(same)})
    named = {c: F.when(F.col("row") == F.col("id"), F.col(c)) for c in [*rows.columns, "total"] if c not in ("row", "n")}
    return kept(counted.where(F.col("total") >= min_count).drop("n").withColumns(named), "frequent_phrases")


def _next_places(blocks: DataFrame, frequent: DataFrame, longer: bool) -> DataFrame:
    answers = frequent.groupBy(F.shiftright("row", 32).alias("block")).agg(F.collect_list(F.struct("row", "id")).alias("frequent"))
    joined = blocks.select("block", "codes").join(answers, "block")
    return kept(joined.mapInArrow(_semi_join(longer), "block long, codes binary, ids array<long>"), "phrase_places")


def _described(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words, and the counts of all their beginnings and ends."""
    first = shorter.select(F.col("id").alias("a"), "lang", F.col("words").alias("first_words"), "heads")
    second = shorter.select(F.col("id").alias("b"), F.element_at("words", -1).alias("last_word"), "tails")
    return kept(
        frequent.where("row = id").select("id", "a", "b", "total").join(first, "a").join(second, "b").select(
            "id", "a", "b", "lang", "total", F.concat("first_words", F.array("last_word")).alias("words"),
            F.concat("heads", F.array("total")).alias("heads"), F.concat("tails", F.array("total")).alias("tails"),
        ),
        "phrases",
    )


def _weakest_cut(size: int):
    """The cut of a phrase with the lowest score: its score, place, and the counts of both parts."""

    def cut(k: int):
        left, right = f"heads[{k - 1}]", f"tails[{size - k - 1}]"
        chance = f"cast({left} as decimal(18,0)) * cast({right} as decimal(18,0))"
        score = f"(cast(total as decimal(15,0)) * cast(n as decimal(18,0)) * 1000BD) div ({chance})"
        return F.struct(F.expr(score).alias("score"), F.lit(k).alias("k"), F.expr(left).alias("l"), F.expr(right).alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, size)]))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase of 2 to ``max_words`` words that occurs
    ``a >= min_count`` times in its language, whose texts have ``n`` words in all.

    Phrases don't cross the marks ``. , ; : ! ?`` or line ends.  The score compares a phrase with what
    chance would give its two parts, which occur ``l`` and ``r`` times: ``1000 a n / (l r)``, rounded
    down, for the cut where that is least.  A phrase that only occurs inside a longer frequent one is
    left out.  Null texts are empty, and rows without a language count as ``und``.  Repeated rows
    count each time; an empty table has no phrases.
    """
    rows = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    blocks = kept(rows.mapInArrow(_blocks, "block long, lang string, codes binary, words array<string>, counts array<long>"), "word_places")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        (F.shiftleft("block", 32) + F.col("pos")).alias("row"), "lang", F.col("col.words").alias("word"), F.col("col.counts").alias("n")
    )
    frequent = _frequent(words, ["lang", "word"], min_count)
    phrases = frequent.where("row = id").select(
        "id", "lang", "total", F.array("word").alias("words"), F.array("total").alias("heads"), F.array("total").alias("tails")
    )
    places = _next_places(blocks, frequent, longer=False)
    found = []
    for size in range(2, max_words + 1):
        frequent = _frequent(places.mapInArrow(_pairs, "row long, a long, b long, n long"), ["a", "b"], min_count)
        phrases = _described(frequent, phrases)
        found.append(phrases)
        if size < max_words:
            places = _next_places(places, frequent, longer=True)
    scored = []
    for size, these in enumerate(found, 2):
        if size < max_words:
            longer = found[size - 1]
            inside = longer.select(F.explode(F.array("a", "b")).alias("id"), "total").distinct()
            these = these.join(inside, ["id", "total"], "left_anti")
        scored.append(these.join(totals, "lang").withColumn("best", _weakest_cut(size)).select(
            "lang", F.concat_ws(" ", "words").alias("phrase"), F.col("total").alias("a"), "best.l", "best.r", "n", "best.score"
        ))
    result = scored[0]
    for more in scored[1:]:
        result = result.unionByName(more)
    return result


def top_collocations(docs: DataFrame, top: int = 2000, **options) -> DataFrame:
    """The ``top`` phrases of every language by score, then count, then the phrase itself."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Runs: stretches of text in which the same words return at a steady distance.

A run has a smallest period ``q`` (words ``q`` apart are equal), at least four periods, and no
neighbouring word that continues it.  Periods are handled by octave, from ``p`` to ``2 p - 1`` words.
For each octave a text is cut at every ``p``-th word into overlapping tiles.  A tile is solved on its
own: the Z-function from its cut tells for all periods at once how far the text repeats itself, and a
run long enough crosses at least one cut by ``2 p`` words or more.  A tile sees only a part of a long
run.  Spark gathers these parts by text and period, and stitches those that meet.  The work grows with
the length of a text times its logarithm, also where everything repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopstream.storage import kept

from . import text

#: A run has at least so many words, and its period fits into it so often.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words that are compared one by one before a tile is solved.
PROBES = 8
_CHUNK = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the beginning."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _cuts(words: np.ndarray, first: np.ndarray, p: int) -> np.ndarray:
    """Cuts from which the next words return after some period of the octave."""
    sizes = np.diff(first)
    counts = np.maximum((sizes - 3 * p) // p + 1, 0)
    starts = np.repeat(first[:-1], counts)
    cuts = starts + (np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)) * p
    ends = np.repeat(first[1:], counts)
    found = []
    rows = max(1, _CHUNK // p)
    for at in range(0, len(cuts), rows):
        cut, end = cuts[at : at + rows, None], ends[at : at + rows, None]
        there = cut + np.arange(p, 2 * p)
        which, period = np.nonzero((there + 2 * p <= end) & (words[np.minimum(there, len(words) - 1)] == words[cut]))
        here, there = cut[which, 0], there[which, period]
        for step in range(1, min(PROBES, 2 * p)):
            same = words[here + step] == words[there + step]
            here, there = here[same], there[same]
        found.append(np.unique(here))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _tile(words: np.ndarray, start: int, end: int, cut: int, p: int) -> tuple[int, int, int] | None:
    """The tile's part of a run that crosses ``cut``: its period, and the places between which each
    word returns after one period."""
    z = z_function(words[cut : min(end, cut + 5 * p)].tolist())
    q = next((q for q in range(p, min(2 * p, len(z))) if z[q] >= 2 * p), None)
    if q is None or any(q % d == 0 and z[d] >= q for d in range(1, q // 2 + 1)):
        return None
    low = max(start, cut - p)
    differ = np.flatnonzero(words[low:cut] != words[low + q : cut + q])
    return q, low + int(differ[-1]) + 1 if len(differ) else low, cut + min(z[q], 3 * p)


def run_parts(column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Parts of runs in all texts of a column: text number, period, and first and last place."""
    t = text.tokens(column, lower=False)
    _, words = np.unique(t.hashes, return_inverse=True)
    longest, p = int(np.diff(t.first).max(initial=0)), 1
    while MIN_PERIODS * p <= longest:
        cuts = _cuts(words, t.first, p)
        for cut, i in zip(cuts.tolist(), (np.searchsorted(t.first, cuts, side="right") - 1).tolist()):
            start = int(t.first[i])
            if part := _tile(words, start, int(t.first[i + 1]), cut, p):
                yield i, part[0], part[1] - start, part[2] - start
        p *= 2


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text.blocks(batch, "text"):
            found = np.array(list(run_parts(block.column("text"))), np.int64).reshape(-1, 4)
            keys = block.column("key").take(pa.array(found[:, 0]))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, found.T[1:])], ["key", "period", "first", "last"])


def _keyed(docs: DataFrame, text_column: str, *columns: str) -> DataFrame:
    """Texts with a key of their contents, so that copies share one search."""
    return docs.select(*columns, F.coalesce(text_column, F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))


def _runs(keyed: DataFrame) -> DataFrame:
    parts = keyed.select("key", "text").mapInArrow(_parts, "key binary, period long, first long, last long").distinct()
    by_place = Window.partitionBy("key", "period").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    numbered = parts.withColumn("begins", F.coalesce((F.col("first") > reached).cast("long"), F.lit(1))).withColumn("run", F.sum("begins").over(by_place))
    runs = numbered.groupBy("key", "period", "run").agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
    long_enough = runs.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    return long_enough.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.pandas_udf(StringType())
def _collapsed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, runs in batches:
        yield pd.Series([collapse(t, r) for t, r in zip(texts, runs)], dtype=object)


def collapse(content: str, runs) -> str:
    """The words of a text, joined by single spaces, with one period left of every run."""
    words = content.encode().split()
    if runs is not None and len(runs):
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, runs, collapsed`` for every row of ``docs``: its runs by start and period
    (numbered by word, from 0), and its words with one period left of every run.

    Words are separated by ASCII white space and compared exactly.  A null or empty text has no
    runs and an empty ``collapsed``.  Ids may be null or repeat; other columns are ignored.
    """
    rows = _keyed(docs, text_column, F.col(id_column).alias("id"))
    # Runs grow with the texts, so the plan is the same at every size: a merge join, no broadcast.
    runs = kept(_runs(rows), "periodic_runs").hint("merge")
    return rows.join(runs, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), _collapsed("text", "runs").alias("collapsed")
    )

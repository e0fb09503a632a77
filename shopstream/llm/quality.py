"""Text quality: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random index vector.  A word's vector is the sum of the index
vectors of its neighbours over the whole corpus, so words used alike get vectors alike, and
the table of vectors keeps its size whatever the size of the corpus.  Words share ``ROWS`` rows by hash.

A document is pooled into the mean of its words' vectors, their spread, and the agreement of
neighbouring words.  A network of two layers turns that into a probability, whose temperature
is set on texts that took no part in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text

ROWS, WIDTH = 4096, 24
SIGNS = 4
REACH = 2
#: Labelled rows that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
HIDDEN = 24
EPOCHS = 60

_random = np.random.default_rng(23)
_PLACES = np.argsort(_random.random((ROWS, WIDTH)), axis=1)[:, :SIGNS]
_VALUES = _random.choice([-1.0, 1.0], (ROWS, SIGNS))
_SUMS = [f"v{i}" for i in range(WIDTH)]


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each token, and where each text's tokens begin."""
    t = text.tokens(column, text.RUNS, lower=False)
    return (t.hashes >> np.uint64(52)).astype(np.int64), t.first


def context_sums(column: pa.Array) -> np.ndarray:
    """For each table row, the summed index vectors of its words' neighbours in these texts."""
    rows, first = _rows(column)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells, values = [], []
    for apart in range(1, REACH + 1):
        near = owner[apart:] == owner[:-apart]
        a, b = rows[:-apart][near], rows[apart:][near]
        for word, other in ((a, b), (b, a)):
            cells.append((word[:, None] * WIDTH + _PLACES[other]).ravel())
            values.append(_VALUES[other].ravel())
    return np.bincount(np.concatenate(cells), np.concatenate(values), ROWS * WIDTH).reshape(ROWS, WIDTH)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((ROWS, WIDTH))
    for batch in batches:
        for block in text.blocks(batch, "text"):
            total += context_sums(block.column("text"))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(ROWS)), *(pa.array(v) for v in total.T)], ["row", *_SUMS])


def word_vectors(docs: DataFrame, *, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all table rows, from every text of ``docs``.  Each task sends one table
    of fixed size; the sum has ``ROWS`` rows."""
    sums = docs.select(F.col(text_column).alias("text")).mapInArrow(
        _partial_sums, "row long, " + ", ".join(f"{v} double" for v in _SUMS)
    ).groupBy("row").agg(*(F.sum(v).alias(v) for v in _SUMS))
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for r in sums.collect():
        vectors[r["row"]] = r[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: mean, spread, and agreement of neighbours.  Zeros for no words."""
    rows, first = _rows(column)
    counts = np.diff(first)
    out = np.zeros((len(counts), 3 * WIDTH), np.float32)
    filled = counts > 0
    if filled.any():
        words = vectors[rows]
        after = words * np.concatenate([words[1:], words[-1:]])
        after[first[1:][filled] - 1] = 0
        size = counts[filled][:, None]
        mean, square, agree = (np.add.reduceat(x, first[:-1][filled], axis=0) / size for x in (words, words * words, after))
        out[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), agree])
    return out


class Model(NamedTuple):
    """Word vectors, scaling of the pooled values, and the two layers."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float
    shift: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The calibrated probability that each text is of good quality."""
        values = (pooled(column, self.vectors) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(_output(values, self.layers)[1] / self.temperature + self.shift, -30, 30)))


def _output(values: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = layers
    hidden = np.maximum(values @ inner + inner_bias, 0)
    return hidden, (hidden @ outer + outer_bias).astype(np.float64)


def train(values: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Model:
    """Fit the network to pooled texts and their labels (1: good)."""
    labels = np.asarray(labels, np.float64)
    held = np.arange(len(values)) % 5 == 4
    centre, spread = values.mean(axis=0), values.std(axis=0) + 1e-3
    x = (values - centre) / spread
    random = np.random.default_rng(9)
    layers = [random.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
              random.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    use, count = np.flatnonzero(~held), 0
    for _ in range(EPOCHS):
        random.shuffle(use)
        for i in range(0, len(use), 128):
            own = use[i : i + 128]
            hidden, z = _output(x[own], layers)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[own]) / len(own)
            back = error[:, None] * layers[2] * (hidden > 0)
            gradients = [x[own].T @ back + 1e-3 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
            count += 1
            for p, g, (mean, square) in zip(layers, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= 0.003 * mean / (1 - 0.9**count) / (np.sqrt(square / (1 - 0.999**count)) + 1e-8)
    z, y = _output(x, layers)[1], labels
    if len(set(labels[held])) == 2:
        z, y = z[held], y[held]
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(scale * z + shift, -30, 30))) - y
        scale = max(0.05, scale - 0.05 * float(np.mean(error * z)))
        shift -= 0.1 * float(np.mean(error))
    return Model(vectors, centre, spread, tuple(p.astype(np.float32) for p in layers), 1 / scale, shift)


def fit(docs: DataFrame, labels: DataFrame, *, label: str = "quality", id_column: str = "doc_id", text_column: str = "text",
        keep: Column | None = None, max_rows: int = TRAINING_ROWS) -> Model:
    """Word vectors from all of ``docs``, and a network trained on the labelled documents for
    which ``keep`` (a condition on ``labels``) holds.  Rows with a null label are left out.  At
    most ``max_rows`` rows train the network; only their pooled values reach the driver."""
    vectors = word_vectors(docs, text_column=text_column)
    chosen = labels if keep is None else labels.where(keep)
    chosen = chosen.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(chosen, "id")
    rows = found.select("id", "label", _by_block(lambda c: pa.array(list(pooled(c, vectors))), "array<float>")("text").alias("values")).orderBy("id").collect()
    if not rows:
        return train(np.zeros((1, 3 * WIDTH), np.float32), np.ones(1), vectors)
    return train(np.array([r["values"] for r in rows], np.float32), np.array([r["label"] for r in rows]), vectors)


def _by_block(function, kind: str):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            yield pa.concat_arrays([function(b.column("text")) for b in text.blocks(batch, "text")])

    return F.arrow_udf(run, kind)


def quality(docs: DataFrame, model: Model, *, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``quality``: the probability that the text is good.  Null and
    empty texts are scored as texts without words.  All other columns pass through; a column of
    that name is replaced."""
    return docs.withColumn("quality", _by_block(lambda c: pa.array(model.score(c), pa.float64()), "double")(text_column))

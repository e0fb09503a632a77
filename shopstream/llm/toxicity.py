"""Toxic text: a bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters the network as two vectors: one learned for the word itself, if the training
texts have it often enough, and the mean of vectors learned for its character trigrams.  Two
recurrent layers read a window of words forwards and backwards, attention weighs their states,
and one output gives the window's score.  Windows overlap, cover the whole text, and the
highest window decides.

A label speaks of a whole text, though one passage may have earned it.  Training therefore
starts with all windows of the labelled texts and then keeps, of a toxic text, the window that
scores highest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text

WINDOW, STEP = 64, 48
WIDTH, STATE = 12, 8
WORD_BYTES = 30
TRIGRAM_ROWS = 4096
#: Labelled rows that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 2500
MIN_WORD_TEXTS = 4
EPOCHS = 10


class Words(NamedTuple):
    """Distinct words of a block: their hashes, and the trigram rows of each."""

    hashes: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray


def words_and_windows(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Distinct words, windows of word numbers (0: padding) and the text of each window.
    Punctuation separates words, and runs of letters longer than ``WORD_BYTES`` (as in languages
    written without spaces) are cut into several.  A text without words has one empty window."""
    t = _cut(text.tokens(column, _LETTERS))
    hashes, at, word = np.unique(t.hashes, return_index=True, return_inverse=True)
    sizes = t.ends[at] - t.starts[at]
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes) + np.repeat(t.starts[at], sizes)
    padded = np.concatenate([[32], text.LOWER[t.data], [32]]).astype(np.uint32)
    code = (padded[place] * 961 + padded[place + 1] * 31 + padded[place + 2]) * np.uint32(0x9E3779B1)
    counts = np.diff(t.first)
    per_text = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = t.first[:-1][owner] + number * STEP
    places = begin[:, None] + np.arange(WINDOW)
    inside = places < t.first[1:][owner][:, None]
    numbered = np.concatenate([word + 1, [0]])
    return Words(hashes, code >> np.uint32(20), first), numbered[np.where(inside, places, len(word))], owner


def _cut(t: text.Tokens) -> text.Tokens:
    """The same tokens, with each longer than ``WORD_BYTES`` replaced by successive pieces."""
    pieces = -(-(t.ends - t.starts) // WORD_BYTES)
    if not len(pieces) or pieces.max() == 1:
        return t
    before = np.concatenate([[0], np.cumsum(pieces)])
    starts = np.repeat(t.starts, pieces) + (np.arange(before[-1]) - np.repeat(before[:-1], pieces)) * WORD_BYTES
    ends = np.minimum(starts + WORD_BYTES, np.repeat(t.ends, pieces))
    return t._replace(starts=starts, ends=ends, first=before[t.first], hashes=text.span_hashes(text.LOWER[t.data], starts, ends))


_LETTERS = (text.RUNS <= 3) * np.minimum(text.RUNS, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _summed(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows; row ``r`` is the sum of all ``values`` whose ``rows`` entry is r."""
    table = np.zeros((size, values.shape[1]), np.float32)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        found, first = np.unique(rows[order], return_index=True)
        table[found] = np.add.reduceat(values[order], first, axis=0)
    return table


class Model:
    """The network's parameters, with what scoring and training compute from them."""

    def __init__(self, vocabulary: np.ndarray, lean: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {"words": draw(len(vocabulary) + 1, WIDTH) * 0.1, "trigrams": draw(TRIGRAM_ROWS, WIDTH) * 0.1,
                  "attend": draw(2 * STATE, 1)[:, 0], "out": draw(2 * STATE, 1)[:, 0], "bias": np.zeros(1, np.float32)}
        self.p["words"][:-1, 0] += lean
        for way in "fb":
            self.p |= {f"in_{way}": draw(WIDTH, 3 * STATE), f"state_{way}": draw(STATE, 3 * STATE), f"bias_{way}": np.zeros(3 * STATE, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def rows(self, words: Words) -> np.ndarray:
        """The vocabulary row of each distinct word; the last row stands for all others."""
        at = np.searchsorted(self.vocabulary, words.hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == words.hashes, at, len(self.vocabulary)) if len(self.vocabulary) else at

    def inputs(self, words: Words) -> np.ndarray:
        """An input vector for padding and one for each distinct word."""
        vectors = np.zeros((len(words.hashes) + 1, WIDTH), np.float32)
        if len(words.hashes):
            sums = np.add.reduceat(self.p["trigrams"][words.trigrams], words.first[:-1], axis=0)
            vectors[1:] = self.p["words"][self.rows(words)] + sums / np.diff(words.first)[:, None]
        return vectors

    def forward(self, vectors: np.ndarray, windows: np.ndarray, steps: dict | None = None) -> np.ndarray:
        """The score of each window, before calibration.  ``steps`` collects what ``backward`` needs."""
        n, length = windows.shape
        states = np.zeros((length, n, 2 * STATE), np.float32)
        real = (windows > 0).T
        for k, way in enumerate("fb"):
            projected = vectors @ self.p[f"in_{way}"] + self.p[f"bias_{way}"]
            state, inner = np.zeros((n, STATE), np.float32), self.p[f"state_{way}"]
            for i in range(length) if way == "f" else range(length - 1, -1, -1):
                x, h = projected[windows[:, i]], state @ inner
                gates = _sigmoid(x[:, : 2 * STATE] + h[:, : 2 * STATE])
                reset, keep = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(x[:, 2 * STATE :] + reset * h[:, 2 * STATE :])
                if steps is not None:
                    steps[way, i] = state, reset, keep, new, h[:, 2 * STATE :]
                state = np.where(real[i][:, None], keep * state + (1 - keep) * new, state)
                states[i, :, k * STATE : (k + 1) * STATE] = state
        weights = np.where(real, np.exp(np.clip(states @ self.p["attend"], -30, 30)), 1e-9)
        weights /= weights.sum(axis=0)
        pooled = np.einsum("ln,lnd->nd", weights, states)
        if steps is not None:
            steps["pool"] = states, weights, pooled, real
        return pooled @ self.p["out"] + self.p["bias"]

    def backward(self, words: Words, vectors: np.ndarray, windows: np.ndarray, steps: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters for the error of each window's score."""
        states, weights, pooled, real = steps["pool"]
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * self.p["out"]
        d_score = weights * np.einsum("lnd,nd->ln", states - pooled, d_pooled)
        g["attend"] = np.einsum("ln,lnd->d", d_score, states)
        d_states = weights[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, way in enumerate("fb"):
            inner, into = self.p[f"state_{way}"], self.p[f"in_{way}"]
            d_inputs = np.zeros((windows.shape[1], windows.shape[0], 3 * STATE), np.float32)
            carried = np.zeros((windows.shape[0], STATE), np.float32)
            for i in range(windows.shape[1] - 1, -1, -1) if way == "f" else range(windows.shape[1]):
                state, reset, keep, new, h_new = steps[way, i]
                total = carried + d_states[i, :, k * STATE : (k + 1) * STATE]
                d = np.where(real[i][:, None], total, 0)
                d_new = d * (1 - keep) * (1 - new * new)
                d_x = np.concatenate([d_new * h_new * reset * (1 - reset), d * (state - new) * keep * (1 - keep), d_new], axis=1)
                d_h = np.concatenate([d_x[:, : 2 * STATE], d_new * reset], axis=1)
                d_inputs[i] = d_x
                g[f"state_{way}"] += state.T @ d_h
                carried = total - d + d * keep + d_h @ inner.T
            d_projected = _summed(d_inputs.reshape(-1, 3 * STATE), windows.T.ravel(), len(vectors))
            d_projected[0] = 0
            g[f"in_{way}"], g[f"bias_{way}"] = vectors.T @ d_projected, d_projected.sum(axis=0)
            d_vectors += d_projected @ into.T
        g["words"] = _summed(d_vectors[1:], self.rows(words), len(self.vocabulary) + 1)
        sizes = np.diff(words.first)
        g["trigrams"] = _summed(np.repeat(d_vectors[1:] / sizes[:, None], sizes, axis=0), words.trigrams, TRIGRAM_ROWS)
        return g

    def windows_scored(self, words: Words, windows: np.ndarray) -> np.ndarray:
        vectors = self.inputs(words)
        return np.concatenate([self.forward(vectors, windows[i : i + 1024]) for i in range(0, len(windows), 1024)])

    def score(self, column: pa.Array) -> np.ndarray:
        """The calibrated probability that each text is toxic."""
        words, windows, owner = words_and_windows(column)
        highest = np.full(len(column), -np.inf, np.float32)
        np.maximum.at(highest, owner, self.windows_scored(words, windows))
        return _sigmoid(self.scale * highest.astype(np.float64) + self.shift)


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Fit a model to labelled texts (1: toxic)."""
    column = pa.array(texts, pa.string())
    words, windows, owner = words_and_windows(column)
    labels = np.asarray(labels, np.float32)
    held = np.arange(len(texts)) % 5 == 4
    n = len(words.hashes) + 1
    seen = np.unique((owner[:, None] * n + windows)[windows > 0])
    seen = seen[~held[seen // n]]
    toxic, clean = (np.bincount(seen[labels[seen // n] == k] % n, minlength=n)[1:] for k in (1, 0))
    often = toxic + clean >= MIN_WORD_TEXTS
    share = lambda found, k: (found + 0.5) / (np.sum(labels[~held] == k) + 1)
    lean = np.clip(np.log(share(toxic, 1) / share(clean, 0)), -2, 4)
    model = Model(words.hashes[often], lean[often].astype(np.float32) / 2)
    random = np.random.default_rng(3)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    count = 0
    use = np.flatnonzero(~held[owner])
    for epoch in range(EPOCHS):
        if epoch >= 2:
            scores = model.windows_scored(words, windows)
            best = np.full(len(texts), -np.inf, np.float32)
            np.maximum.at(best, owner, scores)
            hard = (labels[owner] == 0) & ((scores > -2) | (random.random(len(owner)) < 0.1)) | (scores == best[owner])
            use = np.flatnonzero(~held[owner] & hard)
        random.shuffle(use)
        for i in range(0, len(use), 256):
            own = use[i : i + 256]
            numbers, local = np.unique(windows[own], return_inverse=True)
            numbers = numbers[numbers > 0]
            local = local.reshape(windows[own].shape) + (0 if (windows[own] == 0).any() else 1)
            sizes = np.diff(words.first)[numbers - 1]
            first = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(first[-1]) - np.repeat(first[:-1], sizes) + np.repeat(words.first[:-1][numbers - 1], sizes)
            part = Words(words.hashes[numbers - 1], words.trigrams[at], first)
            steps: dict = {}
            vectors = model.inputs(part)
            error = (_sigmoid(model.forward(vectors, local, steps)) - labels[owner[own]]).astype(np.float32) / len(own)
            count += 1
            for k, g in model.backward(part, vectors, local, steps, error).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                model.p[k] -= (0.01 * mean / (1 - 0.9**count) / (np.sqrt(square / (1 - 0.99**count)) + 1e-6)).astype(np.float32)
    model.scale, model.shift = _calibrated(model, words, windows, owner, labels, held)
    return model


def _calibrated(model: Model, words: Words, windows: np.ndarray, owner: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn a text's highest window into a probability, fitted to texts
    that took no part in training (to all texts, if those lack a class)."""
    highest = np.full(len(labels), -np.inf, np.float32)
    np.maximum.at(highest, owner, model.windows_scored(words, windows))
    x, y = (highest[held], labels[held]) if len(set(labels[held])) == 2 else (highest, labels)
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(scale * x + shift) - y
        scale -= 0.1 * (float(np.mean(error * x)) + 0.01 * (scale - 1))
        shift -= 0.3 * float(np.mean(error))
    return max(scale, 0.05), shift


def fit(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", id_column: str = "doc_id", text_column: str = "text",
        keep: Column | None = None, max_rows: int = TRAINING_ROWS) -> Model:
    """Train on labelled documents for which ``keep`` (a condition on ``labels``) holds.  Rows
    with a null label are left out.  At most ``max_rows`` rows reach training, which runs in one
    task: only the finished model comes to the driver."""
    chosen = labels if keep is None else labels.where(keep)
    chosen = chosen.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    # Ids are chosen before texts are read, so no more texts than these are moved.
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = texts.join(chosen, "id").select(F.crc32(F.col("id").cast("string").cast("binary")).alias("place"), "text", "label")
    found = rows.repartition(1).mapInArrow(_trained, "model binary").first()
    return pickle.loads(found["model"]) if found else train([], np.zeros(0))


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: (r["place"], r["text"]))
    model = train([r["text"] for r in rows], np.array([r["label"] for r in rows]))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def toxicity(docs: DataFrame, model: Model, *, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: the probability that the text is toxic.  A null or
    empty text is scored as one without words.  All other columns pass through; a column of
    that name is replaced."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            scores = [model.score(b.column("text")) for b in text.blocks(batch, "text")]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(run, "double")(text_column))

"""Secrets in texts: rules for known forms, and a character network for everything else.

Three rules find assignments, access keys and long hexadecimal runs.  Every other run of key
characters that mixes digits with letters is a candidate.  A convolutional network in numpy
reads each candidate with the characters around it and adds those that it holds for a secret.
It also scores what the rules found, for reviewers to sort by.

The network learns from labelled findings (``fit``); without them it learns from generated ones:
keys drawn at random against names, addresses, numbers and words.  Its
threshold is set on findings it didn't train on, at the highest value that keeps a set recall.
"""

from __future__ import annotations

import functools
import itertools
import pickle
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")

BEFORE, INSIDE, AFTER = 24, 48, 16
LENGTH = BEFORE + INSIDE + AFTER
WIDTH, FILTERS, REACH = 8, 24, 5
#: Codes of characters: 0 for none, one for each of ASCII, and some that all others share.
LETTERS, SHARED = 160, 64
#: Where the network's readings of a row begin to touch the candidate, and what follows it.
_PARTS = (0, BEFORE - REACH + 1, BEFORE + INSIDE - REACH + 1, LENGTH - REACH + 1)
FOUND = "array<struct<kind: string, start: int, end: int, score: float>>"


def rule_spans(source: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each rule's findings, by start and then in the order of the rules."""
    found = [("assign", m.start(), m.end()) for m in RULES["assign"][0].finditer(source) if len(m[2]) >= 12] if "=" in source or ":" in source else []
    if "AKIA" in source:
        found += [("access", m.start(), m.end()) for m in RULES["access"][0].finditer(source) if len(m[0]) >= 18]
    found += [("hex", m.start(), m.end()) for m in _LONG_HEX.finditer(source)]
    order = list(RULES)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def candidates(source: str) -> list[tuple[str, int, int]]:
    """The rules' findings, and other runs of 16 or more key characters with letters and digits."""
    found = rule_spans(source)
    others, at = [], 0
    covered = sorted((a, b) for _, a, b in found)
    for m in _CANDIDATE.finditer(source):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if _MIXED.match(m[0]) and not any(a < m.end() and m.start() < b for a, b in covered[at : at + len(RULES)]):
            others.append(("other", m.start(), m.end()))
    return found + others


def _letters(part: str) -> np.ndarray:
    values = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) - 31
    return np.where((values >= 1) & (values <= 95), values, LETTERS - SHARED + values * 40503 % 65521 % SHARED)


def _codes(source: str, spans: Sequence[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each span and of its surroundings, and the span that each row belongs to.  A span
    of more than ``INSIDE`` characters has several rows, so all of it is read."""
    rows, owners = [], []
    for owner, (_, start, end) in enumerate(spans):
        before, after = _letters(source[max(0, start - BEFORE) : start]), _letters(source[end : end + AFTER])
        for at in range(start, end, INSIDE):
            row, inside = np.zeros(LENGTH, np.int64), _letters(source[at : min(end, at + INSIDE)])
            row[BEFORE - len(before) : BEFORE] = before
            row[BEFORE : BEFORE + len(inside)] = inside
            row[BEFORE + INSIDE : BEFORE + INSIDE + len(after)] = after
            rows.append(row)
            owners.append(owner)
    return np.array(rows, np.int64).reshape(-1, LENGTH), np.array(owners, np.int64)


class Model(NamedTuple):
    """Character vectors, filters over neighbouring characters, output, and the threshold."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    threshold: float
    scale: float
    shift: float

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return _forward(codes, self[:4])[-1]

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -30, 30)))

    def scores(self, source: str, spans: Sequence[tuple[str, int, int]]) -> np.ndarray:
        """The score of each span: that of its most suspicious part."""
        found = np.zeros(len(spans))
        for i in range(0, len(spans), 512):
            codes, owners = _codes(source, spans[i : i + 512])
            for j in range(0, len(codes), 512):
                np.maximum.at(found, i + owners[j : j + 512], self.probabilities(codes[j : j + 512]))
        return found


def _forward(codes: np.ndarray, p: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    letters, filters, bias, out = p
    views = np.lib.stride_tricks.sliding_window_view(codes, REACH, axis=1)
    read = letters[views].reshape(*views.shape[:2], -1)
    active = np.maximum(read @ filters + bias, 0)
    at = np.stack([a + active[:, a:b].argmax(axis=1) for a, b in itertools.pairwise(_PARTS)], axis=1)
    mean = active[:, _PARTS[1] : _PARTS[2]].mean(axis=1)
    pooled = np.concatenate([np.take_along_axis(active, at, axis=1).reshape(len(codes), -1), mean], axis=1)
    return views, read, active, at, pooled, pooled @ out[:-1] + out[-1]


def train(codes: np.ndarray, labels: np.ndarray, *, recall: float = 0.99, epochs: int = 6) -> Model:
    """Fit the network to labelled findings (1: secret) and set its threshold for the recall."""
    random = np.random.default_rng(17)
    p = [random.standard_normal((LETTERS, WIDTH)) * 0.3, random.standard_normal((REACH * WIDTH, FILTERS)) / np.sqrt(REACH * WIDTH),
         np.zeros(FILTERS), random.standard_normal(4 * FILTERS + 1) * 0.1]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in p]
    held = np.arange(len(codes)) % 4 == 3
    use, count = np.flatnonzero(~held), 0
    for _ in range(epochs):
        random.shuffle(use)
        for i in range(0, len(use), 64):
            own = use[i : i + 64]
            views, read, active, at, pooled, z = _forward(codes[own], p)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[own]) / len(own)
            back = error[:, None] * p[3][:-1]
            d_active = np.zeros_like(active)
            np.put_along_axis(d_active, at, back[:, : 3 * FILTERS].reshape(len(own), 3, FILTERS), axis=1)
            d_active[:, _PARTS[1] : _PARTS[2]] += back[:, None, 3 * FILTERS :] / (_PARTS[2] - _PARTS[1])
            d_active *= active > 0
            d_letters = np.zeros_like(p[0])
            np.add.at(d_letters, views, (d_active @ p[1].T).reshape(*views.shape, WIDTH))
            gradients = [d_letters, np.einsum("nlr,nlf->rf", read, d_active), d_active.sum(axis=(0, 1)), np.append(pooled.T @ error, error.sum())]
            count += 1
            for x, g, (mean, square) in zip(p, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                x -= 0.01 * mean / (1 - 0.9**count) / (np.sqrt(square / (1 - 0.99**count)) + 1e-8)
    z, y = _forward(codes[held], p)[-1], labels[held]
    scale, shift = 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(scale * z + shift, -30, 30))) - y
        scale, shift = max(0.05, scale - 0.05 * float(np.mean(error * z))), shift - 0.1 * float(np.mean(error))
    chances = 1 / (1 + np.exp(-np.clip(scale * z[y == 1] + shift, -30, 30)))
    return Model(*(x.astype(np.float32) for x in p), float(min(0.5, np.quantile(chances, 1 - recall))), scale, shift)


def generated_findings(count: int = 6000, seed: int = 41) -> tuple[np.ndarray, np.ndarray]:
    """Made-up findings with labels: random keys (1), and things that merely look like keys (0)."""
    random = np.random.default_rng(seed)
    pick = lambda letters, n: "".join(random.choice(list(letters), n))
    word = lambda: "".join(pick("bcdfghlmnprst", 1) + pick("aeiou", 1) for _ in range(random.integers(1, 4)))
    plain = string.ascii_letters + string.digits
    secrets = (lambda n: pick(plain, n), lambda n: pick(plain + "+/", n) + "=", lambda n: pick("0123456789abcdef", n),
               lambda n: "AKIA" + pick(string.ascii_uppercase + string.digits, 16), lambda n: pick(string.ascii_lowercase, 2) + "_" + pick(plain, n))
    others = (lambda n: "-".join(word() for _ in range(5)) + f"-{random.integers(1, 99)}", lambda n: "_".join(word() for _ in range(5)) + str(random.integers(9)),
              lambda n: f"20{random.integers(10, 30)}-{random.integers(10, 12)}-{random.integers(10, 28)}T{random.integers(10, 23)}-00-00Z",
              lambda n: "/".join(word() for _ in range(5)) + f"/{random.integers(1, 2000)}", lambda n: "".join(word().title() for _ in range(6)) + str(random.integers(99)),
              lambda n: word() + "=" * int(random.integers(12, 30)) + "1", lambda n: word() * 6 + str(random.integers(10)))
    before = ("", "token = \"", "key: ", "secret=", "", "")
    codes, labels = [], []
    for i in range(count):
        made = (secrets, others)[i % 2]
        body = made[random.integers(len(made))](int(random.integers(16, 44)))
        lead = " ".join(word() for _ in range(3)) + " " + before[random.integers(len(before))]
        codes.append(_codes(lead + body, [("other", len(lead), len(lead) + len(body))])[0][0])
        labels.append(1 - i % 2)
    order = random.permutation(count)
    return np.stack(codes)[order], np.array(labels, float)[order]


#: At most this many labelled findings train one network.
TRAINING_FINDINGS = 12_000


def train_on(findings: Sequence[dict]) -> Model:
    """A network for findings with ``line, start, length, is_secret``.  Some generated ones are added, so
    that it also knows keys and names of kinds that nobody has labelled."""
    codes, labels = generated_findings(1000)
    parts, known = [codes], [labels]
    for f in findings:
        parts.append(_codes(f["line"], [("other", f["start"], f["start"] + f["length"])])[0])
        known.append(np.full(len(parts[-1]), float(f["is_secret"])))
    codes, labels = np.concatenate(parts), np.concatenate(known)
    order = np.random.default_rng(5).permutation(len(codes))
    return train(codes[order], labels[order])


def fit(findings: DataFrame, max_rows: int = TRAINING_FINDINGS) -> Model:
    """Train on reviewed findings: ``line``, ``start`` and ``length`` of the candidate in code points, and
    ``is_secret``; rows without a verdict are left out.  At most ``max_rows`` take part, chosen by a hash,
    and training runs in one task."""
    reviewed = findings.select("line", "start", "length", "is_secret").dropna()
    chosen = reviewed.orderBy(F.xxhash64("line", "start", "length"), "is_secret").limit(max_rows)
    found = chosen.repartition(1).mapInArrow(_trained, "model binary").first()
    return pickle.loads(found["model"]) if found else default_model()


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: tuple(r.values()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train_on(rows))], pa.binary())], ["model"])


@functools.lru_cache(maxsize=1)
def default_model() -> Model:
    """The network trained on generated findings."""
    return train(*generated_findings())


def find_secrets(docs: DataFrame, model: Model | None = None, *, text_column: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``name``: kind, start, end (code points, end exclusive) and
    score of each secret, by start and kind.  Findings of the rules (``assign, access, hex``) always
    stay; ``other`` marks those that the network added.  Null and empty texts have an empty list.
    All other columns pass through."""
    model = model or default_model()

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([secrets(source.as_py() or "", model) for source in column], _FOUND_TYPE)

    return docs.withColumn(name, F.arrow_udf(run, FOUND)(text_column))


_FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float32())]))


def secrets(source: str, model: Model) -> list[dict]:
    """The secrets of one text."""
    spans = candidates(source)
    if not spans:
        return []
    scores = model.scores(source, spans)
    kinds = [*RULES, "other"]
    found = [(start, kinds.index(kind), end, score) for (kind, start, end), score in zip(spans, scores.tolist()) if kind != "other" or score >= model.threshold]
    return [{"kind": kinds[k], "start": start, "end": end, "score": score} for start, k, end, score in sorted(found)]


def redacted(source: str | None, found: Sequence) -> str | None:
    """The text with each found span replaced by its kind in brackets; overlapping spans as one."""
    out, at = [], 0
    for span in found or ():
        if span["start"] >= at:
            out += [source[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return source if not found else "".join(out) + source[at:]


def redact_secrets(docs: DataFrame, model: Model | None = None, *, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text column replaced by its kind in brackets."""
    model = model or default_model()

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([None if s is None else redacted(s, secrets(s, model)) for s in (x.as_py() for x in column)], pa.string())

    return docs.withColumn(text_column, F.arrow_udf(run, "string")(text_column))

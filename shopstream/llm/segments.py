"""Tokenizing texts by their distinct segments.

Byte-pair tokenizers that start tokens at spaces never join what stands before a space to what
follows it, so a text can be cut there and the parts encoded on their own.  Most parts are common
words: each is encoded once per worker and then looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from . import text

#: A text is cut before a single space.  Bytes that may end a white-space character stand in
#: the first table, those that may begin one in the second; next to them no cut is made.
_NO_CUT_AFTER = text.WORDS == 0
_NO_CUT_AFTER[[0x1C, 0x1D, 0x1E, 0x1F, 0x81]] = True
_NO_CUT_BEFORE = _NO_CUT_AFTER.copy()
_NO_CUT_BEFORE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class Encoder:
    """Encodes texts with ``encode``, which gives the ids of one text; ``widths`` holds the number
    of bytes that each id stands for.  At most ``limit`` segments are remembered; then the memory
    starts afresh."""

    def __init__(self, encode: Callable[[str], Sequence[int]], widths: np.ndarray, limit: int = 1_000_000):
        self.encode, self.widths, self.limit = encode, widths, limit
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new segments.  Those that may stand next to each other do so in one long text,
        whose ids are then dealt out by their widths."""
        last = np.minimum(starts + 1, ends - 1)
        alone = (data[starts] != 32) | _NO_CUT_BEFORE[data[last]] | _NO_CUT_AFTER[data[ends - 1]]
        order = np.argsort(alone, kind="stable")
        raw, joined = data.tobytes(), len(alone) - int(alone.sum())
        parts = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        ids = [np.array(self.encode(b"".join(parts[:joined]).decode()), np.int32)]
        sums = np.cumsum((ends - starts)[order[:joined]])
        counts = [np.diff(np.searchsorted(np.cumsum(self.widths[ids[0]]), sums, side="right"), prepend=0)]
        for part in parts[joined:]:
            ids.append(np.array(self.encode(part.decode()), np.int32))
            counts.append([len(ids[-1])])
        entries = np.empty(len(order), np.int32)
        entries[order] = np.arange(len(order)) + len(self.known)
        places = np.searchsorted(self.known, hashes)
        self.known, self.entries = np.insert(self.known, places, hashes), np.insert(self.entries, places, entries)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts), dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *ids])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.arange(len(hashes))
        places = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[places] != hashes)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids."""
        data, texts = text.utf8(column)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            cut[1:-2] = (data[1:-1] == 32) & ~_NO_CUT_AFTER[data[:-2]] & ~_NO_CUT_BEFORE[data[2:]]
        cut[texts[1:] - 1] = False
        cut[texts[:-1]] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
        hashes, at, segment = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self._missing(hashes)
        if len(self.known) + len(new) > self.limit:
            self._forget()
            new = self._missing(hashes)
        if len(new):
            self._learn(hashes[new], data, starts[at[new]], ends[at[new]])
        entry = self.entries[np.searchsorted(self.known, hashes)][segment]
        sizes = self.starts[entry + 1] - self.starts[entry]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(totals[-1]) + np.repeat(self.starts[entry] - totals[:-1], sizes)
        return self.ids[places], np.diff(totals[np.searchsorted(starts, texts)])

"""SentencePiece encoding that keeps the place of every piece in the original text.

A model normalises a text before it cuts it into pieces.  Here the compiled character map
inside the model file is read and applied by its longest matching prefixes, and each normalised
byte remembers which source bytes it came from.  Pieces are laid along the normalised text and
projected back, which gives their byte spans in the text as it was.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text
from .segments import Encoder


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 2: None, 5: 4}[tag & 7]
            size = varint() if size is None else size
            yield tag >> 3, message[at : at + size]
            at += size


class Normalizer(NamedTuple):
    """A model's normalisation: a double-array trie over UTF-8 prefixes and their replacements."""

    trie: np.ndarray
    replacements: bytes
    prefix: bool = True
    squeeze: bool = True

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        # In the model, field 3 is the normaliser; there, 2 is the map, 3 the prefix, 4 the squeezing.
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        return cls.of_map(spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1)))

    @classmethod
    def of_map(cls, compiled: bytes, prefix: bool = True, squeeze: bool = True) -> Normalizer:
        """``compiled`` holds the trie's size, the trie, and replacements that end in zero bytes."""
        size = int.from_bytes(compiled[:4], "little")
        return cls(np.frombuffer(compiled[4 : 4 + size], "<u4"), compiled[4 + size :], prefix, squeeze)

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``source[at:]``."""
        if not len(self.trie):
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        found, node = None, offset(int(self.trie[0]))
        for end in range(at, len(source)):
            node ^= source[end]
            unit = int(self.trie[node]) if node < len(self.trie) else 0
            if unit & 0x800000FF != source[end]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                start = int(self.trie[node]) & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes where its source bytes begin and end.
        The letter that stands for a space inside pieces counts as a space."""
        out, begins, ends = bytearray(), [], []
        at = 0
        while at < len(source):
            lead = source[at]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            size, new = self.longest(source, at) or (size, source[at : at + size].replace("▁".encode(), b" "))
            if self.squeeze:
                while new[:1] == b" " and (not out or out[-1] == 32):
                    new = new[1:]
            same = new == source[at : at + size]
            out += new
            begins += range(at, at + size) if same else [at] * len(new)
            ends += range(at + 1, at + size + 1) if same else [at + size] * len(new)
            at += size
        while self.squeeze and out[-1:] == b" ":
            del out[-1], begins[-1], ends[-1]
        if self.prefix and out:
            out[:0], begins[:0], ends[:0] = b" ", begins[:1], begins[:1]
        return bytes(out), np.array(begins, np.int64), np.array(ends, np.int64)


class Codec:
    """Encodes Arrow columns of texts with one SentencePiece model."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            self.normalizer = Normalizer.of_model(file.read())
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        self.numbers = {p: i for i, p in enumerate(pieces)}
        self.widths = np.array([1 if self.processor.is_byte(i) else _width(p) for i, p in enumerate(pieces)], np.int64)
        # Texts can be cut at spaces if the model changes nothing else, knows every byte, and has
        # no piece that reaches across a space.
        self.plain = (
            self.normalizer.prefix and not self.normalizer.squeeze and not len(self.normalizer.trie)
            and "<0x00>" in self.numbers and not any("▁" in p.lstrip("▁") for p in pieces)
        )
        self.encoder = Encoder(lambda s: self.processor.encode(s[1:]), self.widths)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first and last byte (exclusive) of each piece in its text, and pieces per text."""
        column = pc.fill_null(column, "")
        if not self.plain or pc.any(pc.match_substring(column, "▁")).as_py():
            return self._mapped(column)
        spaced = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        ids, counts = self.encoder(spaced)
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        before = np.concatenate([[0], ends])[np.cumsum(counts) - counts]
        ends -= np.repeat(before, counts) + 1
        return ids, np.maximum(ends - widths, 0), ends, counts

    def _mapped(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        parts = []
        for source in column.to_pylist():
            _, begins, ends = self.normalizer(source.encode())
            pieces = self.processor.encode(source, out_type=str)
            ids = np.array([self.numbers.get(p, self.processor.unk_id()) for p in pieces], np.int64)
            widths = np.array([self.widths[self.numbers[p]] if p in self.numbers else _width(p) for p in pieces], np.int64)
            last = np.cumsum(widths)
            parts.append((ids, begins[last - widths], ends[last - 1], [len(ids)]))
        return tuple(np.concatenate([np.asarray(p[i], np.int64) for p in parts]) for i in range(4))


def _width(piece: str) -> int:
    return len(piece.replace("▁", " ").encode())


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a model file, loaded once per worker."""
    return Codec(path)


ENCODED = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"


def encode(docs: DataFrame, model: str, *, text_column: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``name``: ``ids`` as the sentencepiece library gives them for
    the model file, without begin or end ids, and ``starts`` and ``ends``, the byte span of each
    piece in the original UTF-8 text.  A null or empty text has empty lists.  All other columns
    pass through.  The model file must be readable under the same path on every executor."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for column in columns:
            # One result for each block: a batch's ids and spans would take several times its texts.
            for block in text.blocks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
                ids, starts, ends, counts = own.encode(block.column("text"))
                yield pa.StructArray.from_arrays([text.lists(v.astype(np.int32), counts) for v in (ids, starts, ends)], ["ids", "starts", "ends"])

    return docs.withColumn(name, F.arrow_udf(run, ENCODED)(text_column))


def decode(ids: Column, model: str) -> Column:
    """The text of a list of ids, as the sentencepiece library decodes it.  Null gives null."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model).processor
        for column in columns:
            for i in range(0, len(column), 200):
                yield pa.array([None if x is None else own.decode(x) for x in column.slice(i, 200).to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(ids)


def model_path(folder: str | None = None) -> str:
    """The 32,000-piece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

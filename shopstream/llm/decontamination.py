"""Benchmark passages inside documents, found by a CGK embedding and confirmed by edit distance.

The CGK embedding reads a text's characters by a random walk: each step writes the current
character and then stays or moves on, as one random bit for that step and character says.  Two
texts that differ by a few inserted, removed or replaced characters fall back into step, so a
small edit distance becomes a small Hamming distance between the written sequences.

Each repetition uses its own random bits and samples a few steps.  Walks that agree on all
sampled steps meet in that repetition's table.  Items are walked from each of their characters,
documents from every ``stride``-th.  How many steps are sampled, and how often, follows from
``RECALL``: copies of the items are edited up to the threshold, and the settings are the most
selective ones that find this share of them.

An item's edits can't exceed the allowed share in all of its parts at once.  A meeting is
therefore first checked on the part of at most 31 characters in which it lies, for many meetings
at a time, and what remains on the whole item.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text

#: Share of items edited up to the threshold that the walks must find.
RECALL = 0.99
#: Items are put into classes by their number of characters: the least number, and the distance
#: between the places of a document from which walks start.
CLASSES = ((72, 6), (24, 2), (12, 1), (1, 1))
SAMPLED = (14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
REPETITIONS = 12
#: Edited copies by which the settings of a class are chosen.
TRIALS = 600
PART = 31
#: Edits that a part may have beyond its share, so that an item has several parts to be found by.
SPARE = 1
#: Characters of benchmark text that one pass over the documents compares with.
PASS_CHARS = 4_000_000
#: Characters of scripts that put no spaces between words.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
_TABLE_BITS = 20
_WALKS, _PAIRS = 1 << 14, 1 << 13

MATCHES = "id long, item_id long, start long, end long, distance int, similarity double"


class Settings(NamedTuple):
    """What a class of items is searched with."""

    stride: int
    sampled: int
    repetitions: int


class Walk(NamedTuple):
    """One repetition: random code, sampled steps, and the items' keys with their places."""

    code: np.uint64
    steps: np.ndarray
    known: np.ndarray
    keys: np.ndarray
    places: np.ndarray


class Index(NamedTuple):
    """Items of one class, one after another in ``letters``, cut into parts.  ``equal`` has, for
    each part and each value of a letter's last six bits, the places that hold such a letter."""

    settings: Settings
    walks: list[Walk]
    first: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    equal: np.ndarray


def code_points(plain: str) -> np.ndarray:
    return np.frombuffer(plain.encode("utf-32-le"), np.uint32)


def embed(letters: np.ndarray, starts: np.ndarray, code: np.uint64, steps: np.ndarray) -> np.ndarray:
    """For each start, one hash of the letters that a walk from there writes at the sampled steps.
    A walk that reaches the end stays on the last letter."""
    codes = text.mix(np.arange(int(letters.max()) + 1, dtype=np.uint64) ^ code)[letters]
    sampled = set(steps.tolist())
    keys = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), _WALKS):
        at, key = starts[i : i + _WALKS].copy(), keys[i : i + _WALKS]
        written = np.empty(len(at), np.uint64)
        for step in range(steps[-1] + 1):
            np.take(codes, at, out=written, mode="clip")
            if step in sampled:
                key *= np.uint64(0xD6E8FEB86659FD93)
                key += written
            written >>= np.uint64(step)
            written &= np.uint64(1)
            at += written.view(np.int64)
    return text.mix(keys)


def _walk(letters: np.ndarray, first: np.ndarray, sampled: int, number: int) -> Walk:
    """Repetition ``number`` over items that are each followed by a zero."""
    random = np.random.default_rng([sampled, number])
    code = random.integers(1, 1 << 63, dtype=np.uint64)
    length = sampled * 5 // 3
    steps = np.sort(random.choice(length, sampled, replace=False))
    sizes = np.maximum(np.diff(first) - 1 - length // 2, 1)
    places = np.arange(sizes.sum()) + np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes)
    keys = embed(letters, places, code, steps)
    order = np.argsort(keys, kind="stable")
    known = np.zeros(1 << _TABLE_BITS, bool)
    known[keys >> np.uint64(64 - _TABLE_BITS)] = True
    return Walk(code, steps, known, keys[order], places[order])


def build_index(items: Sequence[str], settings: Settings) -> Index:
    letters = code_points("".join(t + "\0" for t in items))
    first = np.cumsum([0] + [len(t) + 1 for t in items])
    lengths = np.diff(first) - 1
    counts = -(-lengths // PART)
    owner = np.repeat(np.arange(len(items)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    cut = lambda n: n * lengths[owner] // counts[owner]
    parts, sizes = first[owner] + cut(number), cut(number + 1) - cut(number)
    below = (32 - sizes).astype(np.uint32)
    equal = np.repeat((np.uint32(1) << below) - np.uint32(1), 64).reshape(-1, 64)
    for i in range(PART):
        own = np.flatnonzero(sizes > i)
        equal[own, letters[parts[own] + i] & 63] |= np.uint32(1) << (below[own] + np.uint32(i))
    walks = [_walk(letters, first, settings.sampled, r) for r in range(settings.repetitions)]
    return Index(settings, walks, first, parts, sizes, owner, equal)


def part_distances(index: Index, parts: np.ndarray, letters: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Least edit distance of each part to a stretch of the ``length`` letters from its start on.
    Letters count as equal if their last six bits are, so no distance is too large."""
    found = np.empty(len(parts), np.int32)
    low, flat, one, top = (letters & 63).astype(np.int64), index.equal.ravel(), np.uint32(1), np.uint32(31)
    for i in range(0, len(parts), _PAIRS):
        own, at = parts[i : i + _PAIRS] * 64, starts[i : i + _PAIRS].copy()
        distance = index.sizes[parts[i : i + _PAIRS]].astype(np.int32)
        # A part ends at the top bit; the bits below it are equal to everything and never change.
        rises, falls = ~np.uint32(0) << (32 - distance).astype(np.uint32), np.zeros(len(own), np.uint32)
        least = distance.copy()
        for _ in range(length):
            equal = flat.take(own + low.take(at, mode="clip"))
            across = equal & rises
            across += rises
            across ^= rises
            across |= equal
            down = rises & across
            across |= rises
            up = falls | ~across
            distance += (up >> top).view(np.int32)
            distance -= (down >> top).view(np.int32)
            np.minimum(least, distance, out=least)
            up <<= one
            down <<= one
            equal |= falls
            falls = up & equal
            up |= equal
            rises = down | ~up
            at += 1
        found[i : i + _PAIRS] = least
    return found


def candidates(index: Index, letters: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of ``letters`` where a part of an item is: the place of a meeting, the item, and
    where the item would start."""
    starts = np.arange(0, len(letters), index.settings.stride, dtype=np.int64)
    met, places = [], []
    for walk in index.walks:
        keys = embed(letters, starts, walk.code, walk.steps)
        maybe = np.flatnonzero(walk.known[keys >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(walk.keys, keys[maybe], side) for side in ("left", "right"))
        counts = high - low
        met.append(np.repeat(starts[maybe], counts))
        places.append(walk.places[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)])
    at, place = np.concatenate(met), np.concatenate(places)
    part = np.searchsorted(index.parts, place, side="right") - 1
    begin = at - (place - index.parts[part])
    # One meeting stands for all of the same part and supposed start.
    _, one = np.unique(part * (len(letters) + PART) + begin + PART, return_index=True)
    at, place, part, begin = at[one], place[one], part[one], begin[one]
    allowed = index.sizes[part] * (100 - percent) // 100 + SPARE
    slack = int(index.sizes.max()) * (100 - percent) // 100 + SPARE
    near = part_distances(index, part, letters, np.maximum(begin - slack, 0), int(index.sizes.max()) + 2 * slack) <= allowed
    item = index.owner[part[near]]
    return at[near], item, at[near] - (place[near] - index.first[item])


def edited(plain: str, edits: int, random: np.random.Generator, spread: bool) -> str:
    """``plain`` with letters replaced at even distances (``spread``), or inserted, removed and
    replaced anywhere."""
    letters = list(plain)
    if spread:
        for i in range(edits):
            letters[(2 * i + 1) * len(plain) // (2 * edits)] = plain[random.integers(len(plain))]
        return "".join(letters)
    for kind in random.integers(0, 3, edits):
        at = int(random.integers(len(letters)))
        letters[at : at + (kind > 0)] = [plain[random.integers(len(plain))]] if kind < 2 else []
    return "".join(letters)


def choose_settings(items: Sequence[str], stride: int, percent: int) -> Settings:
    """The most sampled steps, and then the fewest repetitions, that find the share ``RECALL`` of
    the items edited in either way."""
    random = np.random.default_rng(17)
    chosen = [items[i] for i in random.integers(0, len(items), TRIALS)]
    copies = [edited(t, len(t) * (100 - percent) // 100, random, i % 2 == 0) for i, t in enumerate(chosen)]
    gaps = [" " * int(n) for n in random.integers(1, 1 + stride, TRIALS)]
    letters = code_points("".join(g + c for g, c in zip(gaps, copies)))
    ends = np.cumsum([len(g) + len(c) for g, c in zip(gaps, copies)])
    for sampled in SAMPLED:
        index = build_index(chosen, Settings(stride, sampled, 0))
        found = np.zeros(TRIALS, bool)
        for r in range(REPETITIONS):
            walks = [_walk(code_points("".join(t + "\0" for t in chosen)), index.first, sampled, r)]
            at, item, _ = candidates(index._replace(walks=walks), letters, percent)
            found[item[np.searchsorted(ends, at, side="right") == item]] = True
            share = min(found[::2].mean(), found[1::2].mean())
            if share >= RECALL:
                return Settings(stride, sampled, r + 1)
            if r == 2 and share < 0.6:
                break
    warnings.warn(f"benchmark items of some {len(chosen[0])} characters: edited copies may be found less often than {RECALL:.0%}")
    return Settings(stride, 1, REPETITIONS)


def end_distances(wanted: str, given: str, anywhere: bool) -> list[int]:
    """Edit distance of ``wanted`` to a stretch of ``given`` that ends at each place from 0 on.
    The stretch may begin ``anywhere``, or else at the start.  Bits of long integers hold where
    a column of the distance table rises and falls, so one step handles a whole column."""
    ones, top = (1 << len(wanted)) - 1, 1 << (len(wanted) - 1)
    where: dict[str, int] = {}
    for i, letter in enumerate(wanted):
        where[letter] = where.get(letter, 0) | 1 << i
    rises, falls, distance, found = ones, 0, len(wanted), [len(wanted)]
    for letter in given:
        equal = where.get(letter, 0)
        across = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ones & ~(across | rises), rises & across
        distance += bool(up & top) - bool(down & top)
        found.append(distance)
        up, down = up << 1 | (not anywhere), down << 1
        still = equal | falls
        rises, falls = (down | ~(still | up)) & ones, up & still & ones
    return found


def best_stretch(item: str, passage: str) -> tuple[int, int, int]:
    """``distance, start, end`` of the stretch of ``passage`` with the least edit distance to ``item``."""
    at = passage.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    ends = end_distances(item, passage, True)
    distance = min(ends)
    end = ends.index(distance)
    starts = end_distances(item[::-1], passage[:end][::-1], False)
    return distance, end - starts.index(min(starts)), end


def plain_items(items: Sequence[tuple[int, str]]) -> list[tuple[int, str]]:
    """Items in lower case with plain spacing, without those of fewer than three words.  Where a script
    puts no spaces between words, three characters count as one."""
    lowered = pc.utf8_lower(pa.array([t or "" for _, t in items], pa.string())).to_pylist()
    plain = [(i, b" ".join(t.encode().split()).decode()) for (i, _), t in zip(items, lowered)]
    return [(i, t) for i, t in plain if t.count(" ") + len(_UNSPACED.findall(t)) // 3 >= 2]


def plain_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case with plain spacing, and where each text begins, with
    the end last."""
    data, texts = text.utf8(pc.utf8_lower(column))
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[texts]
    letters = code_points(data.tobytes().decode())
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    after = np.concatenate([[True], space])
    after[begins] = True
    keep = ~(space & after[:-1])
    return np.where(space, np.uint32(32), letters)[keep], np.concatenate([[0], np.cumsum(keep)])[begins]


def _matches(classes: list[tuple[list[tuple[int, str]], Settings]], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = [(items, build_index([t for _, t in items], settings)) for items, settings in classes]
        for batch in batches:
            for block in text.blocks(batch, "text"):
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, m)) for m in _block_matches(block, built, percent)], schema=_SCHEMA)

    return run


_NAMES = [part.split()[0] for part in MATCHES.split(", ")]
_SCHEMA = pa.schema(zip(_NAMES, [pa.int64()] * 4 + [pa.int32(), pa.float64()]))


def _block_matches(block: pa.RecordBatch, classes: list[tuple[list[tuple[int, str]], Index]], percent: int) -> Iterator[tuple]:
    letters, begins = plain_letters(block.column("text"))
    if not len(letters):
        return
    ids = block.column("id").to_pylist()
    spaces = np.concatenate([[0], np.cumsum(letters == 32)])
    for items, index in classes:
        at, item, start = candidates(index, letters, percent)
        doc = np.searchsorted(begins, at, side="right") - 1
        done: dict[tuple[int, int], int] = {}
        for d, i, s in sorted(set(zip(doc.tolist(), item.tolist(), start.tolist()))):
            item_id, wanted = items[i]
            allowed = len(wanted) * (100 - percent) // 100
            first, last = int(begins[d]), int(begins[d + 1])
            # Stretches of one item don't overlap: the next one begins where the last one ended.
            a, b = max(first, s - allowed - SPARE, done.get((d, i), 0)), min(last, s + len(wanted) + allowed + SPARE)
            if b - a < len(wanted) - allowed:
                continue
            distance, begin, end = best_stretch(wanted, letters[a:b].tobytes().decode("utf-32-le"))
            if distance <= allowed:
                done[d, i] = a + end
                word = lambda place: int(spaces[place] - spaces[first])
                yield ids[d], item_id, word(a + begin), word(a + end - 1) + 1, distance, 1 - distance / len(wanted)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Where documents repeat benchmark items, in full and with small edits.

    Texts are compared in lower case with white space reduced to single spaces.  A stretch
    of a document matches when its edit distance to the whole item is at most
    ``100 - percent`` percent of the item's characters.  Of stretches with as many edits as that,
    the share ``RECALL`` is found; of others, more.

    Returns ``id_column, item_id, start, end`` (word positions in the document, end exclusive),
    ``distance`` and ``similarity``: one row for each stretch and item, so a clean document has
    none.  Items of fewer than three words (in a script without spaces: six
    characters), null and empty texts match nothing.  Repeated items
    each get their rows.  The benchmark is read in passes of at most ``PASS_CHARS`` characters
    (or one item), each compared with all documents; its size has no other limit.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column)).where(F.col(item_text_column).isNotNull())
    passes, size = [[]], 0
    for item, wanted in items.distinct().toLocalIterator():
        if passes[-1] and size + len(wanted) > PASS_CHARS:
            passes.append([])
            size = 0
        passes[-1].append((item, wanted))
        size += len(wanted)
    found = None
    for part in passes:
        plain, classes, below = plain_items(part), [], 1 << 62
        for least, stride in CLASSES:
            own = [(i, t) for i, t in plain if least <= len(t) < below]
            below = least
            if own:
                classes.append((own, choose_settings([t for _, t in own], stride, percent)))
        rows = texts.mapInArrow(_matches(classes, percent), MATCHES)
        found = rows if found is None else found.unionByName(rows)
    return found.withColumnRenamed("id", id_column)

"""Documents that hold passages of a benchmark, word for word or slightly changed.

An edit changes at most q of a passage's runs of q characters.  So of its u runs that occur in it once, a text that
has the passage with at most e edits shares at least u - q*e, all of them on diagonals no more than e apart.
Shared runs are counted in overlapping bands of diagonals.  Only bands with enough of them are aligned, which gives
the exact number of edits.  Runs that a passage repeats, like those of ruled lines, are not looked for.

Long benchmark items are cut into overlapping passages, so that a text that quotes a part of one is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 12
EDITS = 0.05  # of a passage's characters
PASSAGE_WORDS, STEP_WORDS = 40, 10  # any 50 words in a row of a longer item hold one of its passages
BLOCK = 1 << 21  # benchmark characters indexed at once
FILTER_BITS = 24
ONE = 1 << 32  # an edit, in a number that also holds where an alignment starts


@lru_cache(1)
def _folded() -> np.ndarray:
    """By code point: white space as a blank, letters in lower case where that is one character."""
    out = np.arange(0x110000, dtype=np.uint32)
    for point in range(0x20000):
        c = chr(point)
        if c.isspace():
            out[point] = 32
        elif len(low := c.lower()) == 1:
            out[point] = ord(low)
    return out


def characters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a text that are compared, several in a row of white space as one blank, and their places."""
    codes = _folded()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]
    blank = codes == 32
    place = np.flatnonzero(~(blank[1:] & blank[:-1])) + 1 if len(codes) else np.empty(0, np.int64)
    place = np.concatenate(([0], place)) if len(codes) else place
    return codes[place], place


def parts(text: str) -> list[str]:
    """The passages of a benchmark item: all of it up to 50 words, else stretches of 40 that start 10 apart."""
    words = text.split()
    if len(words) <= PASSAGE_WORDS + STEP_WORDS:
        return [" ".join(words)]
    starts = [*range(0, len(words) - PASSAGE_WORDS, STEP_WORDS), len(words) - PASSAGE_WORDS]
    return [" ".join(words[k:k + PASSAGE_WORDS]) for k in starts]


def runs(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    return eight[:-4] * power(4) + four[8:]


@dataclass(frozen=True)
class Index:
    """The runs that some passages have once, with the passages and places that have them."""

    ids: list
    codes: list[np.ndarray]
    edits: np.ndarray  # allowed
    least: np.ndarray  # shared runs that a band needs
    hashes: np.ndarray  # distinct, in order
    first: np.ndarray  # where a hash's places begin
    passage: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(items: list[tuple], share: float) -> "Index":
        passages = [(i, characters(part)[0]) for i, text in items for part in parts(text)]
        codes = [c for _, c in passages]
        hashed, places, once = [runs(c) for c in codes], [], []
        for h in hashed:
            _, first, times = np.unique(h, return_index=True, return_counts=True)
            places.append(first[times == 1])
            once.append(h[places[-1]])
        lengths, unique = np.array([len(c) for c in codes]), np.array([len(h) for h in once])
        # as many edits as leave a shared run; a passage that has hardly any of its own must be there word for word
        edits = np.minimum((lengths * share).astype(int), (unique - 1) // Q).clip(0)
        flat = np.concatenate(once)
        order = np.argsort(flat, kind="stable")
        hashes, first = np.unique(flat[order], return_index=True)
        return Index([i for i, _ in passages], codes, edits, unique - Q * edits, hashes, np.append(first, len(flat)),
                     np.repeat(np.arange(len(codes)), unique)[order], np.concatenate(places)[order])

    def filter(self) -> np.ndarray:
        there = np.zeros(1 << FILTER_BITS, bool)
        there[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        return there

    def find(self, text: str | None, there: np.ndarray) -> list[tuple]:
        """``(passage id, start, end, edits)`` of each passage in the text, in characters of the text."""
        codes, origin = characters(text)
        hashed = runs(codes)
        at = np.flatnonzero(there[hashed >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.hashes):
            return []
        which = np.searchsorted(self.hashes, hashed[at]).clip(max=len(self.hashes) - 1)
        same = self.hashes[which] == hashed[at]
        at, which = at[same], which[same]
        times = self.first[which + 1] - self.first[which]
        entry = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        passage = self.passage[entry]
        diagonal = np.repeat(at, times) - self.place[entry]
        band = diagonal // (self.edits[passage] + 1)
        key = passage * (1 << 40) + band + (1 << 39)
        # a run that the text repeats nearby counts once in a band
        shared = np.unique(np.stack([np.concatenate([key, key - 1]), np.tile(self.place[entry], 2)]), axis=1)[0]
        keys, counts = np.unique(shared, return_counts=True)
        found: dict[object, set] = {}
        for k in keys[counts >= self.least[keys >> 40]]:
            p, b = int(k >> 40), int(k & ((1 << 40) - 1)) - (1 << 39)
            match = self._align(codes, p, b * int(self.edits[p] + 1))
            if match and (len(self.codes[p]) >= 2 * Q or _stands_alone(codes, *match[:2])):
                found.setdefault(self.ids[p], set()).add(match)
        return sorted(((i, int(origin[start]), int(origin[end - 1]) + 1, edits) for i, matches in found.items()
                       for start, end, edits in joined(matches)), key=lambda x: x[1:])

    def _align(self, codes: np.ndarray, p: int, low: int) -> tuple[int, int, int] | None:
        """The best alignment of passage ``p`` on the band's diagonals from ``low`` on, and as many edits beside them."""
        passage, edits = self.codes[p], int(self.edits[p])
        m, low, width = len(passage), low - edits, 4 * edits + 2
        for start in range(max(low, 0), low + width):
            if start + m <= len(codes) and codes[start] == passage[0] and np.array_equal(codes[start:start + m], passage):
                return start, start + m, 0
        shift = np.arange(width, dtype=np.int64)
        padded = np.full(m + width + 1, -1, np.int64)
        a, b = max(low, 0), min(low + len(padded), len(codes))
        padded[a - low:b - low] = codes[a:b]
        outside = lambda row: (low + row + shift < 0) | (low + row + shift > len(codes))
        line = np.where(outside(0), ONE * (m + 1), 0) + (shift + low).clip(0)
        for row in range(m):
            step = line + ONE * (padded[row:row + width] != passage[row])
            step[:-1] = np.minimum(step[:-1], line[1:] + ONE)
            line = np.minimum.accumulate(step - ONE * shift) + ONE * shift
            line[outside(row + 1)] = ONE * (m + 1)
        end = int(line.argmin())
        if line[end] // ONE > edits:
            return None
        return int(line[end] % ONE), low + m + end, int(line[end] // ONE)


def _stands_alone(codes: np.ndarray, start: int, end: int) -> bool:
    return not any(chr(c).isalnum() for c in (*codes[max(start - 1, 0):start], *codes[end:end + 1]))


def joined(matches: set[tuple]) -> list[tuple]:
    """Overlapping matches of one item as one, with the edits of the part that has most."""
    out: list[tuple] = []
    for start, end, edits in sorted(matches):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1]), max(edits, out[-1][2])
        else:
            out.append((start, end, edits))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The distinct passages that are long enough, in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where(F.length("text") >= Q).distinct().toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def passages_in(benchmark: DataFrame, *, edits: float = EDITS) -> list[Column]:
    """Columns over ``text`` that list the benchmark passages in it, one column for each block of the benchmark.

    Each is an array of ``(item_id, start, end, edits)``.  Case and the kind and amount of white space don't count.  A
    passage may differ by the share ``edits`` of its characters.  Of an item of over 50 words a part is enough.
    Items under 24 characters must be there word for word, between other characters than letters and digits.  Those
    under 12 are too short to tell from ordinary text and match nothing; nor does a null or a mere line of repeats.
    """
    return [_finder(benchmark, Index.of(block, edits)) for block in _blocks(benchmark)]


def _finder(benchmark: DataFrame, index: Index) -> Column:
    shared = benchmark.sparkSession.sparkContext.broadcast(index)
    names = ("item_id", "start", "end", "edits")

    @F.pandas_udf(f"array<struct<item_id: {dict(benchmark.dtypes)['item_id']}, start: int, end: int, edits: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        there = shared.value.filter()
        for texts in batches:
            yield pd.Series([[dict(zip(names, m)) for m in shared.value.find(t, there)] for t in texts])

    return find("text")


def contamination(docs: DataFrame, benchmark: DataFrame, *, edits: float = EDITS) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` of each benchmark passage in a document; clean ones have no row."""
    found = [docs.select("doc_id", F.inline(c)) for c in passages_in(benchmark, edits=edits)]
    if not found:
        kind = dict(benchmark.dtypes)["item_id"]
        return docs.limit(0).select("doc_id", F.lit(None).cast(kind).alias("item_id"), *[
            F.lit(None).cast("int").alias(c) for c in ("start", "end", "edits")])
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def keep_clean(docs: DataFrame, benchmark: DataFrame, *, edits: float = EDITS) -> DataFrame:
    """The documents without a benchmark passage."""
    for column in passages_in(benchmark, edits=edits):
        docs = docs.where(F.size(column) == 0)
    return docs

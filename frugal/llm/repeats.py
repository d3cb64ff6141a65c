"""Periodic runs in texts: stretches of words that repeat with a fixed period at least four times.

A run is a stretch of consecutive words of a text whose smallest period is ``p`` (words ``p`` apart are
equal), at least ``4 * p`` words long, that no neighbouring word continues.

Runs are found by internal pattern matching.  The words are cut into blocks of 2, 4, 8, ... words.  The
suffixes that start with a block form a range of the suffix array, and a wavelet tree over that array gives
the block's nearest occurrences before and after it.  In a run of period ``p`` every block of more than ``p``
and at most ``2 * p`` words recurs at distance ``p`` in a neighbouring window, and no nearer.  So the distance
is a candidate period, and the blocks of one run cover all of it but fewer words at either end than a block
has; these are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXPONENT = 4  # the least number of repetitions; the search relies on it
TOGETHER = 1 << 16  # words of short texts that are searched at once
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _begins(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate(([True], values[1:] != values[:-1]))


def suffix_array(words: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``words``, and every block that recurs, as rows of block length, place and range.

    Suffixes stop at ``end``, the end of each word's text.  The length that they are sorted by doubles from step
    to step, and only suffixes that are still tied are sorted again.
    """
    n = len(words)
    rank = np.zeros(n, dtype=np.int64)
    tied, key, size, blocks = np.arange(n), words, 1, [np.empty((4, 0), dtype=np.int64)]
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, begins, place = tied[order], _begins(key[order]), np.arange(len(order))
        old = rank[tied]
        before = np.maximum.accumulate(np.where(_begins(old), place, 0))
        rank[tied] = old + np.maximum.accumulate(np.where(begins, place, 0)) - before
        count = np.diff(np.append(np.flatnonzero(begins), len(order)))
        count = np.repeat(count, count)
        tied, count = tied[count > 1], count[count > 1]
        if size > 1:
            whole = (tied % size == 0) & (tied + size <= end[tied])
            block, low = tied[whole], rank[tied[whole]]
            blocks.append(np.stack([np.full(len(block), size), block, low, low + count[whole]]))
        follow = tied + size
        inside = follow < end[tied]
        key = rank[tied] * (n + 1) + np.where(inside, rank[np.where(inside, follow, 0)] + 1, 0)
        size *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, np.concatenate(blocks, axis=1)


class WaveletTree:
    """Order statistics of ranges of a sequence of the numbers 0 to n - 1, for many ranges at once."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.levels = []  # from the highest bit: the number of zeros before each place
        for bit in reversed(range(max(len(sequence) - 1, 1).bit_length())):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones, dtype=np.int32)))))
            sequence = np.concatenate((sequence[~ones], sequence[ones]))

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers in places ``low`` to ``high`` are less than ``value``."""
        total = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            one, a, b = (value >> bit & 1).astype(bool), zeros[low], zeros[high]
            total += np.where(one, b - a, 0)
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number that ``n`` numbers in places ``low`` to ``high`` are less than."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return value


def candidates(words: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of block length, period, start and stop: words ``start`` to ``stop`` equal those a period later."""
    suffixes, (size, block, low, high) = suffix_array(words, end)
    if not len(block):
        return np.empty((4, 0), dtype=np.int64)
    tree = WaveletTree(suffixes)
    earlier = tree.smaller(low, high, block)
    found = []
    for side, there in ((-1, earlier > 0), (1, earlier + 1 < high - low)):
        m, place = size[there], block[there]
        other = tree.nth(low[there], high[there], earlier[there] + side)
        period, start = np.abs(other - place), np.minimum(other, place)
        near = (m <= 2 * period) & (period < m)
        found.append(np.stack([m, period, start, start + m])[:, near])
    size, period, start, stop = np.concatenate(found, axis=1)
    order = np.lexsort((start, period))
    size, period, start, stop = size[order], period[order], start[order], stop[order]
    if not len(order):
        return np.empty((4, 0), dtype=np.int64)
    first = _begins(period) | np.concatenate(([True], start[1:] > stop[:-1]))  # else it goes on from the last one
    return np.stack([size[first], period[first], start[first], stop[np.append(np.flatnonzero(first)[1:] - 1, len(order) - 1)]])


def find_runs(words: np.ndarray, end: np.ndarray, shortest: int = 6) -> np.ndarray:
    """Rows of start, length and period of all runs of ``shortest`` words or more, by start and period.

    ``words`` are numbers of the words of one or more texts, no number being used in two of them; ``end`` is the
    end of each word's text.
    """
    n, runs = len(words), [np.empty((3, 0), dtype=np.int64)]
    found = candidates(words, end)
    for size in np.unique(found[0]):
        _, period, start, stop = found[:, found[0] == size]
        steps = np.arange(size)

        def equal(place: np.ndarray) -> np.ndarray:
            """How many words from the first place of each row on equal those a period later."""
            inside = (place >= 0) & (place + period[:, None] < n)
            place = np.where(inside, place, 0)
            same = inside & (words[place] == words[np.where(inside, place + period[:, None], 0)])
            return np.argmin(np.pad(same, ((0, 0), (0, 1))), axis=1)

        start = start - equal(start[:, None] - 1 - steps)
        length = stop + equal(stop[:, None] + steps) + period - start
        runs.append(np.stack([start, length, period])[:, length >= np.maximum(shortest, EXPONENT * period)])
    out = np.concatenate(runs, axis=1)
    return out[:, np.lexsort((out[2], out[0]))]


def _search(texts: list[list[str]], shortest: int) -> list[tuple[list[dict], str]]:
    """The runs of each text and the text without their repetitions."""
    counts = np.array([len(t) for t in texts])
    ends = np.cumsum(counts)
    words = [w for t in texts for w in t]
    if not words:
        return [([], "") for _ in texts]
    numbers, known = pd.factorize(np.array(words, dtype=object))
    runs = find_runs(numbers + np.repeat(np.arange(len(texts)), counts) * len(known), np.repeat(ends, counts), shortest)
    owner = np.searchsorted(ends, runs[0], side="right")
    of: dict[int, list[tuple[int, int, int]]] = {}
    for k, start, length, period in zip(owner.tolist(), *runs.tolist()):
        of.setdefault(k, []).append((start - int(ends[k] - counts[k]), length, period))
    out = []
    for k, text in enumerate(texts):
        kept = text
        if k in of:
            keep = np.ones(len(text), dtype=bool)
            for start, length, period in of[k]:
                keep[start + period:start + length] = False
            kept = [text[i] for i in np.flatnonzero(keep).tolist()]
        out.append(([{"start": s, "length": n, "period": p} for s, n, p in of.get(k, ())], " ".join(kept)))
    return out


def run_finder(shortest: int = 6):
    """A function of a text column that gives its periodic runs and the text with each run cut to one period.

    ``runs`` holds start (a word number from 0), length and period in words, by start and then period;
    ``collapsed`` joins by single blanks the words that are in no run or among the first ``period`` words of every
    run they are in.  Words are separated by blanks, tabs and line ends.  A null or empty text has no runs
    and an empty ``collapsed``.  Short texts are searched together and a longer one alone, which takes some 200
    bytes a word.
    """
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, waiting, size = [], [], 0
            for text in texts:
                waiting.append(WORD.findall(text or ""))
                size += len(waiting[-1])
                if size >= TOGETHER:
                    rows += _search(waiting, shortest)
                    waiting, size = [], 0
            yield pd.DataFrame(rows + (_search(waiting, shortest) if waiting else []), columns=["runs", "collapsed"])

    return found

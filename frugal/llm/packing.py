"""Packing documents into training sequences of one length, with as little left empty as possible.

Documents are tokenised and those longer than a sequence are cut.  Only the histogram of piece lengths
decides on the packing: non-negative least squares finds how often each pattern of one to three lengths that
fill a sequence should be repeated, the counts are rounded down, and best fit packs what is left.  Each piece
then takes the place that the plan has for the next one of its length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frugal.llm.common import stored
from frugal.llm.tokens import Memory

SEPARATOR = b"\0\0\0\0"  # id 0 ends each document


# text in which lower case before normalisation changes no id: Latin letters, no combining or special marks
NOT_PLAIN = re.compile(r"<\||[^\x00-\u024f]")


class WordIds:
    """The ids of words as little-endian 32-bit integers, by a tokenizer that drops white space.

    Unknown words are joined by blanks and encoded at once.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        suffix = self.model.end_of_word_suffix
        self.last = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def __call__(self, words: list[str], together: int = 1000) -> Iterator[bytes]:
        # words of letters alone come first, as their last token shows where they end
        out = [b""] * len(words)
        order = []
        for k, word in enumerate(words):
            if word.isascii() and word.isalpha() and word.islower():  # normalised and one word already
                out[k] = array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
            else:
                order.append(k)
        order.sort(key=lambda k: not words[k].isalpha())
        letters = sum(words[k].isalpha() for k in order)
        for low, high in ((0, letters), (letters, len(order))):
            for at in range(low, high, together):
                part = order[at:min(at + together, high)]
                for k, ids in zip(part, self._encode([words[k] for k in part], at < letters)):
                    out[k] = ids
        return iter(out)

    def _encode(self, part: list[str], letters: bool) -> Iterator[bytes]:
        encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        cuts = np.flatnonzero(self.last[ids]) + 1 if letters else []
        if len(cuts) != len(part):
            starts = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in part]))
        data, edges = ids.tobytes(), [0, *(4 * np.asarray(cuts)).tolist()]
        return (data[a:b] for a, b in zip(edges, edges[1:]))


@lru_cache(1)
def _memory(definition: str) -> Memory:
    """The words that this Python process has met, kept from one task to the next."""
    return Memory(WordIds(Tokenizer.from_str(definition)), size=250_000)


def words_of(text: str | None) -> list[str]:
    text = (text or "").replace("\n", " ")
    return (text if NOT_PLAIN.search(text) else text.lower()).split(" ")


def tokenised(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    The tokenizer must drop white space and ignore case, so that a text has the ids of its words in lower case.  A null text is
    empty and has only the separator.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _memory(definition)
        for texts in batches:
            out = []
            for text in texts:
                ids = b"".join(words.of(words_of(text))) + SEPARATOR
                out.append([{"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                            for k, at in enumerate(range(0, len(ids), 4 * length)) for part in [ids[at:at + 4 * length]]])
            yield pd.Series(out)

    return docs.select("doc_id", F.inline(pieces("text")))


def patterns_of(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All patterns of up to three of these lengths that fill a sequence, longest first, with 0 for none."""
    there = np.zeros(capacity + 1, bool)
    there[0] = there[lengths] = True
    sizes = np.flatnonzero(there)
    a, b = np.meshgrid(sizes, sizes, indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.column_stack([a, b, c])[there[c]]


def repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to repeat each pattern: the non-negative least squares fit to the histogram ``counts``.

    Accelerated projected gradient steps; the patterns' matrix is only ever used through their three lengths.
    """
    def apply(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        out[0] = 0
        return out

    back = lambda r: r[patterns].sum(1)
    v = np.ones(len(patterns))
    for _ in range(15):
        v = back(apply(v / np.linalg.norm(v)))
    rate = 1 / (1.1 * np.linalg.norm(v))
    target = counts.astype(float)
    target[0] = 0
    old = ahead = np.zeros(len(patterns))
    for k in range(steps):
        new = np.maximum(ahead - rate * back(apply(ahead) - target), 0)
        ahead, old = new + k / (k + 3) * (new - old), new
    return old


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the longest pieces first, each into the fullest sequence that has room; equal ones go together."""
    room: dict[int, list[list]] = defaultdict(list)
    full = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for space in sorted(s for s in room if s >= length):
            while left and room[space]:
                pattern, n = room[space].pop()
                take = min(left, n)
                # a sequence may take several pieces of this length
                many = min(space // length, max(left // take, 1))
                if n > take:
                    room[space].append([pattern, n - take])
                room[space - many * length].append([pattern + (length,) * many, take])
                left -= take * many
            if not room[space]:
                del room[space]
            if not left:
                break
        many = capacity // length
        if left >= many:
            room[capacity - many * length].append([(length,) * many, left // many])
        if left % many:
            room[capacity - left % many * length].append([(length,) * (left % many), 1])
    for groups in room.values():
        full += [(pattern, n) for pattern, n in groups]
    return full


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, number of sequences)`` for a histogram whose last index is the length of a sequence."""
    capacity, left = len(counts) - 1, counts.copy()
    patterns = patterns_of(np.flatnonzero(counts), capacity)
    made = []
    if len(patterns):
        times = np.floor(repeats(patterns, counts) + 1e-6).astype(np.int64)
        for k in np.argsort(-times, kind="stable")[:np.count_nonzero(times)]:
            pattern = tuple(int(x) for x in patterns[k] if x)
            n = int(min(times[k], *(left[x] // pattern.count(x) for x in pattern)))
            if n:
                made.append((pattern, n))
                for x in pattern:
                    left[x] -= n
    return made + best_fit(left, capacity)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Each piece of :func:`tokenised` with its ``sequence_id`` and its ``offset`` there, without gaps.

    The driver holds one count per length.  Pieces are numbered within their length and one of many salts,
    so that no length has to be in one task.
    """
    spark = docs.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(
        tokenised(docs, tokenizer_file, length).withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts))),
        "token_pieces")
    groups = stored(pieces.groupBy("length", "salt").agg(F.count("*").alias("n")), "piece_lengths")
    counts = np.zeros(length + 1, np.int64)
    for size, n in groups.groupBy("length").agg(F.sum("n")).collect():
        counts[size] = n

    places, used, sequence = [], np.zeros(length + 1, np.int64), 0
    for pattern, n in plan(counts):
        offset = 0
        for size in pattern:
            places.append((size, int(used[size]), int(used[size]) + n, sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    places = spark.createDataFrame(places, "size long, low long, high long, sequence long, offset long")

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = pieces.withColumn("own", own).join(firsts, ["length", "salt"]).withColumn("rank", F.expr("first + own"))
    # bounded by the number of lengths, however many documents there are
    return numbered.join(F.broadcast(places), F.expr("length = size and rank >= low and rank < high")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.expr("sequence + rank - low").alias("sequence_id"), "offset")

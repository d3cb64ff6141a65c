"""Token counts of texts of any length, exactly as a tokenizer gives them for the whole text.

A huge text is encoded in overlapping chunks with offsets.  Two neighbouring chunks are spliced where
white space follows another character: a byte-level tokenizer always starts a token there, whatever comes
before or after.  If an overlap has no such place at which both encodings have a token boundary, it is
widened until it has one.  Shorter texts are cut at the same kind of place into words, whose counts are
remembered, as most of them return.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK = 1 << 15  # characters encoded at once
OVERLAP = 256
REMEMBERED = 250_000  # words in each of two generations
# where a space or line end follows a character that is surely no white space
BOUNDARY = re.compile(r"(?=[ \n])(?<=[^\s\x00-\x20\x7f-\xa0])")
OTHER_SPACE = re.compile(r"[^\S \n]")
WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")


class Memory:
    """The values of the latest words asked for, in two generations, so that it stays bounded."""

    def __init__(self, compute, size: int = REMEMBERED) -> None:
        self.compute, self.size, self.new, self.old = compute, size, {}, {}

    def of(self, words: list[str]) -> list:
        """The value of each word; unknown ones are computed together."""
        new = self.new
        missing = []
        for word in set(words).difference(new):
            if word in self.old:
                new[word] = self.old[word]
            else:
                missing.append(word)
        if missing:
            new.update(zip(missing, self.compute(missing)))
        values = [new[w] for w in words]
        if len(new) > self.size:
            self.new, self.old = {}, new
        return values


def resynchronised(text: str, encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``.  ``encode(part)`` gives the ``(start, end)`` of each token."""
    def starts(begin: int, end: int) -> list[int]:
        return [a + begin for a, _ in encode(text[begin:end])]

    total, splice, end = 0, 0, min(chunk, len(text))
    ours = starts(0, end)
    while end < len(text):
        width = overlap
        while True:
            begin = max(splice, end - width)
            after = min(len(text), end + chunk)
            theirs = starts(begin, after)
            common = set(ours).intersection(theirs)
            place = next((m.start() for m in BOUNDARY.finditer(text, begin + 1, end) if m.start() in common), None)
            if place is not None or begin == splice:
                break
            width *= 2
        if place is not None:
            total += sum(splice <= a < place for a in ours)
            splice = place
        ours, end = theirs, after  # without a place, theirs begins at the last splice and replaces ours
    return total + sum(a >= splice for a in ours)


@lru_cache(1)
def _tools(definition: str) -> tuple:
    """The tokenizer's offsets and the word counts that this Python process has met, kept from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    return (lambda part: tokenizer.encode(part, add_special_tokens=False).offsets,
            Memory(lambda missing: map(len, tokenizer.encode_batch_fast(missing, add_special_tokens=False))))


def token_counter(tokenizer_file: str, *, chunk: int = CHUNK, overlap: int = OVERLAP):
    """A function of a text column that gives its number of tokens; a null has none.

    The file is that of a byte-level tokenizer without normalisation.  Special tokens are found in a text as
    the tokenizer does by default, and none are added.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        offsets, words = _tools(definition)
        for texts in batches:
            yield pd.Series([_count(t, words, offsets, chunk, overlap) for t in texts], dtype="int64")

    return count


def _count(text: str | None, words: Memory, offsets, chunk: int, overlap: int) -> int:
    if not text:
        return 0
    if len(text) > chunk:
        return resynchronised(text, offsets, chunk, overlap)
    # a text with other white space than blanks and line ends is cut by the slower, general pattern
    return sum(words.of(BOUNDARY.split(text) if OTHER_SPACE.search(text) else WORD.findall(text)))

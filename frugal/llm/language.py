"""The language of a text by hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  The vectors of three letters in a row, permuted by their
place, are bound into one by multiplication; those of a text are bundled by addition.  A language's
prototype bundles the texts known to be in it, and a text is in the language whose prototype has the
largest cosine with its own bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20
EDGE = 0  # stands for anything between words
SLICE = 4096  # distinct n-grams whose vectors are held at once


class Letters:
    """Numbers the letters met so far and keeps their vectors."""

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        self.numbers = np.full(0x110000, -1, np.int32)
        self.vectors = np.empty((0, dimensions), np.int8)
        self._add([EDGE])

    def _add(self, points: list[int]) -> None:
        for point in points:
            letter = point == EDGE or chr(point).isalpha()
            self.numbers[point] = len(self.vectors) if letter else 0
            if letter:
                signs = np.random.default_rng((SEED, point)).integers(0, 2, self.dimensions, np.int8) * 2 - 1
                self.vectors = np.vstack([self.vectors, signs])

    def grams(self, text: str | None) -> np.ndarray:
        """Each place's three letters as one integer; runs of other characters count as one edge."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
        found = self.numbers[points]
        if (found < 0).any():
            self._add(np.unique(points[found < 0]).tolist())
            found = self.numbers[points]
        found = np.concatenate(([0], found, [0])).astype(np.int64)
        found = found[np.concatenate(([True], (found[1:] != 0) | (found[:-1] != 0)))]
        if len(found) < 3:
            return np.empty(0, np.int64)
        return found[:-2] << 42 | found[1:-1] << 21 | found[2:]

    def bound(self, grams: np.ndarray) -> np.ndarray:
        """The vectors of n-grams: the first letter's turned by two places, the second's by one."""
        low = (1 << 21) - 1
        first, second, third = self.vectors[grams >> 42], self.vectors[grams >> 21 & low], self.vectors[grams & low]
        return np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third

    def bundles(self, grams: list[np.ndarray]) -> np.ndarray:
        """One vector for each array of n-grams: the sum of their vectors."""
        out = np.zeros((len(grams), self.dimensions), np.float64)
        flat = np.concatenate([np.empty(0, np.int64), *grams])
        rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        known, where = distinct(flat, len(self.vectors))
        for at in range(0, len(known), SLICE):
            part = known[at:at + SLICE]
            here = slice(None) if len(known) <= SLICE else (where >= at) & (where < at + SLICE)
            counts = np.bincount(rows[here] * len(part) + where[here] - at, minlength=len(grams) * len(part))
            out += counts.reshape(len(grams), -1).astype(np.float32) @ self.bound(part).astype(np.float32)
        return out


def distinct(grams: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, and each one's place among them."""
    if letters ** 3 > 1 << 22:
        return np.unique(grams, return_inverse=True)
    low = (1 << 21) - 1
    dense = ((grams >> 42) * letters + (grams >> 21 & low)) * letters + (grams & low)
    there = np.zeros(letters ** 3, bool)
    there[dense] = True
    places = np.cumsum(there) - 1
    known = np.flatnonzero(there)
    return known // letters ** 2 << 42 | known // letters % letters << 21 | known % letters, places[dense]


def _blocks(texts: list, chars: int = 1 << 20) -> Iterator[list]:
    """Texts in their order, in blocks of about so many characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= chars or len(block) >= 1000:
            yield block
            block, size = [], 0
    if block:
        yield block


def prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype of each language in ``docs`` (text, lang); rows with a null in either are left out.

    Every text counts.  Each task bundles its own, so that one vector per language and task is shuffled.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = Letters(dimensions), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in _blocks(texts.tolist()):
                    grams = np.concatenate([letters.grams(t) for t in block])
                    sums[lang] = sums.get(lang, 0) + letters.bundles([grams])[0]
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": vector.astype(np.int64)})

    rows = (
        docs.where("text is not null and lang is not null").select("text", "lang")
        .mapInPandas(bundle, "lang string, place int, value long")
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values"))
        .select("lang", "values.value").collect()
    )
    return {r["lang"]: np.array(r["value"], np.float64) for r in sorted(rows, key=lambda r: r["lang"])}


def identify(known: dict[str, np.ndarray], dimensions: int = DIMENSIONS):
    """A function of a text column that gives ``(lang, score)``; score is the cosine, negative ones being 0.

    A null, or a text without a letter, is ``und`` with score 0, and so is every text if no language is
    known.  Of languages that are equally near, the first by name is taken.
    """
    names = list(known)
    matrix = np.array([v / max(np.linalg.norm(v), 1e-9) for v in known.values()]).reshape(-1, dimensions)

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = Letters(dimensions)
        for texts in batches:
            langs, scores = [], []
            for block in _blocks(texts.tolist()):
                grams = [letters.grams(t) for t in block]
                if not names:
                    langs += ["und"] * len(block)
                    scores += [0.0] * len(block)
                    continue
                vectors = letters.bundles(grams)
                cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                best = cosines.argmax(1)
                langs += [names[k] if len(g) else "und" for k, g in zip(best, grams)]
                scores += np.where([len(g) > 0 for g in grams], cosines.max(1).clip(0, 1), 0).tolist()
            yield pd.DataFrame({"lang": langs, "score": scores})

    return nearest

"""Compression of vectors to short codes by product quantisation, in whole numbers.

A vector is scaled to whole numbers and cut into equal parts.  Each part has a codebook of a few entries, and
its code is the index of the nearest one.  The codebooks are fitted to all vectors in a fixed number of rounds;
only sums and counts of each entry come to the driver.

Most entries need not be compared.  A part's numbers, divided by a cell width, name a cell of a grid.  For a cell
met the first time, the entry nearest to its centre is compared with the others over the cell's whole box, and
those that are farther away everywhere in the box are left out; the rest are remembered for all parts in that
cell and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096
LARGEST = 1 << 15  # greater components could not be squared and added up in a long
REMEMBERED = 100_000  # grid cells of each part


def usable(vectors: str, length: int | None = None) -> Column:
    """Whether a vector has only finite components below ``LARGEST`` in size (and ``length`` of them)."""
    v = F.col(vectors)
    good = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return good if length is None else good & (F.size(v) == length)


def whole_numbers(vectors: pd.Series, parts: int) -> np.ndarray:
    """The scaled vectors, as an array by vector, part and place in the part."""
    values = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE).astype(np.int64)
    return values.reshape(len(values), parts, -1)


class Nearest:
    """The nearest entry of one part's codebook, with the entries that each grid cell needs remembered."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.width = max(1, int((entries.max(axis=0) - entries.min(axis=0)).mean()) // 2)
        self.cells: dict[bytes, np.ndarray] = {}

    def needed(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are not farther than another one in all of its box."""
        low = cells * self.width
        high = low + self.width - 1
        # |x - f|^2 - |x - e|^2 is linear in x, so each component is greatest at one side of the box
        centre = (low + high)[:, None] - 2 * self.entries
        best = self.entries[np.argmin((centre.astype(np.float64) ** 2).sum(axis=2), axis=1)][:, None]
        slope = 2 * (self.entries - best)
        most = np.maximum(slope * low[:, None], slope * high[:, None]) + best ** 2 - self.entries ** 2
        return most.sum(axis=2) >= 0

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry; of equally near ones the first."""
        cells, which = np.unique(values // self.width, axis=0, return_inverse=True)
        keys = [row.tobytes() for row in cells]
        unknown = [k for k, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(unknown) > REMEMBERED:
            self.cells, unknown = {}, list(range(len(keys)))
        if unknown:
            self.cells.update(zip([keys[k] for k in unknown], self.needed(cells[unknown])))
        needed = np.stack([self.cells[key] for key in keys])[which.ravel()]
        index = np.zeros(len(values), dtype=np.int64)
        least = np.full(len(values), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(needed[:, k])
            distance = ((values[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < least[rows]
            index[rows[nearer]], least[rows[nearer]] = k, distance[nearer]
        return index, least


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> list:
    """Number and sum of the parts nearest to each entry, by part, entry and place: as many rows as the codebooks
    have numbers."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = [Nearest(c) for c in codebooks]
        total, count = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            if len(batch):
                values = whole_numbers(batch.iloc[:, 0], parts)
                for part, find in enumerate(nearest):
                    index, _ = find(values[:, part])
                    np.add.at(total[part], index, values[:, part])
                    count[part] += np.bincount(index, minlength=entries)
        part, entry, place = np.indices(codebooks.shape).reshape(3, -1)
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total.ravel(),
                            "n": np.repeat(count.ravel(), width)})

    partial = vectors.mapInPandas(add_up, "part int, entry int, place int, total long, n long")
    return partial.where("n > 0").groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()


def fit_codebooks(table: DataFrame, vectors: str, id_col: str, *, parts: int = 8, entries: int = 16,
                  rounds: int = 6) -> np.ndarray | None:
    """Codebooks as an array by part, entry and place, or None if no vector can be cut into ``parts``.

    They start as the vectors with the smallest ids (nulls last, repeated ids by the vector), fewer than
    ``entries`` if there are no more.  Vectors that are not :func:`usable`, or not as long as most are, take no part.
    Each round replaces an entry by the mean, rounded down, of the parts nearest to it; one without any stays.
    """
    length = F.size(vectors)
    common = (table.where(usable(vectors) & (length > 0) & (length % parts == 0)).groupBy(length.alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if common is None:
        return None
    kept = table.where(usable(vectors, common["length"]))
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vectors).select(vectors).limit(entries).collect()
    codebooks = whole_numbers(pd.Series([np.array(r[0]) for r in first]), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for r in _sums(kept.select(vectors), codebooks):
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return codebooks


def vector_encoder(codebooks: np.ndarray):
    """A function of a column of usable vectors: ``code``, two hexadecimal digits for each part's entry, and
    ``error``, the squared distance between the scaled vector and its entries."""
    @F.pandas_udf("code string, error long")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        nearest = [Nearest(c) for c in codebooks]
        for vectors in batches:
            if not len(vectors):
                yield pd.DataFrame({"code": pd.Series(dtype=object), "error": pd.Series(dtype="int64")})
                continue
            values = whole_numbers(vectors, len(codebooks))
            index, error = zip(*(find(values[:, part]) for part, find in enumerate(nearest)))
            codes = np.stack(index, axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": np.sum(error, axis=0)})

    return encoded

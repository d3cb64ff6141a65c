"""Quality of documents by gradient-boosted trees over statistics of their texts.

Statistics are cut into histogram bins to find splits.  Trees are complete and lie flat in arrays, so that
numpy takes a whole batch of documents down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 20_000  # documents a model is fitted on
BINS = 64


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


LOWER, UPPER, DIGITS = (_bytes_of(x) for x in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
ENDS, MARKS = _bytes_of(".?"), _bytes_of("!")
SYMBOLS = _bytes_of("#*$%&<>@^~_=+/\\{}[]")
BARS = _bytes_of("|")


def statistics(text: str | None) -> list[float]:
    """What the model knows of a text; a null is an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    n, w = max(len(data), 1), max(len(words), 1)
    share = lambda of: float(counts[of].sum()) / n
    return [
        float(np.log1p(len(words))), len(data) / w, share(LOWER), share(UPPER), share(DIGITS), share(SYMBOLS),
        share(BARS), share(MARKS), counts[ENDS].sum() / w, len(set(words)) / w, len(words) / max(len(lines), 1),
        1 - len(set(lines)) / max(len(lines), 1),
    ]


def statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], np.float64).reshape(len(texts), -1)


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth.  Node k has the children 2k+1 and 2k+2; a value above the threshold goes to the latter."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    @property
    def informed(self) -> bool:
        """Whether the trees tell any documents apart; without a split, all get the same score."""
        return bool(np.isfinite(self.threshold).any())

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, *, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss of labels 0 and 1.  Without labels, every score is one half."""
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if not len(y):
        return Trees(0.0, np.empty((0, inner), int), np.empty((0, inner)), np.empty((0, leaves)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    rows, features = np.arange(len(y)), np.arange(x.shape[1])
    prior = np.clip(y.mean(), 0.001, 0.999)
    score = np.full(len(y), np.log(prior / (1 - prior)))
    base, made = score[0], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * len(features) + features) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, len(features)), width * len(features) * BINS)
                    .reshape(width, len(features), BINS).cumsum(2) for v in (slope, bend))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            gain[(h < smooth) | (all_h - h < smooth)] = 0
            best = gain.reshape(width, -1).argmax(1)
            cut = np.full(width, BINS)
            for k, at in enumerate(best):
                f, b = divmod(int(at), BINS)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[first + k], threshold[first + k], cut[k] = f, edges[f][b], b
            node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node - first])
        h, g = (np.bincount(node - inner, v, leaves) for v in (bend, slope))
        leaf = rate * g / (h + smooth)
        score = score + leaf[node - inner]
        made.append((feature, threshold, leaf))
    return Trees(float(base), *(np.array(part) for part in zip(*made)))


def fit_documents(labelled: DataFrame) -> Trees:
    """Fit on ``labelled`` (text, label), of which the driver gets a dozen numbers per document."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_of(texts)))

    rows = labelled.select("doc_id", measure("text").alias("x"), "label").toPandas().sort_values("doc_id")
    width = len(statistics(""))
    return fit(np.array(rows["x"].tolist(), np.float64).reshape(-1, width), rows["label"].to_numpy(np.float64))


def quality_score(model: Trees):
    """A function of a text column that gives the probability that a document is good."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(statistics_of(texts)))

    return score

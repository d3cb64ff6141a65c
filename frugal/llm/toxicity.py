"""Toxicity of documents by a linear classifier over character n-grams.

An n-gram counts as present or not.  It is scaled by the log-count ratio of naive Bayes, that is how much
more often toxic documents have it than others, and a logistic regression weighs the scaled n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.llm.common import stored

MOST_LABELLED = 20_000  # documents a model is fitted on
GRAMS = (4, 6, 8)  # characters; the long ones tell how words begin
HASH_BITS = 19
CHOSEN = 2000  # n-grams that tell the classes apart best
TASKS = 8  # that count n-grams of the labelled documents


class Presence:
    """Finds the distinct hashed n-grams of a text."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << HASH_BITS, bool)

    def of(self, text: str | None) -> np.ndarray:
        points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        total = np.zeros(len(points), np.uint64)
        for k in range(min(max(GRAMS), len(points))):
            total = total[:len(points) - k] * np.uint64(0x100000001B3) + points[k:]
            if k + 1 in GRAMS:
                mixed = (total + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
                self.seen[mixed >> np.uint64(64 - HASH_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass(frozen=True)
class Weights:
    bias: float
    weight: np.ndarray  # by hashed n-gram, the log-count ratio included


def fit_documents(labelled: DataFrame) -> Weights:
    """Fit on ``labelled`` (doc_id, text, label), label 1 being toxic.

    N-grams are counted over all of these documents; of each document, the driver gets those of the chosen
    n-grams that it has.  Scores are as if both classes were equally frequent, since toxic documents are rare
    and would seldom reach a high score otherwise.  Without documents of both classes, every score is their
    share of toxic ones.
    """
    labelled = stored(labelled.select("doc_id", "text", "label"), "toxicity_sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        presence, counts = Presence(), np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[int(label), presence.of(text)] += 1
        some = np.flatnonzero(counts.any(0))
        yield pd.DataFrame({"gram": some, "others": counts[0, some], "toxic": counts[1, some]})

    sizes = dict(labelled.groupBy("label").count().collect())
    none, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not none or not toxic:
        share = np.clip(toxic / max(none + toxic, 1), 0.01, 0.99)
        return Weights(float(np.log(share / (1 - share))), np.zeros(1 << HASH_BITS))
    grams = (labelled.select("text", "label").coalesce(TASKS).mapInPandas(count, "gram int, others long, toxic long")
             .groupBy("gram").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toPandas())
    p, q = grams["toxic"].to_numpy(float) + 1, grams["others"].to_numpy(float) + 1
    ratio = np.log(p / p.sum()) - np.log(q / q.sum())
    shares = p / (toxic + 2), q / (none + 2)
    spread = np.sqrt(shares[0] * (1 - shares[0]) / toxic + shares[1] * (1 - shares[1]) / none)
    order = np.lexsort((grams["gram"], -np.abs(shares[0] - shares[1]) / spread))[:CHOSEN]
    gram, ratio = grams["gram"].to_numpy()[order], ratio[order]

    place = np.full(1 << HASH_BITS, -1)
    place[gram] = np.arange(len(gram))

    @F.pandas_udf("array<int>")
    def chosen(texts: pd.Series) -> pd.Series:
        presence = Presence()
        return pd.Series([(found := place[presence.of(t)])[found >= 0] for t in texts])

    rows = labelled.select("doc_id", chosen("text").alias("grams"), "label").toPandas().sort_values("doc_id")
    x = np.zeros((len(rows), len(gram)), np.float32)
    for k, found in enumerate(rows["grams"]):
        x[k, found] = 1
    bias, weight = logistic(x * ratio.astype(np.float32), rows["label"].to_numpy(np.float32))
    out = np.zeros(1 << HASH_BITS)
    out[gram] = weight * ratio
    return Weights(bias + float(np.log(none / toxic)), out)


def logistic(x: np.ndarray, y: np.ndarray, *, penalty: float = 1e-4, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression with a squared penalty, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    rate = 1 / (np.linalg.norm(v) / (4 * len(x)) * 1.05 + penalty)
    old = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead).clip(-50, 50))) - y
        new = ahead - rate * (x.T @ error / len(x) + penalty * ahead)
        ahead, old = new + k / (k + 3) * (new - old), new
    return float(old[-1]), old[:-1].astype(np.float64)


def toxicity_score(model: Weights):
    """A function of a text column that gives the probability that a document is toxic; a null is empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        presence = Presence()
        total = np.array([model.bias + model.weight[presence.of(t)].sum() for t in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-total.clip(-500, 500))))

    return score

"""Held-out folds and bounded training samples of labelled documents."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id as text, modulo `folds`; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, used: Column, rows: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of up to `rows` labelled documents, half of each label where there are enough.

    `used` says which doc_id may be learned from.  Documents are picked by a hash of
    their id, from all labelled ones.  This bounds what the driver holds.
    """
    known = (labels.where(F.col(label).isin(0, 1) & used).groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    halves = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for value in (0, 1)]
    # A sample of bounded size, so it can go to every task instead of the texts to it.
    picked = F.broadcast(reduce(DataFrame.unionByName, halves))
    found = docs.select("doc_id", "text").join(picked, "doc_id").orderBy("doc_id", "text").collect()
    return [r["text"] or "" for r in found], np.array([r["label"] for r in found], int)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(values: np.ndarray, labels: np.ndarray, strength: float = 1.0) -> tuple[float, float]:
    """Slope and intercept that turn values into the log-odds of label 1, both labels weighing the same."""
    if len(set(labels.tolist())) < 2:
        return 0.0, (4.0 if len(labels) and labels[0] else -4.0)
    x = np.stack([values, np.ones(len(values))], 1)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum()) * len(labels)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - labels)) + strength * w * [1, 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([strength, 1e-6])
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max() / 5)
    return float(w[0]), float(w[1])

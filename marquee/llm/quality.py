"""Score texts for quality with a linear-chain conditional random field over lines.

Every line is good or bad.  The field scores a line by its own features and those of the
lines before and after it, and scores each change between good and bad, so a line is judged
in its context.  Forward and backward sums give the probability that a line is good; weighted
by line length, they make up the quality of the document.

Labels belong to whole documents.  Training starts with every line labelled as its document;
then lines of bad documents that look good are taken as good, but for the worst one.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hash_blocks import slices
from marquee.llm.labelled import calibrate, fold, sigmoid, training_sample
from marquee.llm.tables import table
from marquee.llm.words import IN_WORD, mix, text_bytes, word_hashes

TRAINING_ROWS = 4000
ROUNDS = 3
STEPS = 80
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "other letters": range(128, 256), "digits": range(48, 58), "spaces": [0x20, *range(9, 14)],
    "sentence marks": b".,;:?'\"-()", "exclamation": b"!", "bars": b"|", "slashes": b"/\\<>{}[]=_", "symbols": b"#$%&*+@^~`",
}


class Model(NamedTuple):
    """Weights for being good by feature, and for each of good-good, bad-bad neighbours; then the calibration."""

    weights: np.ndarray
    stay: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    slope: float
    intercept: float


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the n + 1 places where each text's lines start; each text has a line."""
    data, offsets = text_bytes(texts)
    # Each text gets a closing line feed, so that empty texts have a line as well.
    data = np.insert(data, offsets[1:], 0x0A)
    offsets = offsets + np.arange(len(offsets))
    ends = np.flatnonzero(data == 0x0A) + 1
    starts = np.concatenate([[0], ends[:-1]])
    size = ends - starts - 1
    counts = np.stack([np.add.reduceat(np.isin(np.arange(256), list(chars))[data].astype(np.int32), starts) for chars in CLASSES.values()], 1)
    counts[:, 4] -= 1
    lines = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    words, first = word_hashes(lines)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    distinct = np.bincount(owner[np.unique(mix(words + mix(owner.astype(np.uint64))), return_index=True)[1]], minlength=len(n))
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(n))
    letters = IN_WORD[data].astype(np.int32)
    features = np.column_stack([counts / np.maximum(size, 1)[:, None], distinct / np.maximum(n, 1) ** 0.9, again / np.maximum(n, 1),
                                np.minimum(np.add.reduceat(letters, starts) / np.maximum(n, 1), 30) / 10, np.log1p(n), n == 0])
    return features, size, np.searchsorted(starts, offsets)


def in_context(features: np.ndarray, starts: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised features of each line, the line before and the line after it, and a constant."""
    own = np.clip((features - middle) / spread, -5, 5)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[starts[:-1]] = 0
    after[starts[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def marginals(score: np.ndarray, stay: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of good-good and bad-bad neighbours.

    All texts advance together, one line at a time.
    """
    local = np.stack([sigmoid(score), sigmoid(-score)], 1) + 1e-12
    change = np.exp(np.array([[stay[0], 0], [0, stay[1]]]))
    order = np.argsort(-np.diff(starts), kind="stable")
    first, count = starts[:-1][order], np.diff(starts)[order]
    steps = [np.searchsorted(-count, -t, "left") for t in range(int(count.max(initial=0)))]
    forward, backward = local.copy(), np.ones_like(local)
    forward[first] /= forward[first].sum(1, keepdims=True)
    for t, n in enumerate(steps[1:], 1):
        at = first[:n] + t
        at = at[count[:n] > t]
        value = forward[at - 1] @ change * local[at]
        forward[at] = value / value.sum(1, keepdims=True)
    pairs = np.zeros(2)
    for t in range(len(steps) - 1, 0, -1):
        at = first[count > t] + t
        ahead = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * change * ahead[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        pairs += joint[:, [0, 1], [0, 1]].sum(0)
        value = ahead @ change.T
        backward[at - 1] = value / value.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 0] / both.sum(1), pairs


def fit(x: np.ndarray, starts: np.ndarray, good: np.ndarray, w: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raise the likelihood of the line labels by gradient steps that adapt to each weight (Adam)."""
    inner = np.setdiff1d(np.arange(len(good)), starts[:-1])
    seen = np.array([(good[inner] & good[inner - 1]).sum(), (~good[inner] & ~good[inner - 1]).sum()])
    value = np.concatenate([w, stay])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        p, pairs = marginals(x @ value[:-2], value[-2:], starts)
        slope = np.concatenate([x.T @ (good - p), seen - pairs]) / len(good) - 1e-3 * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value = value + 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value[:-2], value[-2:]


def document_quality(p: np.ndarray, size: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The share of each text, by length, that lies in good lines."""
    weight = size + 1.0
    return np.add.reduceat(p * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1]) if len(starts) > 1 else np.empty(0)


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Fit the field to texts labelled 1 (good) or 0."""
    if not texts:
        texts, labels = [""], np.array([1])
    features, size, starts = line_features(pa.array(texts, pa.string()))
    middle, spread = features.mean(0), np.maximum(features.std(0), 1e-3)
    x = in_context(features, starts, middle, spread)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    good = labels[owner] == 1
    w, stay = np.zeros(x.shape[1]), np.zeros(2)
    for _ in range(ROUNDS):
        w, stay = fit(x, starts, good, w, stay)
        p, _ = marginals(x @ w, stay, starts)
        worst = np.zeros(len(good), bool)
        worst[[a + int(np.argmin(p[a:b])) for a, b in zip(starts, starts[1:])]] = True
        good = (labels[owner] == 1) | (p > 0.5) & ~worst
    return Model(w, stay, middle, spread, *calibrate(document_quality(p, size, starts), labels, 0.01))


def score_texts(model, columns: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, stay, middle, spread, slope, intercept = model.value
        for part in (p for batch in batches for p in slices(batch)):
            features, size, starts = line_features(part.column("text"))
            p, _ = marginals(in_context(features, starts, middle, spread) @ w, stay, starts)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(sigmoid(slope * document_quality(p, size, starts) + intercept))], [*columns, "score"])

    return run


def trained(docs: DataFrame, labels: DataFrame, used: Column, rows: int = TRAINING_ROWS):
    """A model fitted to up to `rows` labelled documents, ready for all tasks."""
    return docs.sparkSession.sparkContext.broadcast(train(*training_sample(docs, labels, "quality", used, rows)))


def score_quality(docs: DataFrame, model, columns: list[str]) -> DataFrame:
    """The named columns of each row, and a score from 0 to 1 for its whole text.  Null text is a single empty line."""
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score_texts(model, columns), f"{kinds}, score double")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = trained(docs, table(spark, folder, "labels"), ~held_out)
    return score_quality(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

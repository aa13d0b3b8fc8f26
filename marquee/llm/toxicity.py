"""Score texts for toxicity with a string-kernel support vector machine.

Words are compared by a subsequence kernel: they are alike as far as they share triples of
letters, and runs of five, in the same order, near each other but not always adjacent.  Each letter skipped costs
a factor, so an insult with inserted or missing letters still resembles the plain one.
Marks inside a word are dropped first, which undoes spellings such as `i-d-i-o-t`, and
letters that stand alone in a row count as one word.

Every word is described by its kernel values with a fixed set of landmark words (Nyström's
method), and a linear support vector machine separates them.  A text is labelled as a
whole.  All words of a clean text are clean; in a toxic one, the most suspicious word of the
whole text stands for it, and in texts of many thousand words one a few places further down, since
the more words a text has, the likelier one of them looks bad by chance.  The same word gives a text its
score.  The trained machine is one table of weights by subsequence.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hash_blocks import release_memory, slices
from marquee.llm.labelled import calibrate, fold, sigmoid, training_sample
from marquee.llm.tables import table
from marquee.llm.words import IN_WORD, text_bytes, word_hashes

TRAINING_ROWS = 4000
LANDMARKS = 400
NEGATIVE_WORDS = 8000
SKIP_FACTOR = 0.6
#: How many letters a subsequence of each length may skip in all.
SKIPS = {3: 2, 5: 1}
#: Places of the letters of each subsequence, from its first letter on.
PLACES = [(0, *inner, last) for length, skips in SKIPS.items() for last in range(length - 1, length + skips)
          for inner in combinations(range(1, last), length - 2)]
LETTER_STEPS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32)
TABLE_BITS = 22
#: Words scored at once, which bounds the arrays with an entry for each letter.
SCORED_WORDS = 20_000
ROUNDS = 4
#: A text is judged by its most suspicious word, by the second one from this many words on, and so on.
DENSITY = 1000
BORDER = 1
LETTER = np.zeros(256, np.uint8)
for _b in range(256):
    if chr(_b).isascii() and chr(_b).isalnum() or _b >= 0x80:
        LETTER[_b] = ord(chr(_b).lower()) if _b < 0x80 else _b
SPELLED = re.compile(r"(?<!\S)(?:\w[^\w\s]* ){2,}\w(?!\w)")


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def subsequences(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places, table entries and factors of all subsequences of words that lie one after the other."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    letters = data.astype(np.uint32)
    for places in PLACES:
        within = np.flatnonzero(left > places[-1])
        code = sum(letters[within + place] * step for place, step in zip(places, LETTER_STEPS)) + np.uint32(len(places))
        yield within, (code ^ code >> np.uint32(15)) * np.uint32(2246822519) >> np.uint32(32 - TABLE_BITS), SKIP_FACTOR ** (places[-1] - len(places) + 1)


def norms(starts: np.ndarray) -> np.ndarray:
    """The length of each word's vector of subsequences, as if none repeats."""
    n = np.diff(starts)
    return np.sqrt(np.maximum(sum(np.maximum(n - p[-1], 0) * SKIP_FACTOR ** (2 * (p[-1] - len(p) + 1)) for p in PLACES), 1))


def bare_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of the given words, each word between two borders."""
    sizes = ends - starts
    source = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    letters = LETTER[data[source]]
    kept = np.cumsum(np.concatenate([[0], letters > 0]))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sizes = np.diff(kept[bounds]) + 2
    out_starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(out_starts[-1], BORDER, np.uint8)
    inner = np.ones(len(out), bool)
    inner[out_starts[:-1]] = inner[out_starts[1:] - 1] = False
    out[inner] = letters[letters > 0]
    return out, out_starts


def joined_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(words), np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


def word_scores(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's value for each word, before the bias."""
    parts = [starts[at:at + SCORED_WORDS + 1] for at in range(0, len(starts) - 1, SCORED_WORDS)]
    return np.concatenate([np.empty(0), *(part_scores(data[p[0]:p[-1]], p - p[0], weights) for p in parts)])


def part_scores(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1)
    for at, entry, factor in subsequences(data, starts):
        total[at + 1] += factor * weights[entry]
    total = np.cumsum(total)
    return (total[starts[1:]] - total[starts[:-1]]) / norms(starts)


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a column as in `bare_words`, and for each text's each word, which one it is and the text."""
    spaced = [SPELLED.sub(lambda m: m[0].replace(" ", ""), t) if t else "" for t in texts.to_pylist()]
    column = pa.array(spaced, pa.string())
    hashes, starts = word_hashes(column)
    data, _ = text_bytes(column)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    begin, end = word_bounds(column)
    letters, bounds = bare_words(data, begin[sample], end[sample])
    return letters, bounds, which, starts


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    change = inside[1:] != inside[:-1]
    begins, stops = inside[1:-1] & change[:-1], inside[1:-1] & change[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], stops[last] = inside[1:-1][first], inside[1:-1][last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def deciding(scores: np.ndarray) -> float:
    """The score of the word that stands for a text: one in DENSITY words may be more suspicious."""
    above = len(scores) // DENSITY
    return float(-np.partition(-scores, above)[above]) if len(scores) else -1.0


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both classes weighing the same; the last column of x is 1."""
    sign = np.where(y == 1, 1.0, -1.0)
    weight = cost * np.where(y == 1, 1 / max((y == 1).sum(), 1), 1 / max((y == 0).sum(), 1)) * len(y) / 2
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = np.flatnonzero(sign * (x @ w) < 1)
        products, target = np.eye(len(w)), np.zeros(len(w))
        for rows in np.split(active, range(1000, len(active), 1000)):
            weighted = x[rows].T * weight[rows]
            products += weighted @ x[rows]
            target += weighted @ sign[rows]
        new = np.linalg.solve(products, target)
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


def train(texts: list[str], labels: np.ndarray, landmarks: int = LANDMARKS, seed: int = 5) -> Model:
    """Fit the machine to texts labelled 1 (toxic) or 0."""
    vocabulary: dict[bytes, int] = {}
    held = []
    for at in range(0, len(texts), 100):
        letters, bounds, which, starts = text_words(pa.array(texts[at:at + 100], pa.string()))
        data = letters.tobytes()
        number = np.array([vocabulary.setdefault(data[a:b], len(vocabulary)) for a, b in zip(bounds, bounds[1:])], np.int64)
        held += [np.unique(number[which[a:b]]) for a, b in zip(starts, starts[1:])]
    words = list(vocabulary)
    counts = [np.bincount(np.concatenate([np.empty(0, np.int64), *(h for h, y in zip(held, labels, strict=True) if y == v)]), minlength=len(words)) for v in (0, 1)]
    suspicion = (counts[1] + 0.5) / (counts[0] + 2)
    random = np.random.default_rng(seed)
    clean = np.flatnonzero(counts[0])
    if not counts[1].any() or not len(clean):
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0, *calibrate(np.zeros(len(labels)), labels))
    chosen = np.unique(np.concatenate([np.argsort(-suspicion, kind="stable")[:landmarks * 2 // 3], random.choice(clean, min(len(clean), landmarks // 3), replace=False)]))
    marks, mark_starts = joined_words([words[i] for i in chosen])
    entries = np.unique(np.concatenate([e for _, e, _ in subsequences(marks, mark_starts)]))
    columns = np.zeros((len(chosen), len(entries)), np.float32)
    mark_owner = np.searchsorted(mark_starts, np.arange(len(marks)), "right") - 1
    for at, entry, factor in subsequences(marks, mark_starts):
        np.add.at(columns, (mark_owner[at], np.searchsorted(entries, entry)), np.float32(factor))
    columns /= norms(mark_starts)[:, None].astype(np.float32)
    values, vectors = np.linalg.eigh(columns @ columns.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    def described(picked: np.ndarray) -> np.ndarray:
        """Each word's kernel values with the landmarks, decorrelated, and a last column of ones."""
        rows = np.ones((len(picked), len(chosen) + 1))
        for first in range(0, len(picked), 200):
            data, starts = joined_words([words[i] for i in picked[first:first + 200]])
            owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            own = np.zeros((len(starts) - 1, len(entries)), np.float32)
            for at, entry, factor in subsequences(data, starts):
                place = np.minimum(np.searchsorted(entries, entry), len(entries) - 1)
                hit = entries[place] == entry
                np.add.at(own, (owner[at][hit], place[hit]), np.float32(factor))
            rows[first:first + 200, :-1] = own @ columns.T / norms(starts)[:, None] @ root
        return rows

    every, every_starts = joined_words(words)
    score = np.log(suspicion)
    negatives = random.choice(clean, min(len(clean), NEGATIVE_WORDS), replace=False)
    for _ in range(ROUNDS):
        witness = np.unique(np.concatenate([h[np.argsort(-score[h], kind="stable")[:1 + len(h) // DENSITY]] for h, y in zip(held, labels, strict=True) if y == 1]))
        witness = witness[counts[1][witness] > counts[0][witness]]
        hard = clean[np.argsort(-score[clean], kind="stable")[:NEGATIVE_WORDS // 4]]
        negatives = np.setdiff1d(np.union1d(negatives, hard), witness)
        picked = np.concatenate([witness, negatives])
        w = support_vector_machine(described(picked), np.repeat([1, 0], [len(witness), len(negatives)]))
        weights = np.zeros(1 << TABLE_BITS, np.float32)
        weights[entries] = (root @ w[:-1]) @ columns
        score = word_scores(every, every_starts, weights) + w[-1]
    top = np.array([deciding(score[h]) for h in held])
    return Model(weights, float(w[-1]), *calibrate(top, labels))


def text_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic."""
    letters, bounds, which, starts = text_words(texts)
    found = (word_scores(letters, bounds, model.weights) + model.bias)[which]
    return sigmoid(model.slope * np.array([deciding(found[a:b]) for a, b in zip(starts, starts[1:])]) + model.intercept)


def score_texts(model, columns: list[str]):
    """Add `score`, the probability that a text is toxic, to the named columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(text_scores(model.value, part.column("text")), pa.float64())], [*columns, "score"])

    return run


def trained(docs: DataFrame, labels: DataFrame, used: Column, rows: int = TRAINING_ROWS):
    """A model fitted to up to `rows` labelled documents, ready for all tasks."""
    model = train(*training_sample(docs, labels, "toxic", used, rows))
    release_memory()
    return docs.sparkSession.sparkContext.broadcast(model)


def score_toxicity(docs: DataFrame, model, columns: list[str]) -> DataFrame:
    """The named columns of each row, and a score from 0 to 1 for its whole text.

    Null and empty texts, and texts without letters, score as a text of clean words does.
    """
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score_texts(model, columns), f"{kinds}, score double")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = trained(docs, table(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, used: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """`docs` without the rows that score 0.5 or more."""
    model = trained(docs, labels, used, rows)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield part.filter(pa.array(text_scores(model.value, part.column("text")) < 0.5, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

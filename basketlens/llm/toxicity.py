"""Score texts for toxicity with a support vector machine on a subsequence kernel.

The kernel compares strings by the runs of five characters that they share, also where
single characters are skipped ("idi*ot") or every other one is ("i d i o t"); each skip
counts less.  The machine is trained on labelled texts against landmarks: words whose
frequency differs most between the labels.  In the Nyström approximation its decision is
a weighted sum of kernels with the landmarks, and so a sum of one weight per run of
characters.  These weights are put into a table, with which a text of any length is
scored in one pass; its score is their mean, mapped to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from basketlens.llm.wordhash import pieces

#: At most so many labelled texts of each label, none longer than this, are used to train.
TRAINING_TEXTS = 2500
TRAINING_CHARS = 20_000

_CELLS = 1 << 20
_LENGTH = 5
_DECAY = 0.5
#: Distances from the first to each further character, and the number of skips.
_PATTERNS = [((1, 2, 3, 4), 0), ((2, 3, 4, 5), 1), ((1, 3, 4, 5), 1), ((1, 2, 4, 5), 1), ((1, 2, 3, 5), 1), ((2, 4, 6, 8), 2)]
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)
_PAD = 8
_ROWS = 256
_WORD = re.compile(r"\w{3,}")


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-case texts, one after another with blanks between, and their bounds."""
    # white space is one blank, so that line ends don't matter
    lowered = [" " + " ".join((text or "").lower().split()) + " " * _PAD for text in texts]
    bounds = np.cumsum([0, *map(len, lowered)])
    return np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def _cells(characters: np.ndarray):
    """For each pattern: the cell of the run that starts at each character, and its weight."""
    mixed = (characters + np.uint32(1)) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(15)
    n = max(0, len(characters) - _PAD)
    parts = [mixed * factor for factor in _FACTORS]
    for distances, skips in _PATTERNS:
        total = parts[0][:n].copy()
        for part, distance in zip(parts[1:], distances):
            total += part[distance:distance + n]
        yield total >> np.uint32(12), _DECAY ** skips


@dataclass
class ToxicityModel:
    """A weight per cell of runs, and the line that turns a mean weight into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        characters, bounds = _characters(texts)
        total = np.zeros(len(characters), np.float32)
        for cells, weight in _cells(characters):
            total[:len(cells)] += np.float32(weight) * self.weights[cells]
        means = np.add.reduceat(total, bounds[:-1], dtype=np.float64) / np.maximum(1, np.diff(bounds) - _PAD) if len(texts) else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * means + self.offset, -30, 30)))


def _landmarks(texts: list[str], labels: np.ndarray, most: int) -> list[str]:
    counts = (Counter(), Counter())
    for text, label in zip(texts, labels):
        counts[int(label)].update(set(_WORD.findall(text.lower())))
    n = np.maximum(1, np.bincount(labels, minlength=2))
    score = lambda word: (counts[1][word] / n[1] - counts[0][word] / n[0]) / np.sqrt((counts[1][word] + counts[0][word]) / n.sum())
    words = sorted(set(counts[0]) | set(counts[1]))
    words.sort(key=score)
    return words if len(words) <= most else words[-(most * 3 // 4):] + words[:most // 4]


def _support_vector_weights(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of the linear machine with squared hinge loss, by Newton's method; the last is the bias.

    The last column of ``x`` is 1.  Sums go over a few rows at a time, so that no copy of ``x`` is made; rows
    with a cost of 0 play no part.
    """
    ridge = np.diag([*np.ones(x.shape[1] - 1), 1e-6])
    w = np.zeros(x.shape[1])
    active = cost > 0
    for _ in range(steps):
        table, side = ridge.copy(), np.zeros(x.shape[1])
        for start in range(0, len(x), _ROWS):
            rows = start + np.flatnonzero(active[start:start + _ROWS])
            part = x[rows]
            weighted = (part * cost[rows, None]).T
            table += weighted @ part
            side += weighted @ y[rows]
        w = np.linalg.solve(table, side)
        before, active = active, (cost > 0) & (y * (x @ w) < 1)
        if (before == active).all() or not active.any():
            break
    return w


def fit(texts: list[str], labels: list[int], share_toxic: float | None = None, landmarks: int = 600, cost: float = 30.0) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0; with a single label, that label's probability is high everywhere.

    ``share_toxic`` is the share of toxic texts where the model will be used; by default, that
    of ``labels``.
    """
    labels = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(_CELLS, np.float32), 0.0, 4.0 if labels.any() else -4.0)
    words = _landmarks(texts, labels, landmarks)
    cells, values, owner = [], [], []
    for number, word in enumerate(words):
        characters, _ = _characters([word])
        for found, weight in _cells(characters):
            cells.append(found), values.append(np.full(len(found), weight)), owner.append(np.full(len(found), number))
    used, place = np.unique(np.concatenate(cells), return_inverse=True)
    maps = np.zeros((len(used), len(words)), np.float32)
    np.add.at(maps, (place, np.concatenate(owner)), np.concatenate(values))
    maps /= np.sqrt(np.square(maps).sum(axis=0))
    values, vectors = np.linalg.eigh((maps.T @ maps).astype(np.float64))
    good = values > 1e-6 * values[-1]
    project = vectors[:, good] / np.sqrt(values[good])
    # a landmark has few runs, so what follows needs only the cells that are not 0
    place, owner = np.nonzero(maps)
    shares = maps[place, owner].astype(np.float64)
    del maps

    column = np.full(_CELLS, len(used), np.int64)
    column[used] = np.arange(len(used))
    rows = np.ones((len(texts), project.shape[1] + 1))  # the last column is for the bias
    for number, text in enumerate(texts):
        characters, bounds = _characters([text])
        total = np.zeros(len(used) + 1)
        for found, weight in _cells(characters):
            total += weight * np.bincount(column[found], minlength=len(used) + 1)
        rows[number, :-1] = np.bincount(owner, total[place] * shares, len(words)) / max(1, bounds[-1] - _PAD) @ project
    values = rows[:, :-1]
    scale = values.std() * np.sqrt(values.shape[1]) or 1.0
    values /= scale
    signs = 2.0 * labels - 1
    share = np.bincount(labels) / len(labels)
    costs = cost * 0.5 / share[labels]

    # the probabilities come from scores of texts that the machine was not trained on
    folds, held = np.empty(len(texts), np.int64), np.empty(len(texts))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(texts)) % 4  # each with its share of both labels
    for fold in range(4):
        w = _support_vector_weights(rows, signs, np.where(folds == fold, 0, costs))
        held[folds == fold] = rows[folds == fold] @ w
    a, b = _logistic(held, labels)
    if share_toxic:
        b += np.log(share_toxic / (1 - share_toxic)) - np.log(share[1] / share[0])
    w = _support_vector_weights(rows, signs, costs)
    weights = np.zeros(_CELLS, np.float32)
    weights[used] = np.bincount(place, shares * (project @ w[:-1])[owner], len(used)) / scale
    return ToxicityModel(weights, a, a * w[-1] + b)


def _logistic(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression on one variable."""
    design, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - labels) + 0.01 * w
        w -= np.linalg.solve(design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + 0.01 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents.

    Takes ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).  Of each label, the
    TRAINING_TEXTS documents with the smallest hash of their id are used, without those longer
    than TRAINING_CHARS.  Labels that are null, and labels of null texts, play no part; of a doc_id
    with both labels, 1 counts.  Without any labels, every text scores low.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for label in (0, 1)]
    sample = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toArrow())
    rows = sorted(zip(*(sample.column(name).to_pylist() for name in sample.column_names)))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([text for _, text, _ in rows], [label for _, _, label in rows], share if 0 < share < 1 else None)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` and ``score``, the probability from 0 to 1 that the text is toxic.

    Takes ``text``; every row gets a row, and a column named ``score`` is replaced.  Whole texts
    are scored, of any length; null, empty and blank texts get the score of a text without
    any known runs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def score(batches):
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                scores = pa.array(shared.value.scores(piece.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))

"""Score texts for quality with supervised subword embeddings.

Each word and each run of two to four characters has a learned vector, found by its hash.
So have pairs of neighbouring words: one for all pairs of equal words and one for all others,
because text that stutters is made of ordinary words.  A text is the average of its vectors, and a softmax layer on top tells good texts from bad.
Vectors and layer are trained together by stochastic gradient descent on labelled texts.
What a feature adds to a text's score is the same in every text, so scoring only looks up
one number for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from basketlens.llm.wordhash import NOT_SPACE, Words, pieces

#: At most so many labelled texts, none longer than this, are used to train.
TRAINING_TEXTS = 4000
TRAINING_CHARS = 20_000

_CELLS = 1 << 19
_SIZE = 12
_RUNS = (2, 3, 4)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)
#: Every text has this feature once, so that an empty one has a vector, too.
_END = 0
#: Of pairs of different words; the next cell is that of equal ones.
_PAIR = 1


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, pairs of words and each length of runs: all cells, and where each text's cells start and end."""

    def within(cells: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leave out what begins in one text and ends in the next."""
        start = np.minimum(bounds[:-1], len(cells))
        return cells, start, np.maximum(start, bounds[1:] - length + 1)

    words = Words(texts, NOT_SPACE)
    found = [within((words.hashes >> np.uint64(45)).astype(np.int64), words.bounds, 1),
             within(_PAIR + (words.hashes[1:] == words.hashes[:-1]), words.bounds, 2)]
    marked = [f" {text or ''} " for text in texts.to_pylist()]
    bounds = np.cumsum([0, *map(len, marked)])
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (points + np.uint32(1)) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(15)
    for length in _RUNS:
        n = max(0, len(mixed) - length + 1)
        total = np.full(n, length, np.uint32)
        for k in range(length):
            total += mixed[k:k + n] * _FACTORS[k]
        found.append(within((total ^ total >> np.uint32(16)) * _FACTORS[0] >> np.uint32(13), bounds, length))
    return found


def quality_weights(texts: list[str], labels: list[int], epochs: int = 8, rate: float = 0.5, seed: int = 11) -> np.ndarray:
    """Train on texts labelled 1 (good) or 0: what each feature adds to the log-odds of label 1."""
    if len(set(labels)) < 2:
        return np.full(_CELLS, 4.0 if 1 in labels else -4.0 if labels else 0.0, np.float32)
    counted = []
    for text in texts:
        parts = [cells[start[0]:end[0]] for cells, start, end in _features(pa.array([text], pa.string()))]
        cells, n = np.unique(np.concatenate([[_END], *parts]).astype(np.int32), return_counts=True)
        counted.append((cells, (n / n.sum()).astype(np.float32)))
    chance = np.random.default_rng(seed)
    vectors = chance.uniform(-1 / _SIZE, 1 / _SIZE, (_CELLS, _SIZE)).astype(np.float32)
    layer = np.zeros((_SIZE, 2), np.float32)
    wanted = np.eye(2, dtype=np.float32)[np.array(labels)]
    step, steps = 0, epochs * len(texts)
    for _ in range(epochs):
        for i in chance.permutation(len(texts)):
            cells, share = counted[i]
            mean = share @ vectors[cells]
            odds = np.exp((logits := mean @ layer) - logits.max())
            slope = (odds / odds.sum() - wanted[i]) * np.float32(rate * (1 - step / steps))
            back = layer @ slope
            layer -= np.outer(mean, slope)
            # by the number of features: else a long text would hardly move its vectors
            vectors[cells] -= np.outer(np.sqrt(share), back)
            step += 1
    return vectors @ (layer[:, 1] - layer[:, 0])


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    total, n = np.full(len(texts), weights[_END], np.float64), np.ones(len(texts))
    for cells, start, end in _features(texts):
        sums = np.concatenate([[0.0], np.cumsum(weights[cells], dtype=np.float64)])
        total += sums[end] - sums[start]
        n += end - start
    return 1 / (1 + np.exp(-np.clip(total / n, -30, 30)))


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from a bounded sample of the labelled documents.

    Takes ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).  The
    TRAINING_TEXTS labelled documents with the smallest hash of their id are used, without those
    longer than TRAINING_CHARS.  Null labels and null texts play no part; of a doc_id with both
    labels, 0 counts.  Without any labels, every text scores 0.5; with one label only, every text
    scores high or low.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    sample = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow())
    rows = sorted(zip(*(sample.column(name).to_pylist() for name in sample.column_names)))
    return quality_weights([text for _, text, _ in rows], [label for _, _, label in rows])


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The columns of ``docs`` and ``score``, the probability from 0 to 1 that the text is good.

    Takes ``text``; every row gets a row, and a column named ``score`` is replaced.  Whole texts are
    scored, of any length.  Null and empty texts have the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score")

    def score(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                scores = pa.array(_scores(piece.column("text"), shared.value), pa.float64())
                yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))

"""Exact top-k search by inner product over vectors grouped by length.

Vectors are laid out in buckets of similar length, longest first.  The best products with
the longest bucket give every query a score that its k-th result reaches at least.  For
any other bucket this score becomes a threshold on the cosine.  Above 1, no vector of the
bucket is long enough.  If it is high, vectors are ruled out by single coordinates: a
vector at a small angle to the query has nearly its coordinates.  Otherwise they are ruled
out by their lengths alone.  Products are computed for what remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
#: Groups of buckets that are searched side by side, per core.
SLOTS_PER_CORE = 4
#: From this local cosine threshold on, coordinates prune better than lengths.
COORDINATE_FROM = 0.6
#: Coordinates looked at per query, the largest ones first.
FOCUS = 4
_SLACK = 1e-6
_LONG = (-(1 << 63), (1 << 63) - 1)

_PACKED = "dim int, top double, ids binary, data binary"


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one dimension, in order of falling length."""

    def pack(batches):
        for batch in batches:
            values, ids = batch.column("vector"), np.asarray(batch.column("vec_id"))
            sizes = np.asarray(values.value_lengths())
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                for some in np.split(at, range(rows, len(at), rows)):
                    data = np.asarray(values.take(pa.array(some)).flatten()).reshape(len(some), dim)
                    length = np.sqrt(np.square(data).sum(axis=1))
                    order = np.argsort(-length, kind="stable")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), pa.array([length.max()]), pa.array([ids[some][order].tobytes()]),
                         pa.array([data[order].tobytes()])], ["dim", "top", "ids", "data"])

    return vectors.mapInArrow(pack, _PACKED)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where every sum fits, else in Python integers."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if most < 2.0 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in vectors]
    return np.array([[min(max(sum(int(a) * b for a, b in zip(q, v)), _LONG[0]), _LONG[1]) for v in whole] for q in queries], np.int64)


def _search(bucket: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int):
    """(query, id, score) of the k best vectors of a bucket per query that reach its least score."""
    lengths, own = np.sqrt(np.square(bucket).sum(axis=1)), np.sqrt(np.square(queries).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (own * lengths[0]) * (1 - _SLACK), -1.0)
    found = ([], [], [])

    def keep(number, rows, scores):
        good = (scores >= least[number]) & (ids[rows] != query_ids[number])
        rows, scores = rows[good], scores[good]
        best = np.lexsort((ids[rows], -scores))[:k]
        for column, values in zip(found, (np.full(len(best), query_ids[number]), ids[rows[best]], scores[best])):
            column.append(values)

    by_length = np.flatnonzero(cosine < COORDINATE_FROM)
    if len(by_length):
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least[by_length] > 0, least[by_length] / own[by_length] * (1 - _SLACK), 0.0)
        long_enough = np.searchsorted(-lengths, -needed, side="right")
        scores = _products(queries[by_length], bucket[:long_enough.max()])
        for number, n, row in zip(by_length, long_enough, scores):
            keep(number, np.arange(n), row[:n])
    for number in np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1)):
        q = queries[number] / own[number]
        rows = np.flatnonzero(lengths >= cosine[number] * lengths[0])
        for f in np.argsort(-np.abs(q))[:FOCUS]:
            t = np.minimum(1.0, cosine[number] * lengths[0] / lengths[rows])
            spread = np.sqrt((1 - t * t) * max(0.0, 1 - q[f] * q[f])) + _SLACK
            part, sign = bucket[rows, f] / lengths[rows], np.sign(q[f])
            # inside the cone of the threshold, the coordinate cannot fall below this
            rows = rows[part * sign >= abs(q[f]) * t - spread]
        keep(number, rows, _products(queries[number:number + 1], bucket[rows])[0])
    return [np.concatenate(x) if x else np.empty(0, np.int64) for x in found]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers as doubles).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    vec_id.  A query is not compared with the vector of its own id, and only with vectors of
    its dimension; a query without any gets no row.  Null vectors and vectors that hold a
    null or a value that is not finite take no part, nor do rows without an id.  A repeated
    vec_id counts once, with its smallest vector.  Scores beyond a long are held at its ends.
    """
    usable = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('inf'))"

    def once(df):
        return df.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    laid_out = (once(vectors).withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
                .sortWithinPartitions(F.desc("length"), "vec_id").drop("length"))
    buckets = stored(_packed(laid_out, BUCKET_ROWS).withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    asked = stored(_packed(once(queries), QUERY_ROWS).withColumn("block", F.monotonically_increasing_id()), "queries")

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bucket, wanted = (np.frombuffer(row[x], np.float64).reshape(-1, row["dim"]) if row["dim"] else np.zeros((len(row[i]) // 8, 0))
                                  for x, i in (("data", "ids"), ("query_data", "query_ids")))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                least = np.frombuffer(row["least"], np.float64) if row["least"] else np.full(len(query_ids), -np.inf)
                found = _search(bucket, np.frombuffer(row["ids"], np.int64), wanted, query_ids, least, k)
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(found[0]), pa.int64()), *(pa.array(x, pa.int64()) for x in found)],
                                                 ["block", "query_id", "vec_id", "score"])

    found_schema = "block long, query_id long, vec_id long, score long"
    blocks = asked.select("dim", "block", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))

    columns = blocks.columns

    # the longest bucket of each dimension sets the least score that a result must reach
    longest = buckets.join(F.broadcast(buckets.groupBy("dim").agg(F.max_by("bucket", "top").alias("bucket"))), ["dim", "bucket"])
    first = longest.join(blocks, "dim").withColumn("least", F.lit(None).cast("binary")).mapInArrow(search, found_schema)
    scores = first.groupBy("block", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= k)
    scores = scores.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias("scores"))

    def thresholds(batches):
        for batch in batches:
            rows = batch.to_pylist()
            least = []
            for row in rows:
                known = dict(row["scores"] or ())
                least.append(np.array([known.get(int(i), -np.inf) for i in np.frombuffer(row["query_ids"], np.int64)], np.float64).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in columns), pa.array(least, pa.binary())], [*columns, "least"])

    ready = stored(blocks.join(scores, "block", "left").select(*columns, "scores")
                   .mapInArrow(thresholds, "dim int, block long, query_ids binary, query_data binary, least binary"), "thresholds")

    # Every block of queries meets every bucket.  The buckets are dealt over slots, and each slot gets one copy of
    # the queries: their number follows the cores, so that the copies grow with the queries alone.  The copies are
    # shuffled, as Spark takes them for no larger than the queries themselves and would broadcast them.
    slots = max(1, min(buckets.count(), SLOTS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism))
    spread = ready.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    placed = buckets.withColumn("slot", F.pmod(F.xxhash64("bucket"), F.lit(slots)).cast("int"))
    found = placed.hint("merge").join(spread, ["dim", "slot"]).mapInArrow(search, found_schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Top-k search against all products, on small made-up vectors."""

import numpy as np

from basketlens.llm import vector_search
from basketlens.llm.queries import most_similar_vectors
from basketlens.llm.vector_search import top_products


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = {i: [float(x) for x in rng.integers(-50, 50, 8) * (1 + i % 7)] for i in range(300)}
    vectors |= {1000 + i: vectors[7] for i in range(40)} | {2000: [0.0] * 8, 2001: [1.0, 2.0], 2002: [3.0, 4.0]}
    odd = [(3000, None), (3001, [1.0, None]), (3002, [float("nan")] * 8), (3003, [float("inf")] * 8), (None, [1.0] * 8), (5, vectors[5])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>")
    asked = [0, 7, 50, 1003, 2000, 2001]
    got = {}
    for r in top_products(df, df.where(df.vec_id.isin([*asked, 3001])), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in asked:
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        assert got.pop(q) == [(i, -s) for s, i in sorted(scores)[:5]]
    assert not got
    assert top_products(df.limit(0), df, k=5).count() == 0


def test_vectors_that_are_not_finite_take_no_part(spark, scratch):
    rows = [(i, [float(i), 1.0]) for i in range(20)]
    odd = [(100, [float("inf"), 1.0]), (101, [float("-inf"), 1.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (200, [float("nan"), 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = [(r.query_id, r.vec_id) for r in most_similar_vectors(spark, scratch).orderBy("query_id", "rank").collect()]
    assert {q for q, _ in got} == {0} and len(got) == 10 and all(v < 20 for _, v in got)


def test_copies_of_the_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 3)
    monkeypatch.setattr(vector_search, "SLOTS_PER_CORE", 1)
    vectors = {i: [float(i % 11 - 5), float(i % 7 - 3)] for i in range(200)}
    df = spark.createDataFrame([*vectors.items()], "vec_id long, vector array<double>")
    found = top_products(df, df.where("vec_id % 50 = 0"), k=4)
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == {q: sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4] for q in (0, 50, 100, 150)}

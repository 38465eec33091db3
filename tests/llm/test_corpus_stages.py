"""The stages of the corpus pipeline decide by texts and keep all columns as they were."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, score double, copy string, extra map<string,int>"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "s", float(i), f"c{i}", {"a": i}) for i, text in texts], COLUMNS)


def rows(docs):
    return sorted((r.doc_id, r.text, r.score, r["copy"], r.extra["a"]) for r in docs.collect())


def test_stages_keep_clashing_columns(spark, tmp_path):
    # made-up insults and greetings, enough of them to learn from
    texts = [(i, f"you are a total blockhead number {i}" if i % 2 else f"good morning to all of street {i}") for i in range(60)]
    docs = documents(spark, texts)
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert rows(kept) == [(i, text, float(i), f"c{i}", i) for i, text in texts if i % 2 == 0]

    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    assert set(rows(mixed)) <= set(rows(docs))


def test_one_document_of_each_group_stays(spark, tmp_path):
    copied = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [(1, copied), (2, copied + " more"), (3, "another text"), (3, "a text of the same id"), (4, None), (5, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, copied), (3, "a text of the same id")]
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}


def test_contaminated_documents_go(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(12))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, f"before {item} after"), (2, "clean"), (3, None)])
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {2, 3}

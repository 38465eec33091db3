"""Each operator with its production parameters, over the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketlens.llm import quality, source_divergence
from basketlens.llm.conversation_tree import conversation_tree
from basketlens.llm.decontamination import benchmark_overlap
from basketlens.llm.id_digests import id_list_digests
from basketlens.llm.line_frequency import without_site_boilerplate
from basketlens.llm.page_text import main_text
from basketlens.llm.secret_scan import secret_spans
from basketlens.llm.similarity_join import near_duplicates
from basketlens.llm.source_mixing import mixed_sources
from basketlens.llm.token_files import read_token_files, write_token_files
from basketlens.llm.toxicity import toxicity_scores, train
from basketlens.llm.vector_search import top_products
from basketlens.session import shared_dir, table_path

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector, on components in steps of 1/1024.

    Vectors with a null or non-finite component take no part.
    """
    # floor gives whole numbers, which would hide NaN and infinity
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), F.when(finite, steps).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=5, percent=80)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read them back and digest each document's ids."""
    path = shared_dir(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    write_token_files(_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats evaluation items, in windows of ten words."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never used to train: those whose id's checksum leaves 2 by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_spans(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with large sources toned down, repeated by Poisson draws, in random order."""
    return mixed_sources(_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that over 5 % of their source's documents hold, and with one copy of each passage."""
    return without_site_boilerplate(_table(spark, data_dir, "documents"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the conversations' prefix tree, with a digest of the conversations that end at each."""
    tree = conversation_tree(turns, conversations)
    digests = id_list_digests(tree.ends, ["conv_id", "depth"], "member")
    return (tree.nodes.join(digests, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model trained on the labels outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    weights = quality.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.quality_scores(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words they stand out."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"), least_docs=30, top=50)

"""From raw documents to a training mix as token files.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return
the columns of ``documents``.  Documents without a doc_id go in the first stage, because
later ones could not name them.  No stage depends on how rows are ordered.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketlens.llm.decontamination import benchmark_overlap
from basketlens.llm.queries import WORD_TOKENIZER, held_out
from basketlens.llm.similarity_join import near_duplicates
from basketlens.llm.source_mixing import mixed_sources
from basketlens.llm.storage import stored
from basketlens.llm.token_files import read_token_files, write_token_files
from basketlens.llm.toxicity import toxicity_scores, train
from basketlens.session import shared_dir, table_path


def _beside(docs: DataFrame, column: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a change that adds ``column``, and keep the documents' own column of that name instead."""
    own = f"own {column}"
    return change(docs.withColumnRenamed(column, own)).drop(column).withColumnRenamed(own, column).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose probability of being toxic is 0.3 or more; null and empty texts stay."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    docs = docs.where("doc_id is not null")
    return _beside(docs, "score", lambda named: toxicity_scores(named, train(docs, labels)).where("score < 0.3"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, and one row per doc_id.

    Of rows that repeat a doc_id, the first by text and then by the other columns as JSON stays.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    row = F.struct(*docs.columns)
    again = (docs.join(repeated, "doc_id").groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.to_json(row))).alias("row")).select("row.*"))
    docs = docs.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)
    copies = stored(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with an evaluation item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    hit = stored(benchmark_overlap(docs, items).where("n_hit > 0").select("doc_id"), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tone down large sources: documents leave or repeat by Poisson draws, in random order."""
    return _beside(docs, "copy", mixed_sources)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return, read back from them, where each document's ids lie and their checksum."""
    path = shared_dir(spark, "llm", f"corpus-{uuid.uuid4().hex}")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each on the stored result of the last."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

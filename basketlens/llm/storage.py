"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketlens.session import shared_dir


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The written table cuts the lineage, survives a lost executor, and has a known
    size, so that Spark broadcasts it in later joins only where it is small.  Spark removes the
    shuffle files behind it once their plan is collected as garbage, which is asked for
    here: long jobs would else hold the shuffles of all their steps on disk.
    """
    path = shared_dir(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression=compression)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)

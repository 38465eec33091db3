"""Stable surrogate keys.

Keys are hashes of the natural key, so every rerun over the same input yields the
same keys and no global sequence (a single-task bottleneck) is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.struct(*parts)), 256)

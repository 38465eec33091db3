"""Digests of lists of ids, however long the lists are."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F


def id_list_digests(members: DataFrame, by: list[str], member: str) -> DataFrame:
    """SHA-256 (lower-case hex) of each group's ids in ascending order, joined by commas.

    Takes long columns: ``by`` names the group, ``member`` the ids.  Returns ``by`` and ``digest``.  The ids are
    sorted and put into text by as many tasks as their number asks for; only the text of a
    group passes through one task, piece by piece.  Rows with a null are left out.
    """
    members = members.select(*by, member).dropna()
    names = ", ".join(f"{name} long" for name in by)

    def runs(batch: pa.RecordBatch) -> np.ndarray:
        """Where a new group begins in a sorted batch, and its end."""
        values = np.column_stack([np.asarray(batch.column(name)) for name in by])
        return np.concatenate([[0], np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, [len(values)]])

    def write(batches):
        for batch in batches:
            if batch.num_rows:
                cuts = runs(batch)
                texts = batch.column(member).cast(pa.string())
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), texts)
                firsts = batch.take(pa.array(cuts[:-1]))
                yield pa.RecordBatch.from_arrays([*firsts.columns, pc.binary_join(lists, ",")], [*by, "first", "ids"])

    def digest(batches):
        group, state = None, None
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*by, "ids"))):
                if key == group:
                    state.update(b"," + ids.encode())
                else:
                    if group:
                        found.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), [*by, "digest"])
        if group:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*group, state.hexdigest())], [*by, "digest"])

    pieces = (members.repartitionByRange(*by, member).sortWithinPartitions(*by, member)
              .mapInArrow(write, f"{names}, first long, ids string"))
    return (pieces.repartition(*by).sortWithinPartitions(*by, "first").select(*by, "ids")
            .mapInArrow(digest, f"{names}, digest string"))

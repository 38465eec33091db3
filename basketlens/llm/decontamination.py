"""Find passages of evaluation items inside training documents, by winnowing.

Every window of ten words holds six runs of five words.  The smallest hash among the
six is the window's fingerprint, so equal windows have equal fingerprints, and windows
that overlap mostly share theirs.  Documents and items meet on fingerprints; a meeting
is then extended to the whole window on both sides.  Every shared span of ten words is
found this way, and a longer one as the union of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketlens.llm.storage import stored
from basketlens.llm.wordhash import ALPHANUMERIC, Words, pieces

WINDOW = 10
GRAM = 5
#: Cells of the table that tells which fingerprints any item has; its size is fixed.
CELLS = 1 << 22

_HITS = "array<struct<start:int, length:int, fingerprint:long, window:long>>"


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and hash of each run of ``length`` words; short runs are their own fingerprint."""
    whole = words.runs(length)
    if length < WINDOW:
        return whole, whole
    grams, n = words.runs(GRAM), len(whole)
    return np.minimum.reduce([grams[k:k + n] for k in range(WINDOW - GRAM + 1)]), whole


def _item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of all items, each with the ids of the items that have it."""

    def cut(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), ALPHANUMERIC)
                columns = [[], [], [], []]
                by_length = {}
                for row, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
                    length = int(min(WINDOW, end - start))
                    if not length:
                        continue
                    if length not in by_length:
                        by_length[length] = _windows(words, length)
                    found = [x[start:end - length + 1].view(np.int64) for x in by_length[length]]
                    n = len(found[0])
                    for column, values in zip(columns, (np.full(n, row), np.full(n, length), *found)):
                        column.append(values)
                rows, lengths, prints, hashes = (np.concatenate(x) if x else np.empty(0, np.int64) for x in columns)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("item_id").take(pa.array(rows)), pa.array(lengths, pa.int32()),
                     pa.array(prints, pa.int64()), pa.array(hashes, pa.int64())],
                    ["item_id", "length", "fingerprint", "window"])

    found = (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
             .mapInArrow(cut, "item_id string, length int, fingerprint long, window long"))
    return found.groupBy("length", "fingerprint", "window").agg(F.collect_set("item_id").alias("items"))


def _document_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document its number of words and those windows whose fingerprint some item may have."""
    known = np.zeros(CELLS, bool)
    cells = windows.select(F.pmod("fingerprint", F.lit(CELLS)).alias("cell")).distinct()
    known[np.asarray(cells.toArrow().column("cell"), dtype=np.int64)] = True
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def match(batches):
        cells = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield _matches(piece, cells, lengths)

    return docs.mapInArrow(match, f"doc_id long, n_words long, hits {_HITS}")


def _matches(piece: pa.RecordBatch, cells: np.ndarray, lengths: list[int]) -> pa.RecordBatch:
    words = Words(piece.column("text"), ALPHANUMERIC)
    counts = np.diff(words.bounds)
    text_end = np.repeat(words.bounds[1:], counts)
    found = []
    for length in lengths:
        prints, hashes = _windows(words, length)
        at = np.flatnonzero(cells[(prints % np.uint64(CELLS)).astype(np.int64)])
        at = at[at + length <= text_end[at]]
        found.append((at, np.full(len(at), length), prints[at].view(np.int64), hashes[at].view(np.int64)))
    at, length, prints, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4
    order = np.argsort(at, kind="stable")
    at, length, prints, hashes = (x[order] for x in (at, length, prints, hashes))
    row = np.searchsorted(words.bounds, at, side="right") - 1
    fields = pa.StructArray.from_arrays(
        [pa.array(at - words.bounds[row], pa.int32()), pa.array(length, pa.int32()), pa.array(prints, pa.int64()), pa.array(hashes, pa.int64())],
        ["start", "length", "fingerprint", "window"])
    ends = np.searchsorted(at, words.bounds)
    return pa.RecordBatch.from_arrays(
        [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)],
        ["doc_id", "n_words", "hits"])


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with evaluation items, word by word.

    Takes ``docs`` (``doc_id`` long, ``text``) and ``items`` (``item_id``, ``text``).  Words are
    runs of ASCII letters and digits and any characters outside ASCII, with A-Z in lower
    case.  An item is present where ten of its words in a row occur in the document; an item
    of fewer words must occur whole.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    such occurrence) and ``items`` (sorted distinct ids, as strings, of the items present).
    Null and empty texts have no words and no hits, and items without words occur nowhere.
    Items without an id mark words but are not listed; repeated items count once.  Without
    documents the result is empty; other columns play no part.
    """
    windows = stored(_item_windows(items), "item-windows")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_document_windows(docs, windows).withColumn("row", F.monotonically_increasing_id()), "document-windows")
    hits = rows.where("size(hits) > 0").select("row", F.inline("hits"))
    found = hits.join(windows, ["fingerprint", "window", "length"])
    # words covered by the windows, in order of their start: each adds what lies beyond the earlier ones
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["start"] + x["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(done["end"], x["start"]))).alias("n")),
        lambda done: done["n"])
    per_row = found.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (rows.drop("hits").join(per_row, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))

"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join is a grouped prefix join.  Two sets can only reach the wanted similarity if
they share one of the first elements of each, in any order common to all sets.  Rare
shingles go first, so that passages which many documents share hardly ever lead to a
candidate.  Documents with equal prefixes and sizes form one group; groups are paired
by their prefixes, and the members of the remaining pairs are compared exactly.

Only components are asked for, so candidates are taken in two steps.  First every group
on a prefix element is compared with two others there: the one whose shingles are the most
common, which in a family of copies is the one closest to their original, and the next
more common one.  This is linear in the rows and links nearly all of a family.  Then all
pairs that still lie in different components are compared, if what follows the element in both
sets is enough; a large family is one component by then and is not paired within itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from basketlens.llm.components import connected_components
from basketlens.llm.storage import stored
from basketlens.llm.wordhash import NOT_SPACE, Words, mixed, pieces

#: Shingle frequencies are counted in this many cells, whatever the size of the corpus.
CELLS = 1 << 20
_SLICES = 64
#: Shingles that more documents may have are dealt over several tasks.
CROWD = 100_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one."""
    found = Words(texts, NOT_SPACE)
    runs = found.runs(words)
    for start, end in zip(found.bounds, found.bounds[1:]):
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        elif end > start:
            own = Words.__new__(Words)
            own.hashes = found.hashes[start:end]
            yield own.runs(end - start)
        else:
            yield np.empty(0, np.uint64)


def _cell_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle in each cell: a fixed-size table, summed by Spark."""

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = [s for s in shingle_sets(piece.column("text"), words) if len(s)]
                if sets:
                    total += np.bincount((np.concatenate(sets) % CELLS).astype(np.int64), minlength=CELLS)
        slices = total.reshape(_SLICES, -1)
        used = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([slices[i].tobytes() for i in used], pa.binary())], ["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // _SLICES, np.int64)
        for batch in batches:
            for value in batch.column("counts"):
                total += np.frombuffer(value.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    total = np.zeros((_SLICES, CELLS // _SLICES), np.int64)
    for row in sums.collect():  # one row for each slice of the fixed table
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def signature(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit values that tell sets apart: sum and exclusive or of the remixed hashes."""
    again = mixed(shingles)
    return int(again.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(again).view(np.int64))


def packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, to shuffle fewer bytes.

    Of two sets of 1,000 shingles, two different ones look alike with a chance of one in a million.
    """
    return (shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(shingles: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, 5)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, :5] = short
    return whole.view("<u8").reshape(-1)


def _prefixes(docs: DataFrame, words: int, percent: int, crowd: int) -> DataFrame:
    """Per document: its set's size and signature, and the set's prefix, rarest shingles first.

    ``common`` tells from 0 to 32767 how common the set's shingles are.  Where a shingle of the prefix is so
    common that it may crowd a task, ``shares`` gives the share of its documents, from 1, that this one is in.
    """
    counts = _cell_counts(docs, words)
    ranks = docs.sparkSession.sparkContext.broadcast(np.unique(counts, return_inverse=True)[1].astype(np.uint32))
    crowds = docs.sparkSession.sparkContext.broadcast({int(cell): int(-(-counts[cell] // crowd)) for cell in np.flatnonzero(counts > crowd)})

    def prefix(batches):
        rank = ranks.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes, sums, xors, common, rows, shares = [], [], [], [], [], []
                for s in shingle_sets(piece.column("text"), words):
                    n = len(s)
                    least_shared = -(-percent * n // 100)
                    ranks_here = rank[(s % CELLS).astype(np.int64)]
                    order = np.argsort(ranks_here, kind="stable")
                    total, xor = signature(s)
                    sizes.append(n), sums.append(total), xors.append(xor)
                    common.append(int(1000 * np.log2(1 + ranks_here.mean())) if n else 0)
                    first = s[order[:n - least_shared + 1]]
                    rows.append(first.view(np.int64))
                    dealt = [crowds.value.get(int(cell), 0) for cell in first % CELLS] if crowds.value else []
                    shares.append([1 + total % n if n else 0 for n in dealt] if any(dealt) else None)
                ends = np.cumsum([0, *map(len, rows)])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, sums, xors, common)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows), pa.int64())),
                     pa.array(shares, pa.list_(pa.int32()))],
                    ["doc_id", "size", "node", "check", "common", "prefix", "shares"])

    return docs.mapInArrow(prefix, "doc_id long, size long, node long, check long, common long, prefix array<long>, shares array<int>")


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Whole sets by node, of at least the documents in ``wanted``.

    A table of fixed size tells which ids may be wanted, so texts are not shuffled to find them.
    """
    known = np.zeros(CELLS * 8, bool)
    cells = wanted.select(F.pmod(F.xxhash64("doc_id"), F.lit(len(known))).alias("cell")).distinct()
    known[np.asarray(cells.toArrow().column("cell"), dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known))

    def whole(batches):
        known = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(known[np.asarray(batch.column("cell"), dtype=np.int64)]))
            for piece in pieces(batch, "text"):
                sets = list(shingle_sets(piece.column("text"), words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([signature(s)[0] for s in sets], pa.int64()), pa.array([packed(s) for s in sets], pa.binary())],
                    ["node", "shingles"])

    return (docs.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(len(known))).alias("cell"))
            .mapInArrow(whole, "node long, shingles binary"))


def _links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar enough, by exact comparison."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate([unpacked(x), unpacked(y)])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets(docs, nodes.join(ends, "node", "left_semi"), words)
    return stored(pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                  .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long").distinct(), "links")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, crowd: int = CROWD) -> DataFrame:
    """Component of every document under "Jaccard similarity of word shingles >= percent".

    Takes ``doc_id`` (long) and ``text``; other columns play no part.  Words are what white
    space separates, with A-Z in lower case.  A document's set holds its distinct shingles
    of ``words`` words, or its whole word sequence if that is shorter.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that can be
    reached over links.  A null, empty or blank text has an empty set and links with
    nothing.  Every row gets a row, also where a doc_id repeats; its texts then count as
    texts of their own.  Rows without a doc_id are left out.  No rows give no rows.

    Equal sets are one node of the link graph, named by a 64-bit signature.  ``crowd`` bounds how many
    documents with one shingle a task sorts; it does not change the result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_prefixes(docs, words, percent, crowd).withColumn("group", F.xxhash64("size", "prefix")), "prefixes")
    named = ["node", "size", "check", "group"]
    nodes = stored(rows.where("size > 0").groupBy(*named).agg(F.min("doc_id").alias("doc_id"), F.min("common").alias("common")), "nodes")

    # one document stands for all groups' members: copies, and sets with the prefix of a smaller node;
    # groups are put in order by how common their shingles are, so their short names start with that
    name = F.shiftleft("common", 48).bitwiseOR(F.col("group").bitwiseAND(F.lit((1 << 48) - 1))).alias("name")
    heads = stored(nodes.groupBy("group").agg(F.min(F.struct("node", "size", "common", "doc_id")).alias("head"))
                   .select("group", "head.*").select("*", name), "heads")
    others = stored(rows.select("doc_id").distinct().join(heads, "doc_id", "left_anti"), "other-members")

    # the groups that meet on an element of their prefixes, the most common ones first
    by_commonness = Window.partitionBy("element", "share").orderBy(F.desc("name"))
    meeting = stored(
        rows.join(others, "doc_id", "left_anti").select(name, "shares", F.posexplode("prefix").alias("at", "element"))
        .select("name", "element", "at", F.when(F.col("shares").isNotNull(), F.col("shares")[F.col("at")]).otherwise(0).alias("share"))
        .withColumns({"first": F.first("name").over(by_commonness), "before": F.lag("name").over(by_commonness),
                      "after": F.lead("name").over(by_commonness)})
        .where("before <> name or (before is null and (after <> name or share > 0))").drop("after"), "meeting")

    near_in_size = f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    pair = lambda first, second: (F.col(first).alias("a"), F.col(second).alias("b"))
    # where a crowd was dealt over several tasks, the first ones of each are compared, too
    leaders = meeting.where("share > 0 and before is null").withColumn("first", F.max("name").over(Window.partitionBy("element")))
    near = _ordered(meeting.where("before is not null").select(*pair("first", "name"))
                    .unionByName(meeting.where("before is not null").select(*pair("before", "name")))
                    .unionByName(leaders.select(*pair("first", "name")))).distinct()
    members = nodes.join(heads.select("group", "name", F.col("node").alias("head")), "group").select("node", "size", "name", "head")
    head = heads.select("name", "node", "size")
    across = (near.join(head.toDF("a", "head_a", "size"), "a").join(head.toDF("b", "head_b", "other_size"), "b")
              .where(near_in_size).select(*pair("head_a", "head_b")))
    pairs = stored(_ordered(across.unionByName(members.select(*pair("head", "node")))).distinct(), "pairs")
    links = _links(pairs, docs, nodes, words, percent)

    # members of different components that still meet on an element, or have one prefix
    parts = connected_components(links)
    several = members.groupBy("name").count().where("count > 1").select("name")
    placed = stored(members.join(parts, "node", "left").select("name", "node", "size", F.coalesce("component", "node").alias("part")), "placed-nodes")
    spread = (meeting.select("element", "name", "at").unionByName(several.select(F.col("name").alias("element"), "name", F.lit(0).alias("at")))
              .join(placed, "name").select("element", "node", "size", (F.col("size") - F.col("at")).alias("rest"), "part"))
    largest = (spread.groupBy("element", "part").agg(F.count("*").alias("n"))
               .groupBy("element").agg(F.count("*").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("main"))
               .where("parts > 1").select("element", "main"))
    apart = stored(spread.join(largest, "element"), "apart")
    # the first element that two sets share comes before all others that they share
    enough = f"{100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
    across = (apart.where("part <> main").select("element", F.col("node").alias("a"), F.col("part").alias("other_part"),
                                                 F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
              .join(apart.withColumnRenamed("node", "b"), "element").where("part <> other_part").where(near_in_size).where(enough))
    rest = stored(_ordered(across).distinct().join(pairs, ["a", "b"], "left_anti"), "other-pairs")
    parts = connected_components(links.unionByName(_links(rest, docs, nodes, words, percent)))

    placed = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "component").select("node", "size", "check", "component_id")
    return (rows.select("doc_id", "node", "size", "check").join(named, ["node", "size", "check"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))

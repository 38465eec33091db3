"""Token ids of a corpus as Huffman-coded files, and back.

A folder holds two Parquet tables.  ``codes`` gives each token id the length of its
canonical code, which follows from the counts of all ids in the corpus.  ``blocks`` holds
runs of whole documents in ascending doc_id: ids and lengths of the documents, the coded
bits, and the bit offset of every 256th token.  Each block can be decoded on its own.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from basketlens.llm.huffman import Codebook, code_lengths
from basketlens.llm.storage import stored
from basketlens.llm.wordhash import pieces

#: Plain ids of a block, at two or four bytes each.
BLOCK_BYTES = 1 << 19
#: Distinct parts of text whose ids a worker remembers; it looks up later ones each time anew.
REMEMBERED = 250_000
LIMIT_BITS = 18

#: Blocks are numbered by part and by the tokens before them there.
_BLOCK = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints array<long>"


#: Words in Latin letters, with or without a tail of ASCII punctuation other than the apostrophe.
_PLAIN = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
_WORD = re.compile("[a-zß-öø-ÿ]+")
_SPLIT_PROBES = ["two words", "Two\nlines.", " a  b ", "in the end, of the day", "x = 1\n\n  y"]
_PROBES = ["Word", "word.", "É", "größe", "Año,", "ça!?", "x***", "straße_", "Ünï&&&", "a-", "THE", "ÿ<"]


def _parts(text: str) -> list[str]:
    return list(filter(None, text.replace("\n", " ").split(" ")))


def _stretches(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class _Encoder(dict):
    """Ids of texts, looked up by what stands between blanks and line feeds.

    Where no token reaches over a blank or a line feed, a text's ids are those of its parts, and
    each distinct part is encoded once.  A tokenizer for which a few probes show otherwise gets whole texts.  Plain words
    are told apart from their punctuation and put into lower case first, so that fewer are distinct, and
    go straight to the tokenizer's model, which spares them its patterns; this is only done
    where it gives the same ids on a few probes.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.by_parts = all(list(chain.from_iterable(self._slow_ids(_parts(x)))) == self._slow_ids([x])[0] for x in _SPLIT_PROBES)
        self.pending: list[str] = []
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self[""] = 0
        self.plain = self.tokenizer.pre_tokenizer is not None
        if self.plain:
            self.tokenize = self.tokenizer.model.tokenize
            split = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in map(chr, range(0x61, 0x100)) if _WORD.fullmatch(c)}
            self.bytes = {c: found[0][0] if found else "" for c, found in split.items()}
            self.plain = all(self._part_ids(pa.array([x]))[0].tolist() == self._slow_ids([x])[0] for x in _PROBES)
            self._keep(1)

    def _slow_ids(self, parts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(parts, add_special_tokens=False)]

    def _new_ids(self, pieces: list[str]) -> list[list[int]]:
        if not self.plain:
            return self._slow_ids(pieces)
        words = list(map(_WORD.fullmatch, pieces))
        others = iter(self._slow_ids([piece for piece, word in zip(pieces, words) if not word]))
        return [[token.id for token in self.tokenize(piece if piece.isascii() else piece.translate(self.bytes))] if word else next(others)
                for piece, word in zip(pieces, words)]

    def __missing__(self, piece: str) -> int:
        self.pending.append(piece)
        self[piece] = number = len(self)
        return number

    def _keep(self, known: int) -> None:
        """Forget all but the first pieces."""
        while len(self) > known:
            self.popitem()
        self.ids = self.ids[:self.sizes[:known].sum()]
        self.starts, self.sizes = self.starts[:known], self.sizes[:known]

    def _part_ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after the other, and their number for each part."""
        if self.plain:
            found = pc.extract_regex(parts, _PLAIN)
            words, tails = (pc.struct_field(found, name) for name in ("word", "tail"))
            parts = pa.concat_arrays([pc.coalesce(pc.utf8_lower(words), parts), tails.fill_null("")])
        coded = parts.dictionary_encode()
        numbers = np.array(list(map(self.__getitem__, np.asarray(coded.dictionary))), np.int64)[np.asarray(coded.indices)]
        known, new, self.pending = len(self.starts), self.pending, []
        if new:
            ids = self._new_ids(new)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        numbers = numbers.reshape(1 + self.plain, -1).T
        sizes = self.sizes[numbers]
        ids = _stretches(self.ids, self.starts[numbers].ravel(), sizes.ravel())
        if len(self) > REMEMBERED:
            self._keep(known)
        return ids, sizes.sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by the end id, and the number of ids per text."""
        if not self.by_parts:
            whole = [[*ids, self.end_id] for ids in self._slow_ids([text or "" for text in texts.to_pylist()])]
            return np.fromiter(chain.from_iterable(whole), np.uint32), np.fromiter(map(len, whole), np.int64)
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        parts = split.flatten().dictionary_encode()
        ids, sizes = self._part_ids(parts.dictionary)
        ids, sizes = np.append(ids, np.uint32(self.end_id)), np.append(sizes, 1)  # the last one ends a document
        ends = np.cumsum(np.asarray(pc.list_value_length(split)), dtype=np.int64)
        numbers = np.insert(np.asarray(parts.indices), ends, len(sizes) - 1)
        firsts = np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))])
        starts, per_part = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        return _stretches(ids, starts, per_part), np.add.reduceat(per_part, firsts)


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> _Encoder:
    """A worker keeps what it has encoded for its next task."""
    return _Encoder(path, end_id)


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of every text, as two bytes each where they fit and else as four, and their number."""

    def tokenize(batches):
        encoder = _encoder(tokenizer, end_id)
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                ids, lengths = encoder.encode(piece.column("text"))
                ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("tie"), pa.array(lengths), _cut(ids, lengths)], ["doc_id", "tie", "n_tokens", "ids"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    return named.mapInArrow(tokenize, "doc_id long, tie long, n_tokens long, ids binary")


def _cut(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of each document's ids."""
    bounds = np.concatenate([[0], np.cumsum(lengths) * ids.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


def _joined(piece: pa.RecordBatch) -> np.ndarray:
    """All ids of some rows of ``_tokenized``."""
    rows = zip((ids.as_buffer() for ids in piece.column("ids")), piece.column("n_tokens").to_pylist())
    return np.concatenate([np.frombuffer(ids, "<u2" if ids.size == 2 * n else "<u4") for ids, n in rows])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text with the tokenizer file and write the ids under ``path``.

    Takes ``doc_id`` and ``text``.  Each document's ids are closed by ``end_id``, also those of a
    null or empty text.  Rows that repeat a doc_id are all kept, next to each other; rows
    without one are left out.  Other columns play no part.  Without documents, both tables
    are empty.
    """
    # ids take less room than texts, so they are what is sorted by doc_id
    tokens = stored(_tokenized(docs, tokenizer, end_id), "token-ids", "zstd")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for piece in pieces(batch, "ids", BLOCK_BYTES):
                more = np.bincount(_joined(piece))
                if len(more) > len(total):
                    more, total = total, more
                total[:len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    # at most one row for each entry of the tokenizer's vocabulary
    found = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (np.asarray(found.column(name), dtype=np.int64) for name in ("id", "n"))
    counts = np.zeros(int(ids.max(initial=-1)) + 1, np.int64)
    counts[ids] = n
    lengths = code_lengths(counts, max(LIMIT_BITS, int(len(ids)).bit_length()))
    session = docs.sparkSession
    used = np.flatnonzero(lengths)
    session.createDataFrame(pa.table({"id": pa.array(used, pa.int64()), "length": pa.array(lengths[used], pa.int32())})).coalesce(1).write.parquet(f"{path}/codes")
    shared = session.sparkContext.broadcast(lengths)

    def encode(batches):
        book, part, before = Codebook(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch, "ids", BLOCK_BYTES):
                ids = _joined(piece).astype(np.int64)
                bits, at = book.encode(ids)
                doc_ids, sizes = (pa.ListArray.from_arrays([0, len(piece)], piece.column(name)) for name in ("doc_id", "n_tokens"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), doc_ids, sizes,
                     pa.array([bits], pa.binary()), pa.array([at], pa.list_(pa.int64()))],
                    ["part", "before", "n_tokens", "doc_ids", "lengths", "bits", "checkpoints"])
                before += len(ids)

    ordered = tokens.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.mapInArrow(encode, _BLOCK).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all blocks under ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before this one; ``ids`` are the document's
    ids as little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toArrow()  # at most the tokenizer's vocabulary
    ids = np.asarray(codes.column("id"), dtype=np.int64)
    lengths = np.zeros(int(ids.max(initial=-1)) + 1, np.uint8)
    lengths[ids] = np.asarray(codes.column("length"))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row per written part
    ends = np.cumsum([row.n for row in sizes])
    offsets = {row.part: int(end) - row.n for row, end in zip(sizes, ends)}
    shared = spark.sparkContext.broadcast((lengths, offsets))

    def decode(batches):
        lengths, offsets = shared.value
        book = Codebook(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, n, doc_ids, sizes, bits, at = (column[row] for column in batch.columns)
                ids = book.decode(bits.as_buffer(), np.asarray(at.values), n.as_py()).astype("<u4")
                sizes = np.asarray(sizes.values)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(offsets[part.as_py()] + before.as_py() + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), _cut(ids, sizes)],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")

"""Compare the sources of each language by the words they use.

The word counts come from a single pass over the texts.  Each task gathers postings in
memory; when these reach a fixed number, they leave as a run sorted by term.  Spark deals the
runs to shards by the term's hash and merges them there, spilling to disk where it must, so
that all postings of a term arrive together, in order.  The differences between sources are
then added up term by term.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored

#: A task keeps so many postings in memory before it lets them go as a run.
POSTINGS = 300_000
#: Characters of a text that are cut into terms at a time.
_PIECE = 1 << 20
_CELLS = 1 << 20
#: ASCII letters and everything outside ASCII, in texts whose A-Z are lower case already.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")
#: Shares are whole numbers of so many parts, counts are raised by so much.
PARTS = 1_000_000_000
PRIOR = 5


def _count_terms(text: bytes, counts: Counter, with_term: Counter) -> None:
    """Add a text's terms to ``counts``, and each of them once to ``with_term``; both meet new terms in one order."""
    text = text.lower()  # of bytes, only A-Z change
    seen, start = {}, 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        terms = _TERM.findall(text, start, end)
        counts.update(terms)
        seen |= dict.fromkeys(terms)
        start = end
    with_term.update(seen.keys())


def _runs(docs: DataFrame) -> DataFrame:
    """Postings by language, term and source: occurrences (``n``) and documents (``docs``)."""
    names = ["lang", "term", "source", "n", "docs"]

    def run(blocks: dict) -> Iterator[pa.RecordBatch]:
        for lang in sorted({lang for lang, _ in blocks}):
            sources = sorted(source for of, source in blocks if of == lang)
            counts, with_term = zip(*(blocks[lang, source] for source in sources))
            terms = pa.array(chain.from_iterable(counts), pa.binary())
            order = pc.array_sort_indices(terms)  # stable, so sources stay in order
            source = pa.array(np.repeat(np.arange(len(sources)), [len(c) for c in counts]))
            numbers = (pa.array(chain.from_iterable(c.values() for c in found), pa.int64()) for found in (counts, with_term))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(terms)), terms.take(order).cast(pa.string()),
                 pa.array(sources, pa.string()).take(source.take(order)), *(n.take(order) for n in numbers)], names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                counts, with_term = blocks[lang, source]
                held -= len(counts)
                _count_terms(text.as_py(), counts, with_term)
                held += len(counts)
                if held >= POSTINGS:
                    yield from run(blocks)
                    blocks.clear()
                    held = 0
        if held:
            yield from run(blocks)

    return docs.select("lang", "source", "text").mapInArrow(index, "lang string, term string, source string, n long, docs long")


def _changes(columns: list[pa.Array]) -> np.ndarray:
    """Where a row differs from the one before; the first row does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([np.asarray(pc.not_equal(x[1:], x[:-1])) for x in columns])
    return new


def _frequencies(runs: DataFrame, least_docs: int) -> DataFrame:
    """A row per language and term found in enough documents: its sources and their counts."""
    names = ["lang", "term", "source", "n", "docs"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # the last term may go on in the next batch
            new = np.flatnonzero(_changes([batch.column("lang"), batch.column("term")]))
            if held and any(held[-1].column(name)[-1] != batch.column(name)[0] for name in ("lang", "term")):
                yield from summed(held)
                held = []
            if len(new) > 1:
                yield from summed([*held, batch.slice(0, new[-1])])
                held = []
            held.append(batch.slice(new[-1]))
        yield from summed(held)

    def summed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        lang, term, source, n, docs = (pa.concat_arrays([batch.column(name) for batch in held]) for name in names)
        terms = _changes([lang, term])
        sources = np.flatnonzero(terms | _changes([source]))
        terms = np.flatnonzero(terms)
        enough = np.add.reduceat(np.asarray(docs), terms) >= least_docs
        cuts = np.append(np.searchsorted(sources, terms), len(sources))
        cuts = pa.array(cuts, pa.int32())
        found = pa.RecordBatch.from_arrays(
            [lang.take(pa.array(terms)), term.take(pa.array(terms)), pa.ListArray.from_arrays(cuts, source.take(pa.array(sources))),
             pa.ListArray.from_arrays(cuts, pa.array(np.add.reduceat(np.asarray(n), sources)))], ["lang", "term", "sources", "counts"])
        yield found.filter(pa.array(enough))

    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return merged.mapInArrow(merge, "lang string, term string, sources array<string>, counts array<long>")


def _shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * (counts + PRIOR) / total), three digits at a time, so that nothing overflows."""
    rest, share = counts + PRIOR, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the word shares of each language's sources lie apart, and which words set a source apart.

    Takes ``text``, ``lang`` and ``source``; nulls count as ''.  Terms are runs of ASCII letters and of
    characters outside ASCII, with A-Z in lower case.  Of each language, the terms in at least
    ``least_docs`` of its documents are compared.  A term's share in a source, and in the whole
    language, is a whole number of billionths, from its count plus 5.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling value, then by item).
    Rows of part "pair" name each other source of the language, with the sum of all differences
    between the two sources' shares.  Rows of part "term" name the ``top`` terms whose share in the source exceeds that in the
    language most.  A source without terms has its pairs, too.  No documents give no rows.

    The result has a row for each pair of sources of a language.  So a task holds a number for each
    pair of one language, and every task gets the totals of all sources.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = stored(_frequencies(_runs(docs), least_docs), "term-frequencies")
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    each = terms.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("counts").alias("n"))
    groups = (docs.groupBy("lang", "source").agg(F.lit(1)).select("lang", "source").join(each, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms")))
    known = defaultdict(list)
    for row in groups.orderBy("lang", "source").collect():  # one row for each source; their pairs are the result
        known[row.lang].append((row.source, row.n, row.terms))
    known = {lang: tuple(map(list, zip(*rows))) for lang, rows in known.items()}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                sources, totals, kinds = shared.value[lang]
                totals = np.array(totals, np.int64)
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                if lang not in sums:
                    yield from tell(sums)
                    sums = {lang: np.zeros((len(sources), len(sources)), np.int64)}
                step = max(1, _CELLS // len(sources))
                for start in range(0, own.num_rows, step):
                    rows = own.slice(start, step)
                    lists = rows.column("sources")
                    counts = np.zeros((rows.num_rows, len(sources)), np.int64)
                    at = np.repeat(np.arange(rows.num_rows), np.asarray(pc.list_value_length(lists)))
                    place = np.asarray(pc.index_in(lists.flatten(), pa.array(sources, pa.string())))
                    counts[at, place] = np.asarray(rows.column("counts").flatten())
                    shares = _shares(counts, totals + PRIOR * kinds[0])
                    for k in range(len(sources)):
                        sums[lang][k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
                    whole = _shares(counts.sum(axis=1), int(totals.sum()) + PRIOR * kinds[0])
                    more = np.where(counts > 0, shares - whole[:, None], 0)
                    row, place = np.nonzero(more > 0)
                    yield found(lang, sources, place, "term", rows.column("term").take(pa.array(row)), more[row, place])
        yield from tell(sums)

    def found(lang: str, sources: list[str], place: np.ndarray, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(place), pa.string()), pa.array(sources, pa.string()).take(pa.array(place)), pa.array([part] * len(place), pa.string()),
             items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

    def tell(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, table in sums.items():
            sources = shared.value[lang][0]
            for k, values in enumerate(table):
                yield found(lang, sources, np.full(len(sources), k), "pair", pa.array(sources, pa.string()), values)

    results = stored(terms.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "source-differences")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked)
    standing_out = results.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
             .join(results.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", rank))
    return pairs.unionByName(standing_out)

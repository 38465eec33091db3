"""Repeat documents so that sources reach target weights in a training mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketlens.llm.storage import stored

#: A draw with a larger mean is a sum of draws with at most this mean.
LARGEST_MEAN = 32.0
#: Counts that a single draw can give; the chance of more is below 1e-40.
_COUNTS = 160


def _poisson_steps(mean: Column) -> Column:
    """The distribution function at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_COUNTS)), start,
        lambda done, k: F.struct((done["p"] * mean / k).alias("p"),
                                 F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + done["p"] * mean / k)).alias("steps")),
        lambda done: done["steps"])


def mixed_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                  growth: float = 1.0, seed: int = 7) -> DataFrame:
    """Repeat each document a Poisson number of times and put all copies in random order.

    Takes ``doc_id``, ``text`` and ``source``.  ``weights`` gives each source's share of the
    characters of the result; sources not named get none.  Without it, shares follow the
    present ones to the power ``temperature``.  The result has about ``growth`` times the
    characters of the input.  A source's mean number of copies is its wanted size by its
    present size; each document's number comes from inverting the Poisson distribution at a
    hash of its id, its text and the seed, so a rerun gives the same copies.

    Returns the columns of ``docs`` and ``copy`` (from 1), which replaces a column of that
    name.  Equal rows get equal numbers of copies.  Documents without a source form a source
    of their own, which ``weights`` can't name.  A source without any characters is kept as
    it is if it has a weight.  No documents give no rows.
    """
    rows = docs.select(F.col("source").alias("name"), F.struct("*").alias("doc"))
    sizes = rows.groupBy("name").agg(F.sum(F.coalesce(F.length("doc.text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(temperature))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        wanted = F.coalesce(F.create_map(*pairs)[F.coalesce("name", F.lit(""))], F.lit(0.0)) if pairs else F.lit(0.0)
        wanted = F.when(F.col("name").isNull(), 0.0).otherwise(wanted)
    sizes = sizes.withColumn("wanted", wanted)
    total = sizes.agg(F.sum("size").alias("all"), F.sum("wanted").alias("all_wanted"))
    mean = F.when(F.col("size") > 0, growth * F.col("all") * F.col("wanted") / F.col("all_wanted") / F.col("size")).otherwise(
        F.when(F.col("wanted") > 0, 1.0).otherwise(0.0))
    rates = (sizes.join(F.broadcast(total)).withColumn("mean", F.when(F.col("all_wanted") > 0, mean).otherwise(0.0))
             .withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("mean") / LARGEST_MEAN)).cast("int"))
             .select("name", "draws", _poisson_steps(F.col("mean") / F.col("draws")).alias("steps")))
    rates = stored(rates, "source-rates")

    identity = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")
    chance = lambda k: F.shiftrightunsigned(F.xxhash64("identity", k), 11) / F.lit(float(1 << 53))
    draw = lambda k: F.size(F.filter("steps", lambda step: step <= chance(k)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, k: n + draw(k))
    repeated = (rows.alias("r").join(rates.alias("s"), F.expr("r.name <=> s.name")).withColumn("identity", identity)
                .withColumn("copies", copies).where("copies > 0")
                .select("doc", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    mixed = (repeated.withColumn("place", F.xxhash64("copy", "identity")).repartition("place").sortWithinPartitions("place"))
    return mixed.select(*(F.col("doc")[name].alias(name) for name in docs.columns if name != "copy"), "copy")

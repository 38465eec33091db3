"""Prefix tree of conversations: which openings they share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with.  Totals over subtrees are
taken by centroid decomposition.  Each part of the tree is cut at its centroid, the deepest
node with at least half of the part's weight.  What lies below the cut is summed once and
added to the nodes on the way from the centroid up to the part's top; then the pieces are
parts of their own.  The weight of a part halves with each round, so a conversation of a
million turns takes twenty rounds and not a million steps.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored


class ConversationTree(NamedTuple):
    """``nodes`` has a row per node, ``ends`` says at which node each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The rows with their ``position`` (from 1) among those of their key, and the ``block`` they lie in.

    Sorting spreads the rows of a large key over many blocks; each block only needs to know
    how many rows came before it.  Nulls come first.  Rows without a key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    placed = stored(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                    .withColumns({"block": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted-rows")
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans = (placed.groupBy(key, "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return (placed.join(spans, [key, "block"]).withColumn("position", F.col("place") - F.col("first") + F.col("before") + 1)
            .select(*rows.columns, "position", "block"))


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each opening of each conversation, with two hashes of its turns and the turns that follow it."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    light = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                         F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("position")
    # a turn's hash depends on its position, so an exclusive or tells sequences apart
    within = lambda name: F.bit_xor(F.xxhash64("position", name)).over(so_far)
    blocks = stored(numbered(light, "conv_id", "turn", "role", "a").select(
        "conv_id", "block", "position", "chars", within("a").alias("a"), within("b").alias("b")), "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = blocks.groupBy("conv_id", "block").agg(F.max_by(F.struct("a", "b"), "position").alias("last"))
    carried = last.select("conv_id", "block", F.bit_xor("last.a").over(earlier).alias("a0"), F.bit_xor("last.b").over(earlier).alias("b0"))
    whole = blocks.join(carried.where("a0 is not null"), ["conv_id", "block"], "left").select(
        "conv_id", F.col("position").alias("depth"), F.expr("a ^ coalesce(a0, 0)").alias("a"), F.expr("b ^ coalesce(b0, 0)").alias("b"), "chars")
    every = whole.select("conv_id").unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"))).where("conv_id is not null").distinct()
    nothing = F.lit(0).cast("long")
    openings = whole.unionByName(every.select("conv_id", *(nothing.alias(name) for name in ("depth", "a", "b", "chars"))))
    lengths = openings.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return stored(openings.join(lengths, "conv_id").withColumn("following", F.col("length") - F.col("depth")).drop("length"), "openings")


def subtree_sums(nodes: DataFrame, ways: DataFrame, totals: list[str]) -> DataFrame:
    """Sums of the columns ``totals`` over each node and all nodes below it, by centroid decomposition.

    ``nodes`` has ``head`` and ``depth``, which name a node, and ``weight``, a positive number summed
    over the node's subtree.  ``ways`` leads from a head down to its node: for each ``head`` and
    ``depth`` the node there (``at``) and the one above (``above``).  The node of depth 0 is the top of all.
    """
    part = ["part", "top"]
    way = lambda **names: ways.select(*(F.col(name).alias(alias) for name, alias in names.items()))
    parts = nodes.withColumns({"part": F.lit(0).cast("long"), "top": F.lit(0).cast("long")})
    gains = []
    while True:
        whole = parts.groupBy(*part).agg(F.max("weight").alias("whole"))
        cuts = stored(parts.join(whole, part).where("2 * weight >= whole").groupBy(*part)
                      .agg(F.max(F.struct("depth", "head", "weight")).alias("cut"))
                      .select(*part, F.col("cut.head").alias("cut"), F.col("cut.depth").alias("cut_depth"), F.col("cut.weight").alias("cut_weight")), "centroids")
        if cuts.isEmpty():
            break
        # a node lies below the centroid if its way down passes one of the centroid's children
        split = stored(parts.join(cuts, part).withColumn("next", F.expr("if(depth > cut_depth, cut_depth + 1, null)"))
                       .join(way(head="head", depth="next", at="child", above="from"), ["head", "next"], "left")
                       .withColumn("below", F.expr("coalesce(from = cut, false)")), "split-parts")
        is_cut = F.expr("head = cut and depth = cut_depth")
        sums = split.where(F.col("below") | is_cut).groupBy(*part, "cut", "cut_depth", "cut_weight").agg(*(F.sum(name).alias(name) for name in totals))
        gain = stored(sums.join(way(head="cut", depth="depth", at="head"), "cut").where("depth between top and cut_depth")
                      .select("head", "depth", "cut_weight", *totals), "subtree-gains")
        gains.append(gain.drop("cut_weight"))
        kept = ["head", "depth", "weight", *totals]
        lower = split.where("below").select(*kept, F.col("child").alias("part"), F.col("next").alias("top"))
        upper = (split.where(~F.col("below") & ~is_cut).join(gain.select("head", "depth", "cut_weight").withColumnRenamed("cut_weight", "less"), ["head", "depth"], "left")
                 .withColumn("weight", F.expr("weight - coalesce(less, 0)")).select(*kept, *part))
        parts = stored(lower.unionByName(upper), "tree-parts")
    none = nodes.select("head", "depth", *totals).limit(0)
    return reduce(DataFrame.unionByName, gains, none).groupBy("head", "depth").agg(*(F.sum(name).alias(name) for name in totals))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTree:
    """The prefix tree of all conversations.

    Takes ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns play no part.  Turns
    are ordered by ``turn``, nulls first; equal ones by role and a hash, so that the order of rows never
    matters.  Repeated rows are turns of their own.  A null role or text is an empty one; turns without
    a conv_id are left out.  ``conversations`` (``conv_id``) may name more conversations, which have
    no turns.

    A node is named by the smallest ``conv_id`` that starts with its turns and by their number,
    ``depth``, so its last turn is turn ``depth`` of that conversation.  ``nodes`` also has
    ``parent_conv_id`` (null for the root, of depth 0), ``n_convs`` that start so, ``n_children``,
    ``n_leaves`` at or below it, and ``saved_chars``: the characters that need not be read again
    if each shared turn at or below the node is read once.  ``ends`` has ``conv_id``, ``depth``
    and the ``member`` that ends there.  Without conversations both are empty.
    """
    openings = _openings(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    same = ["depth", "a", "b"]
    nodes = stored(openings.groupBy(*same).agg(
        F.min("conv_id").alias("head"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.sum(F.col("following") + 1).alias("weight")), "tree-nodes")
    heads = nodes.select(F.col("head").alias("conv_id")).distinct()
    found = stored(openings.join(heads, "conv_id", "left_semi").join(nodes.select(*same, F.col("head").alias("at")), same)
                   .select(F.col("conv_id").alias("head"), "depth", "at"), "tree-ways")
    upper = found.select("head", (F.col("depth") + 1).alias("depth"), F.col("at").alias("above"))
    ways = stored(found.join(upper, ["head", "depth"], "left"), "tree-ways-up")

    node = ["head", "depth"]
    linked = nodes.join(ways.where("head = at").select(*node, "above"), node, "left")
    children = linked.where("depth > 0").groupBy(F.col("above").alias("head"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    linked = stored(linked.join(children, node, "left").select(
        *node, F.col("above").alias("parent_conv_id"), "n_convs", F.expr("coalesce(n_children, 0)").alias("n_children"), "weight",
        F.expr("if(n_children is null, 1, 0)").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")), "linked-nodes")
    totals = ["n_leaves", "saved_chars"]
    sums = subtree_sums(linked.select(*node, "weight", *totals), ways, totals)
    ends = openings.where("following = 0").join(nodes.select(*same, "head"), same)
    return ConversationTree(
        linked.drop("weight", *totals).join(sums, node).withColumnRenamed("head", "conv_id"),
        ends.select(F.col("head").alias("conv_id"), "depth", F.col("conv_id").alias("member")))

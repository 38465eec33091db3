"""The prefix tree against plain Python, on made-up turns."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from basketlens.llm.conversation_tree import conversation_tree, numbered
from basketlens.llm.id_digests import id_list_digests

TURNS = "conv_id long, turn long, role string, text string, depth string"


@pytest.fixture()
def many_blocks(spark):
    """Small tables stay in many partitions, so that long conversations lie in several blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def brute_force(conversations):
    """Per node: parent, conversations, children, leaves, saved characters and the conversations that end there."""
    members = defaultdict(list)
    for name, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {(inside[0], len(node)): (members[node[:-1]][0] if node else None, len(inside), children.get(node, 0), leaves[node], saved[node],
                                     [name for name in inside if conversations[name] == node]) for node, inside in members.items()}


def check(spark, rows, more=()):
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS)
    tree = conversation_tree(turns.repartition(5), spark.createDataFrame([(name,) for name in more], "conv_id long"))
    conversations = defaultdict(list, {name: [] for name in more})
    for name, turn, role, text in rows:
        if name is not None:
            conversations[name].append((turn is not None, turn or 0, role or "", text or ""))
    wanted = brute_force({name: tuple(turn[2:] for turn in sorted(own)) for name, own in conversations.items()})
    ends = defaultdict(list)
    for row in tree.ends.collect():
        ends[row.conv_id, row.depth].append(row.member)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ends[r.conv_id, r.depth]))
           for r in tree.nodes.collect()}
    assert got == wanted
    return got


def test_tree_matches_brute_force(spark, many_blocks):
    rng = np.random.default_rng(4)
    rows = [(name, turn, "user" if turn % 2 else "bot", "ab" * int(rng.integers(1, 3))) for name in range(40) for turn in range(int(rng.integers(1, 7)))]
    rows += [(100 + name, turn, "user", "same") for name in range(12) for turn in range(5)]  # copies
    rows += [(200, turn, "user", f"long {turn}") for turn in range(300)] + [(201, turn, "user", f"long {turn}") for turn in range(150)]
    rows += [(300, None, None, None), (300, None, None, None), (300, 1, "user", ""), (None, 1, "user", "left out"), (301, 2, "é", "x" * 5000)]
    got = check(spark, rows, more=[0, 400, 401])
    assert got[0, 0][5] == [400, 401]


def test_tree_without_turns(spark):
    assert check(spark, []) == {}
    assert check(spark, [], more=[7, 7, 3]) == {(3, 0): (None, 2, 0, 1, 0, [3, 7])}


def test_positions_of_a_large_key_are_counted_across_blocks(spark, many_blocks):
    rows = spark.range(3000).selectExpr("if(id < 2900, 1, id) as name", "3000 - id as turn", "id")
    got = numbered(rows.repartition(7), "name", "turn")
    assert got.where("name = 1").select("block").distinct().count() > 1
    assert got.where("name = 1 and position <> 2900 - id").count() == 0 and got.where("name <> 1 and position <> 1").count() == 0


def test_digests_of_long_lists(spark):
    members = spark.range(30_000).selectExpr("if(id % 3 = 0, 1, id % 50) as a", "id % 2 as b", "(id * 7919) % 30000 as member")
    wanted = defaultdict(list)
    for row in members.collect():
        wanted[row.a, row.b].append(row.member)
    got = {(r.a, r.b): r.digest for r in id_list_digests(members, ["a", "b"], "member").collect()}
    assert got == {key: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for key, ids in wanted.items()}

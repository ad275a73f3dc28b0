"""The trie of conversations against a dictionary of all prefixes.

The turns are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from hedonic.llm import prefix_trie as trie_module
from hedonic.llm.prefix_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, depth int"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = []
    for path, own in members.items():
        under = [p for p in members if p[:len(path)] == path]
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path],
                     sum(not children[p] for p in under),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)))
    return sorted(rows, key=str)


def built(spark, conversations):
    rows = [(conv, turns, "x", 1) for conv, turns in conversations]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved)
                   for r in nodes.collect()), key=str)


def made_up(n):
    rng = random.Random(3)
    said = [("user", "hi"), ("bot", "hé"), ("user", ""), ("bot", "yes please")]
    return [(conv, [rng.choice(said) for _ in range(rng.randint(0, 6))]) for conv in range(n)]


@pytest.mark.parametrize("width", [1 << 23, 4])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, width):
    """Also with a sketch so small that it proves nothing."""
    monkeypatch.setattr(trie_module, "LEAST_WIDTH", 4)
    monkeypatch.setattr(trie_module, "MOST_WIDTH", width)
    conversations = made_up(60) + [(1000 + k, [("user", "only " + str(k)), ("bot", "b"), ("user", "c")]) for k in range(20)]
    assert built(spark, conversations) == plain_trie(conversations)


def test_a_beginning_that_very_many_share(spark):
    conversations = [(k, [("user", "hello")] * 3 + [("bot", str(k))] * (k % 3)) for k in range(400)]
    assert built(spark, conversations) == plain_trie(conversations)


def test_each_conversation_ends_at_its_node(spark):
    rows = [(1, [("a", "x")], "", 1), (2, [("a", "x"), ("b", "y")], "", 1), (3, [("a", "x")], "", 1), (4, [], "", 1)]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    got = trie.ends.join(trie.nodes.select("node", "depth", trie.nodes.conv_id.alias("least")), "node")
    assert sorted((r.conv_id, r.depth, r.least) for r in got.collect()) == [(1, 1, 1), (2, 2, 2), (3, 1, 1), (4, 0, 1)]


def test_odd_conversations(spark):
    """Null turns, roles and texts are empty; ids may be null or repeated."""
    rows = [(None, None, "", 1), (7, [(None, None)], "", 1), (7, [("", "")], "", 1), (None, [("", "")], "", 1)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in got) == [(0, 7, 4, 1, 1), (1, 7, 3, 0, 1)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, "first"), (1, 0, "a", None)]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert [tuple(t) for t in got.turns] == [("", "first"), ("a", ""), ("b", "later")]

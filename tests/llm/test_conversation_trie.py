"""The prefix trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import conversation_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string, position string, id int"


def _expected(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _nodes(spark, rows):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS).repartition(3)
    turns = trie.ordered_turns(table).withColumn("place", F.col("position"))
    got = [tuple(row) for row in trie.prefix_trie(trie.sequences(turns)).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture
def many_ranges(spark):
    """Keeps ranges apart however small they are."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("width,sent", [(64, 500_000), (2, 0)])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, many_ranges, monkeypatch, width, sent):
    """Copies, shared beginnings, conversations inside others and a long one, over many ranges."""
    monkeypatch.setattr(trie, "WIDTH", width)
    monkeypatch.setattr(trie, "SENT", sent)
    draw, conversations = random.Random(width), {}
    for conv in range(120):
        conversations[conv * 3] = [("user", draw.choice(["hi there", "hello", ""])) for _ in range(draw.choice([1, 2, 5]))]
    for conv in range(1000, 1080):
        conversations[conv] = [("user", "the same"), ("assistant", "as  ever\n"), ("user", "bye")]
    conversations[5000] = [("user", f"turn {i}") for i in range(200)]
    conversations[5001] = conversations[5000][:150] + [("user", "another")]
    rows = [(conv, n, role, text) for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    assert _nodes(spark, rows) == _expected(conversations)


def test_nulls_and_ties_have_their_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, None), (1, 1, "b", "x"), (1, 1, "a", "z"), (1, 1, "a", "y"), (1, 1, "a", "y"), (None, 1, "a", "lost"), (2, 9, "", "")]
    ordered = [("", ""), ("a", "y"), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "later")]
    assert _nodes(spark, rows) == _expected({1: ordered, 2: [("", "")]})


def test_no_conversations_and_no_turns(spark):
    assert _nodes(spark, []) == set()
    named = spark.createDataFrame([(7, None, None, None), (3, None, None, None)], "conv_id bigint, place int, id binary, words int")
    assert {tuple(row) for row in trie.prefix_trie(trie.sequences(named)).collect()} == _expected({7: [], 3: []})

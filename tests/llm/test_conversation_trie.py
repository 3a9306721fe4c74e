"""The tree of shared beginnings against one built node by node.  All conversations are made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from airq.llm.conversation_trie import NODE, conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, parent_key string, shard string"


def node_by_node(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, ids in members.items()
    )


def flat(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i, role, text, "clash", "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shards", ["1", "7", "40"])
def test_nodes(spark, shards, monkeypatch):
    rng = random.Random(int(shards))
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "hi there", "two  words\nmore"]))
    conversations = {c: [turn() for _ in range(rng.choice([0, 1, 1, 2, 3, 9, 20]))] for c in range(120)}
    same = [turn() for _ in range(11)]  # copies that fill several shards, and some that go on
    conversations |= {c: list(same) for c in range(200, 290)} | {c: [*same, *(turn() for _ in range(12))] for c in range(300, 320)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
        found = conversation_trie(spark.createDataFrame(flat(conversations), SCHEMA), ids).select(NODE).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == sorted(node_by_node(conversations), key=str)


def test_odd_rows(spark):
    rows = [(5, None, None, "b"), (5, 0, "user", None), (5, 1, "user", "x"), (5, 1, "user", "x"), (6, 0, "", "b"), (None, 0, "user", "lost"), (7, None, "", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    same = {5: [("", "b"), ("user", ""), ("user", "x"), ("user", "x")], 6: [("", "b")], 7: [("", "b")]}
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == sorted(node_by_node(same), key=str)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_one_very_long_conversation(spark):
    long = [("user", f"word {i}") for i in range(3_000)]
    conversations = {1: long, 2: long[:1_500], 3: [], 4: long[:2]}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = conversation_trie(spark.createDataFrame(flat(conversations), SCHEMA), ids)
    nodes = {row.depth: row for row in found.collect()}
    assert len(nodes) == 3_001 and nodes[0].n_leaves == 1 and nodes[0].n_convs == 4
    assert nodes[1].saved_tokens == 2 * (1_500 + 2) and nodes[1_500].n_convs == 2 and nodes[1_501].saved_tokens == 0

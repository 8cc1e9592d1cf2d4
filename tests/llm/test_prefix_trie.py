"""The trie of conversation beginnings against a plain version."""

import hashlib
import random
from collections import defaultdict

import pytest

from cirrus.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    """Nodes of ``conversations``, a list of (role, text) for each id."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def trie(spark, conversations):
    # The column named depth is the caller's own.
    rows = [(c, t, role, text, "own") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    return {(r.conv_id, r.depth): tuple(r[2:]) for r in found.collect()}


def test_trie_equals_plain_version(spark):
    # Made-up chats with common beginnings, copies, one that goes on for long, and some without turns.
    pick = random.Random(1)
    chats = {c * 37: [(pick.choice(["user", "bot"]), pick.choice(["hi", "né", ""])) for _ in range(pick.randint(0, 5))]
             for c in range(150)}
    chats |= {c: [("user", "same"), ("bot", "again")] for c in range(100_000, 100_040)}
    chats[7] = [("user", f"{k % 3}") for k in range(700)]
    chats[8] = chats[7][:350] + [("user", "other")]
    assert trie(spark, chats) == plain(chats)


def test_ends_in_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", 3)
    monkeypatch.setattr(prefix_trie, "SIBLING_GROUPS", 2)
    chats = {c: [("user", "same")] for c in range(-4, 20)} | {c: [("user", str(c))] for c in range(30, 50)}
    assert trie(spark, chats) == plain(chats)


@pytest.mark.parametrize("rows, nodes", [
    ([], {}),
    # A missing number comes first, nulls are empty, and a turn without a conversation is left out.
    ([(1, 2, "b", "y", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (None, 1, "b", "z", "")],
     {(1, 0): 2, (1, 1): 2, (1, 2): 1}),
    # A repeated row is one more turn.
    ([(4, 1, "a", "x", ""), (4, 1, "a", "x", "")], {(4, 0): 1, (4, 1): 1, (4, 2): 1}),
])
def test_odd_rows(spark, rows, nodes):
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth): r.n_convs for r in found} == nodes

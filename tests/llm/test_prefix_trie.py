"""The trie's nodes against a walk over all prefixes of made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from callscope.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = set()
    for node, own in members.items():
        tree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n)
        ends = ",".join(str(c) for c in sorted(c for c in own if len(conversations[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children[node]), sum(not children[n] for n in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_nodes_of_short_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 7)
    rng = random.Random(4)
    conversations = {}
    for conv in range(120):
        other = conversations.get(rng.randrange(conv + 1), [])
        start = other[: rng.randrange(len(other) + 1)]
        conversations[conv] = start + [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", "", "yes"])) for _ in range(rng.choice([0, 1, 2, 8, 9, 30]))]
    rows = [(c, k if k else None, role or None, text or None, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "hi", "x", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, ids).collect()
    want = walked(conversations)
    assert len(found) == len(want) and {tuple(r[c] for c in COLUMNS) for r in found} == want
    assert max(r.depth for r in found) > 3 * prefix_trie.COLUMNS


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, 1, "user", "b"), (5, 1, "user", "a"), (6, 1, "user", "a"), (6, 1, "user", "b")], "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_nodes(turns).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in found) == [(0, 5, 2, 2), (1, 5, 2, 2), (2, 5, 2, 1)]
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0

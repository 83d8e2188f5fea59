"""The prefix trie against one built in memory, on made-up chat turns."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ratewise.llm import prefix_trie


def trie_in_memory(conversations):
    """Every column of every node, from the members of each prefix."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        subtree = [p for p in members if p[:len(prefix)] == prefix]
        childless = [p for p in subtree if not any(q[:-1] == p for q in members if q)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                  sum(q[:-1] == prefix for q in members if q), len(childless),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container_turns", [20, 16_384])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, container_turns):
    monkeypatch.setattr(prefix_trie, "CONTAINER_TURNS", container_turns)
    random = np.random.default_rng(7)
    talk = {i: [("user" if d % 2 else "assistant", "é" * int(random.integers(0, 3)))
                for d in range(random.integers(0, 7))] for i in range(60)}
    talk |= {100 + i: talk[7] for i in range(30)}  # copies
    talk |= {200 + i: talk[8] + [("user", "on and on")] * i for i in range(25)}
    rows = [(c, d, role, text or None, "clash") for c, turns in talk.items() for d, (role, text) in enumerate(turns)]
    order = random.permutation(len(rows))
    frame = spark.createDataFrame([rows[i] for i in order], "conv_id long, turn long, role string, text string, node string")
    named = spark.createDataFrame([(c,) for c in talk], "conv_id long")
    found = prefix_trie.prefix_trie(frame, named).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == trie_in_memory(talk)


def test_odd_turns(spark):
    rows = [(1, None, None, "hi"), (1, 0, "user", None), (2, 0, "", "hi"), (2, 1, "user", ""),
            (3, 0, "user", "hi"), (3, 0, "user", "hi"), (None, 0, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r)[:7] for r in prefix_trie.prefix_trie(frame).collect()}
    assert got == {(1, 0, None, 3, 2, 2, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 2, 0, 1, 0),
                   (3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)}
    assert prefix_trie.prefix_trie(frame.where("false")).isEmpty()
    silent = spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(frame.where("false"), silent).collect()] == [
        (4, 0, None, 2, 0, 1, 0)]

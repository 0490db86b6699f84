"""Tries against a version that lists every beginning of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefix_trie import conversation_trie, conversations_of

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    """The nodes as the operator reports them, from (id, turns)."""
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns) == depth))
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c, end in inside if end and c is not None)))
        smallest = [min((c for c, _ in members[n] if c is not None), default=None) for n in (node, node[:-1])]
        rows.append((smallest[0], len(node), smallest[1] if node else None, len(inside), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container_rows", [1, 4, 256])
def test_nodes_equal_a_plain_trie(spark, container_rows):
    pick = random.Random(container_rows)
    # Made up: few different turns, so that many conversations begin alike; some repeat others or add a turn.
    turns = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), (None, "x"), ("x", None), ("system", "be brief")]
    rows = [(i * 7, [pick.choice(turns[:2 + i % 5]) for _ in range(pick.randint(0, 5))]) for i in range(60)]
    long = [("user", str(i)) for i in range(30)]
    rows += [(1000 + i, [turns[5], *long, turns[i % 3]]) for i in range(8)] + [(2000 - i, long[:3]) for i in range(9)]
    rows += [(5, None), (5, []), (None, long[:4]), (None, [turns[0]]), (14, rows[2][1]), (-3, [("user", "ab")]),
             (-4, [("use", "rab")]), (2**60 + 1, long[:2])]
    got = conversation_trie(spark, spark.createDataFrame(rows, SCHEMA), container_rows=container_rows)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows)


@pytest.mark.parametrize("rows", [[], [(3, [])], [(4, [("user", "a"), ("assistant", "b")])] * 2])
def test_tries_without_branches(spark, rows):
    got = conversation_trie(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "assistant", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None),
            (2, 5, "user", "z")]
    got = conversations_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("user", "a"), ("", ""), ("", ""), ("assistant", "c")], 2: [("user", "z")]}

"""Influence scores against the solution of their equation."""

import random

import numpy as np

from tessera.plans import graph
from tessera.plans.graph import influence


def solution(edges, people):
    place = {p: i for i, p in enumerate(people)}
    passed = np.zeros((len(people), len(people)))
    for user, follower in {(u, f) for u, f in edges if u != f}:
        passed[place[user], place[follower]] = 1
    follows = passed.sum(axis=0)
    passed = np.where(follows > 0, passed / np.maximum(follows, 1), 1 / len(people))
    scores = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, scores))


def test_influence(spark):
    pick = random.Random(1)
    edges = [(f"u{int(60 * pick.random() ** 3)}", f"u{pick.randrange(80)}") for _ in range(200)]
    edges += edges[:20] + [("alone", "alone"), ("a", "b"), ("b", "a"), ("a", "c")]
    expected = solution(edges, sorted({p for e in edges for p in e}))
    got = {r.user_id: r.score for r in influence(spark, spark.createDataFrame(edges, "user_id string, follower string")).collect()}
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[p] / expected[p] - 1) < 0.001 for p in expected)


def test_few_rounds_and_split_lists(spark, monkeypatch):
    """Rounds end once what is still to come is known well enough, also when people have several lists."""
    written, write = [], graph.materialize

    def counted(*args, **kwargs):
        written.append(kwargs["name"])
        return write(*args, **kwargs)

    monkeypatch.setattr(graph, "materialize", counted)
    monkeypatch.setattr(graph, "EDGES_A_LIST", 3, raising=False)
    pick = random.Random(2)
    edges = [(f"u{int(300 * pick.random() ** 2)}", f"u{pick.randrange(300)}") for _ in range(1500)]
    expected = solution(edges, sorted({p for e in edges for p in e}))
    got = {r.user_id: r.score for r in influence(spark, spark.createDataFrame(edges, "user_id string, follower string")).collect()}
    assert got.keys() == expected.keys() and all(abs(got[p] / expected[p] - 1) < 0.001 for p in expected)
    assert written.count("influence") <= 8


def test_cycles_and_chains(spark):
    """Scores that settle slowly, or whose gains end, are as exact as others."""
    edges = [(f"c{(i + 1) % 4}", f"c{i}") for i in range(4)] + [(f"d{i + 1}", f"d{i}") for i in range(12)]
    edges += [("hub", f"s{i}") for i in range(30)] + [("back", "hub"), ("hub", "back"), ("c0", "d3")]
    expected = solution(edges, sorted({p for e in edges for p in e}))
    got = {r.user_id: r.score for r in influence(spark, spark.createDataFrame(edges, "user_id string, follower string")).collect()}
    assert got.keys() == expected.keys() and all(abs(got[p] / expected[p] - 1) < 0.001 for p in expected)


def test_nobody(spark):
    assert influence(spark, spark.createDataFrame([], "user_id string, follower string")).count() == 0

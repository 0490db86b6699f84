"""Source targets against resharing step by step, and copies against the targets."""

import pytest

from tessera.llm.mixing import MAX_REPEATS, WEIGHTS, draw_copies, mix_documents, source_targets
from tests.llm.helpers import SCHEMA, clashing, documents, prose


def reshared(sizes: dict) -> dict:
    """Targets by giving out the excess again and again."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: WEIGHTS[i % len(WEIGHTS)] for i, n in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        share = left / sum(weight[n] for n in free)
        left = 0.0
        for n in list(free):
            target[n] += share * weight[n]
            if target[n] >= MAX_REPEATS * sizes[n]:
                left += target[n] - MAX_REPEATS * sizes[n]
                target[n] = MAX_REPEATS * sizes[n]
                free.discard(n)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 5}, {"a": 1, "b": 2, "c": 900, None: 40},
    {"a": 0, "b": 7}, {"a": 0}, {"Z": 10, "a": 300, "é": 1, "z": 50, None: 2}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(reshared(sizes))


def test_sources_come_near_their_targets(spark):
    texts = [prose(n % 40, n) for n in range(600)] + [None, "", " \n"]
    docs = documents(spark, texts)
    drawn = draw_copies(spark, docs, carry=["doc_id", "source"]).collect()
    assert len(drawn) == len(texts)
    by_source = {}
    for r in drawn:
        assert 0 <= r.copies <= MAX_REPEATS
        assert r.size == len((texts[r.row.doc_id] or "").split())
        taken, target = by_source.get(r.row.source, (0, r.target))
        by_source[r.row.source] = (taken + r.copies * r["size"], target)
    for taken, target in by_source.values():
        assert abs(taken - target) <= 40  # the longest document
    again = draw_copies(spark, docs.repartition(5), carry=["doc_id"]).collect()
    assert {r.row.doc_id: r.copies for r in again} == {r.row.doc_id: r.copies for r in drawn}


def test_mixed_rows_keep_their_columns(spark):
    docs = clashing(documents(spark, [prose(5, n) for n in range(30)]))
    mixed = mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mix_documents(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_text_counts_all_its_words(spark):
    drawn = draw_copies(spark, documents(spark, ["word " * 300_000, "one two", "three"]), carry=["doc_id"]).collect()
    assert {r.row.doc_id: r["size"] for r in drawn} == {0: 300_000, 1: 2, 2: 1}
    assert all(0 <= r.copies <= MAX_REPEATS for r in drawn)

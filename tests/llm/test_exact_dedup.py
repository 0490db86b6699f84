"""Copies by content, with weak hashes, odd rows and large groups."""

from pyspark.sql import functions as F

from tessera.llm.exact_dedup import copy_groups, keep_one_copy
from tests.llm.helpers import SCHEMA, clashing, documents

TEXTS = ["one", "two", "one", None, "", "One", "one ", "two", "é", "é"]


def expected(rows, pick):
    return {(i, pick(j for j, u in rows if (u or "") == (t or "")),
             sum((u or "") == (t or "") for _, u in rows)) for i, t in rows}


def test_groups_equal_a_plain_comparison(spark):
    docs = documents(spark, TEXTS)
    rows = list(enumerate(TEXTS))
    for keep, pick in (("smallest", min), ("largest", max)):
        got = copy_groups(spark, docs, keep=keep).collect()
        assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == expected(rows, pick)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got) and len(got) == len(rows)


def test_very_long_texts_are_compared_to_their_end(spark):
    long = "word " * 400_000
    got = copy_groups(spark, documents(spark, [long + "a", long + "b", long + "a"])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(0, 0, 2), (1, 1, 1), (2, 0, 2)}


def test_texts_with_the_same_hash_stay_apart(spark):
    docs = documents(spark, TEXTS)
    for weak in (lambda t: F.lit("x"), lambda t: F.char_length(t)):
        got = {(r.doc_id, r.keep_id, r.group_size) for r in copy_groups(spark, docs, hashed=weak).collect()}
        assert got == expected(list(enumerate(TEXTS)), min)


def test_one_copy_stays_with_all_its_columns(spark):
    docs = clashing(documents(spark, TEXTS))
    docs = docs.unionByName(docs)  # every row twice
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5, 6, 8, 9]
    assert kept.filter("doc_id = 3").first().text is None


def test_empty_table_and_missing_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert copy_groups(spark, nothing).count() == keep_one_copy(nothing).count() == 0
    docs = spark.createDataFrame([(None, "x", None, None, None), (4, "x", None, None, None)], SCHEMA)
    assert {(r.doc_id, r.keep_id, r.kept) for r in copy_groups(spark, docs).collect()} == {(None, 4, False), (4, 4, True)}

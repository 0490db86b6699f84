"""Leaked passages against a search for every window at every position."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm.phrase_index import build_index, find_near, find_phrases, leaked_items, windows
from tests.llm.helpers import SCHEMA, clashing, documents, prose

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_leaks(text, items, size=10):
    """Words, words that are hit and items found, as the operator reports them."""
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if item is None else str(item))
    names = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_leaks_equal_a_plain_search(spark):
    pick = random.Random(3)
    few = [pick.choice("ab") for _ in range(60)]
    items = [(i, prose(pick.randint(12, 40), i)) for i in range(20)]
    items += [(20, "Short É item"), (21, ""), (22, None), (None, prose(30, 2)), (2, prose(15, 900)),
              (100, items[3][1]), (23, " ".join(few[5:20])), (24, "the"), (25, "a a a a a a a a a a a a")]
    texts = [None, "", "...", prose(500, 50), "short é\nITEM, short É item", "The cat", " ".join(few), "a " * 40]
    for i in range(25):
        inside = items[pick.randrange(20)][1].split()
        start = pick.randrange(len(inside))
        texts.append(" ".join([prose(30, 100 + i), *inside[start:start + pick.choice([8, 9, 10, 11, 30])],
                               prose(5, 200 + i)]).replace(" ", pick.choice([" ", "-", "\n"])).title())
    texts += texts[8:12] + [" ".join(prose(20, i) for i in range(20) for _ in range(60))]
    docs = clashing(documents(spark, texts)).withColumn("words", F.lit(0))
    got = {r.doc_id: tuple(r)[1:] for r in leaked_items(
        spark, docs, spark.createDataFrame(items, ITEM_SCHEMA)).collect()}
    assert got == {i: plain_leaks(t, items) for i, t in enumerate(texts)}
    assert sum(r[-1] for r in got.values()) > 15


def test_repeated_and_missing_ids_are_searched_row_by_row(spark):
    item = "one two three four five six seven eight nine ten eleven"
    half, rest = item[:19], item[19:]
    rows = [(1, half), (1, rest), (1, item), (None, item), (None, "x"), (1, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = leaked_items(spark, docs, spark.createDataFrame([(7, item)], ITEM_SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items) for r in got) == sorted(
        (i or 0, len(split(t)), 11 if t == item else 0, int(t == item)) for i, t in rows)


def test_empty_tables(spark):
    nothing, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert leaked_items(spark, nothing, items).count() == 0
    row = leaked_items(spark, documents(spark, ["a b"]), items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)


def test_exact_and_near_phrases(spark):
    docs = documents(spark, ["red fox and a red dog", "the dog saw a fox, red", "dog " + "x " * 30 + "red fox", None])
    index = build_index(spark, docs)
    phrases = spark.createDataFrame([("red fox",), ("red dog",), ("dog red fox",), ("red cat",)], "phrase string")
    exact = {(r.doc_id, p.start, p.phrase) for r in find_phrases(docs, index, phrases).collect() for p in r.places}
    assert exact == {(0, 0, "red fox"), (0, 4, "red dog"), (2, 31, "red fox")}
    near = {(r.doc, r.phrase) for r in find_near(index, phrases, 5).collect()}
    assert near == {(0, "red fox"), (1, "red fox"), (2, "red fox"), (0, "red dog"), (1, "red dog"),
                    (0, "dog red fox"), (1, "dog red fox")}


def test_windows(spark):
    items = spark.createDataFrame([(1, "a b c d"), (2, "B, c"), (3, "b c d")], ITEM_SCHEMA)
    got = sorted(map(tuple, windows(items, size=3).collect()))
    assert got == [("a b c", 1), ("b c", 2), ("b c d", 1), ("b c d", 3)]

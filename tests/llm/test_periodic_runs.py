"""Runs against a version that tries every period at every place."""

import hashlib
import random

import pytest

from tessera.llm.periodic_runs import SLICE_WORDS, periodic_runs, run_report, slice_runs
from tests.llm.helpers import SCHEMA, clashing, documents, prose


def plain_runs(words, min_words=12):
    """(start, length, period) of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(min_words, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def repetitive(pick, size, letters):
    """Words of few letters, with parts that are copied to follow themselves."""
    words = [pick.choice(letters) for _ in range(size // 4)]
    while len(words) < size:
        start = pick.randrange(len(words))
        words[start:start] = words[start:start + pick.choice([1, 2, 5, 13, 40, 90])] * pick.randint(1, 3)
    return words[:size]


@pytest.mark.parametrize("min_words", [2, 5, 12, 30])
def test_runs_of_many_texts_at_once(min_words):
    pick = random.Random(min_words)
    texts = [repetitive(pick, pick.randint(4, 260), "ab" if i % 3 else "abcdefgh") for i in range(150)]
    texts += [[], ["a"], ["a"] * 300, ["a", "b"] * 100, (["a"] * 30 + ["b"]) * 5, ["a"] * 11, ["a"] * 12]
    runs, collapsed = slice_runs([[w.encode() for w in t] for t in texts], min_words)
    for text, own, rest in zip(texts, runs, collapsed):
        want = plain_runs(text, min_words)
        assert sorted((a, b - a, p) for a, b, p in own.tolist()) == want
        assert rest.decode() == collapse(text, want)


def test_documents_with_odd_rows(spark):
    long = prose(SLICE_WORDS // 50, 1).split()
    texts = [None, "", " \n ", "one two " * 8, "a b " * 12, " ".join(long * 60), prose(300, 2), "x " * 3000,
             "one two " * 8]
    docs = clashing(documents(spark, texts))
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    assert [tuple(r) for r in got[5].runs][:1] == [(0, len(long) * 60, len(long))] and got[5].collapsed.split() == long
    for i in (0, 1, 2, 3, 4, 6, 7, 8):
        words = [w for w in (texts[i] or "").replace("\n", " ").split(" ") if w]
        want = [(0, 3000, 1)] if i == 7 else plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == collapse(words, want)
    twice = run_report(docs.unionByName(docs)).filter("doc_id = 3").collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert tuple(twice[0])[1:6] == (1, 0, 16, 2, 8000)
    assert twice[0].runs_sha256 == hashlib.sha256(b"0,16,2\n").hexdigest()
    assert twice[0].collapsed_sha256 == hashlib.sha256(b"one two").hexdigest()
    empty = run_report(docs.filter("doc_id = 0")).first()
    assert empty.length is None and empty.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_longest_run_is_shown(spark):
    text = "a " * 12 + "b c " * 9 + "d e f " * 6
    row = run_report(documents(spark, [text])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 12, 18, 2, 9000)

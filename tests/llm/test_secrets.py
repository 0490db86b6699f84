"""Known formats, and random strings against ordinary words."""

import random
import re
import string

import numpy as np

from tessera.llm.secrets import STATES, find_secrets, find_spans, train
from tests.llm.helpers import SCHEMA, clashing, documents, prose

#: Made up: credentials that open nothing.
SECRETS = [
    ("x token = 'abcdefghijkl' y", [("assign", 2, 23)]), ("PassWord:short", []), ("api-key=abcdefghijklmnop", []),
    ("é AKIAABCDEFGHIJKLMN", [("access", 2, 20)]), ("AKIAABCDEFGHIJKLM", []), ("AKIAAKIAAAAAAAAAAA", [("access", 0, 18)]),
    ("0123456789abcdef0", [("hex", 0, 17)]), ("g0123456789abcde", []), ("token=secret: abcdefghijklmnop", []),
    ("API_KEY=0123456789abcdef", [("assign", 0, 24), ("hex", 8, 24)]), (None, []), ("", []),
    ("ſecret=abcdefghijklmn", []), ("-----------------------------", [])]


def test_known_formats(spark):
    texts = [t for t, _ in SECRETS]
    docs = clashing(documents(spark, texts))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, train(docs), threshold=1e9).collect()}
    assert got == {i: spans for i, (_, spans) in enumerate(SECRETS)}


def test_known_formats_equal_plain_patterns():
    """Texts of random fragments, against each format's pattern run over the whole text."""
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
                     for name in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    patterns = [("assign", rf"""(?:{names})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 12),
                ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]
    # Made up: fragments of credentials that open nothing.
    fragments = ["passWord", "passwd", "SECRET", "token", "api_key", "ApiKey", "AKIA", "AKIA0123456789ABCD", "0123456789abcdef",
                 "beef", "=", ":", " ", "  ", "'", '"', ".", "-", "/", "abcdefghijkl", "Z", "é", "\u212a", "\n", "\U0001f600"]
    pick, found = random.Random(11), 0
    for _ in range(5000):
        text = "".join(pick.choices(fragments, k=pick.randint(0, 14)))
        expected = sorted((m.start(), kind, m.end()) for kind, (_, pattern, least) in enumerate(patterns)
                          for m in re.finditer(pattern, text) if len(m[1]) >= least)
        assert find_spans(text, np.zeros(STATES * STATES), threshold=1e9) == expected, text
        found += len(expected)
    assert found > 1000


def test_random_strings_are_told_from_words(spark):
    pick = random.Random(5)
    known = ["token=" + "".join(pick.choices(string.ascii_letters + string.digits, k=30)) for _ in range(50)]
    ratios = train(documents(spark, [f"{prose(200, n)} {s}" for n, s in enumerate(known)]))
    hidden = ["".join(pick.choices(string.ascii_letters + string.digits, k=24)) for _ in range(100)]
    ordinary = [prose(12, n).replace(" ", "") for n in range(100)]
    texts = [f"{prose(3, n)} {word} {prose(40_000 if n == 3 else 3)}" for n, word in enumerate(hidden + ordinary)]
    found = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts), ratios).collect()}
    caught = [texts[i][s.start:s.end] for i, spans in found.items() for s in spans if s.kind == "random"]
    assert len(set(caught) & set(hidden)) >= 95 and not set(caught) & set(ordinary)


def test_random_strings_joined_to_names(spark):
    # Made up: keys that open nothing, inside paths and settings.
    pick = random.Random(7)
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=32)) for _ in range(150)]
    ratios = train(documents(spark, [f"{prose(200, n)} token={s}" for n, s in enumerate(keys[:50])]))
    path = [prose(20, n).replace(" ", "/_-="[n % 4]) for n in range(100)]
    texts = [f"x {p}{'/_-='[n % 4]}{key}{('', '/' + p)[n % 2]} y" for n, (p, key) in enumerate(zip(path, keys[50:]))]
    found = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts + path), ratios).collect()}
    caught = [texts[i][s.start:s.end] for i in range(100) for s in found[i]]
    assert len(set(caught) & set(keys)) >= 95 and not any(found[i] for i in range(100, 200))


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert find_secrets(nothing, train(nothing)).count() == 0

"""Fingerprints against a bit-by-bit version, links against all pairs."""

import random

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from tessera.llm.components import smallest_reachable
from tessera.llm.simhash import (SLICE_ROWS, fingerprint_links, keep_one_of_each_group, near_duplicate_groups,
                                 text_fingerprint, whole_leads)
from tests.llm.helpers import SCHEMA, clashing, documents, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "One TWO three", "É é x y z a", "a b " * 50,
                                  prose(70_000, 3)])
def test_fingerprint(text):
    assert text_fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_connect_what_all_pairs_connect(spark, distance):
    pick = random.Random(distance)
    prints = set()
    for _ in range(40):
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 8)):
            for bit in pick.sample(range(64), pick.randint(1, distance + 1)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    pairs = [(a, b) for a in prints for b in prints
             if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [(r.a, r.b) for r in fingerprint_links(table, distance).collect()]
    assert components(prints, found) == components(prints, pairs)


@pytest.mark.parametrize("distance", [2, 3])
def test_crowded_leading_bits_lose_no_link(spark, distance):
    pick = random.Random(distance)
    centre = pick.getrandbits(63)
    prints = {centre ^ sum(1 << b for b in pick.sample(range(40), pick.randint(0, 7))) for _ in range(900)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [(r.a, r.b) for r in fingerprint_links(table, distance, slice_rows=200).collect()]
    assert all((a ^ b) for a, b in found) and components(prints, found) == components(prints, pairs)


def test_slices_hold_whole_leads():
    pick = random.Random(4)
    leads = sorted(pick.choices(range(30), k=9000) + [31] * 9000 + pick.choices(range(40, 4000), k=30_000))
    rows = pd.DataFrame({"fingerprint": range(len(leads)), "lead": leads})
    slices = list(whole_leads(rows[at:at + 7000] for at in range(0, len(rows), 7000)))
    assert np.hstack(slices).T.tolist() == rows.to_numpy().tolist()
    assert all(a[1, -1] != b[1, 0] for a, b in zip(slices, slices[1:]))
    assert all(s.shape[1] <= SLICE_ROWS or len(set(s[1])) == 1 for s in slices)
    assert list(whole_leads(iter([]))) == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    random.Random(1).shuffle(chain)
    star = [(500, 500 + i) for i in range(1, 40)]
    edges = chain + star + [(7, 7), (9, 8), (8, 9), (9, 8)]
    got = {r.node: r.root for r in smallest_reachable(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    want = components({n for e in edges for n in e}, edges)
    assert got == {n: r for n, r in want.items() if n != r}


def test_near_copies_are_found_and_one_stays(spark):
    base = prose(400, 1)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 400, 100)]
    texts = [prose(300, 5), *near, base, prose(300, 6), None, "", base.upper()]
    docs = clashing(documents(spark, texts))
    got = {r.doc_id: r for r in near_duplicate_groups(spark, docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == components(prints, linked)
    assert {i: np.int64(r.fingerprint).astype(np.uint64) for i, r in got.items()} == prints
    kept = keep_one_of_each_group(spark, docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(prints, linked).values()))


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(spark, nothing).count() == keep_one_of_each_group(spark, nothing).count() == 0

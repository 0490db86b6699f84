"""Near duplicates by SimHash fingerprints, linked at a small Hamming distance.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the text's shingles have it set.  Fingerprints within the distance are found
by meeting in the middle: of two fingerprints that differ in ``d`` bits, each
reaches some value between them by changing about half of those bits.  So each
fingerprint emits its variants within half the distance, and equal variants
lead to the pair.

Emitting every variant as a row would multiply the table by thousands.  The
variants of the leading bits alone are shuffled; the task that receives a
value of the leading bits works out the variants of the other bits in memory,
as sorted arrays, a bounded number of rows at a time.  Fingerprints are made distinct first, so exact copies and
other documents with one fingerprint cost no more than a single one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import smallest_reachable
from tessera.session import table
from tessera.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints whose remaining variants are worked out together in one task.
SLICE_ROWS = 8192
#: Further leading bits by which a crowded value of the leading bits is split.
MORE_BITS = 6


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle; a null
    text or one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    ones = np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A column function from text (as binary) to its fingerprint, as a signed 64-bit integer."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(prints.view(np.int64))

    return simhash


def flip_masks(bits: int, most: int) -> list[np.ndarray]:
    """All masks with 0, 1, ... ``most`` of the lowest ``bits`` bits set, by their number of bits."""
    return [np.array([sum(1 << i for i in chosen) for chosen in combinations(range(bits), n)], dtype=np.uint64)
            for n in range(most + 1)]


def reach(prints: np.ndarray, distance: int) -> np.ndarray:
    """How many bits each fingerprint changes: half of ``distance``.

    An odd distance only separates an even number of set bits from an odd
    number, so the former take the smaller half and the latter the larger.
    """
    return distance // 2 + (distance % 2) * (np.bitwise_count(prints) % 2).astype(np.int64)


def link_slice(prints: np.ndarray, keys: np.ndarray, lead_bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that were sent to the same values of their leading bits.

    Returns two arrays of positions.  All fingerprints that meet in a variant
    within the distance of each other are connected through the one that
    changed the fewest bits, so a dense group gives few links, none missing.
    """
    low_bits = 64 - lead_bits
    masks = flip_masks(low_bits, (distance + 1) // 2)
    changed = np.bitwise_count((prints >> np.uint64(low_bits)) ^ keys).astype(np.int64)
    base = (keys << np.uint64(low_bits)) | (prints & np.uint64((1 << low_bits) - 1))
    left = reach(prints, distance) - changed
    variants, owners, flips = [], [], []
    for n, mask in enumerate(masks):
        able = np.flatnonzero(left >= n)
        variants.append((base[able, None] ^ mask).ravel())
        owners.append(np.repeat(able, len(mask)))
        flips.append(np.repeat(changed[able] + n, len(mask)))
    variants, owners, flips = map(np.concatenate, (variants, owners, flips))
    # Variants made by few changes decide which groups matter; the others only have to find them.
    near = flips <= distance // 2
    centres = np.unique(variants[near])
    met = np.flatnonzero(np.isin(variants, centres, kind="sort")) if len(centres) else np.empty(0, dtype=np.int64)
    met = met[np.lexsort((flips[met], variants[met]))]
    first = np.concatenate([[True], variants[met][1:] != variants[met][:-1]]) if len(met) else np.empty(0, dtype=bool)
    centre = met[np.flatnonzero(first)][np.cumsum(first) - 1] if len(met) else met
    a, b = owners[centre], owners[met]
    close = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
    return a[close], b[close]


def spanning_links(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one it is connected to by links ``a`` - ``b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def send_variants(sent: DataFrame, low_bits: int, bits: int, distance: int) -> DataFrame:
    """Send each row on to the variants of the next ``bits`` bits of its fingerprint.

    ``lead`` is a variant of all bits but the lowest ``low_bits``; ``left`` is
    how many bits the fingerprint may still change.
    """
    masks = flip_masks(bits, (distance + 1) // 2)
    within = F.array(*[F.array(*[F.lit(int(m)) for m in np.concatenate(masks[:n + 1])]) for n in range(len(masks))])
    following = F.shiftrightunsigned("fingerprint", low_bits - bits).bitwiseAND(F.lit((1 << bits) - 1))
    return sent.select("fingerprint", "lead", "left", F.explode(within[F.col("left")]).alias("mask")).select(
        "fingerprint", F.shiftleft("lead", bits).bitwiseOR(following.bitwiseXOR(F.col("mask"))).alias("lead"),
        (F.col("left") - F.bit_count("mask")).alias("left"))


def whole_leads(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Cut rows in the order of their leads into slices of whole leads, with at most ``SLICE_ROWS`` rows if they fit.

    A slice has the fingerprints as its first row and the leads as its second.
    """
    held = np.empty((2, 0), dtype=np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.hstack([held, batch[["fingerprint", "lead"]].to_numpy().T])
        ends = np.flatnonzero(np.diff(held[1])) + 1
        if batch is None:
            ends = np.append(ends, held.shape[1])
        at = 0
        while (batch is None or held.shape[1] - at > SLICE_ROWS) and len(ends := ends[ends > at]):
            stop = ends[max(0, np.searchsorted(ends, at + SLICE_ROWS, side="right") - 1)]
            yield held[:, at:stop].view(np.uint64)
            at = stop
        held = held[:, at:]


def lead_links(sent: DataFrame, lead_bits: int, distance: int) -> DataFrame:
    """Links among the fingerprints that were sent to one ``lead``."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for values, leads in whole_leads(batches):
            root = spanning_links(len(values), *link_slice(values, leads, lead_bits, distance))
            linked = np.flatnonzero(root != np.arange(len(values)))
            yield pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    return (sent.select("fingerprint", "lead").repartition("lead").sortWithinPartitions("lead")
            .mapInPandas(links, "a bigint, b bigint"))


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    The number of leading bits follows the number of fingerprints, so a value
    of them receives about ``slice_rows`` rows at any size.  Where many
    fingerprints resemble each other, a value receives more; its rows are sent
    on to the variants of further bits until no value has too many.  A
    variant of all 64 bits only has the few fingerprints that lie around it.
    """
    spark = prints.sparkSession
    total = prints.count()
    most = (distance + 1) // 2
    lead_bits = 4
    while lead_bits < 32 and total * sum(map(len, flip_masks(lead_bits, most))) > slice_rows << lead_bits:
        lead_bits += 1
    able = F.lit(distance // 2) + F.lit(distance % 2) * (F.bit_count("fingerprint") % 2)
    sent = send_variants(prints.select("fingerprint", F.lit(0).cast("bigint").alias("lead"), able.alias("left")),
                         64, lead_bits, distance)
    found = []
    while lead_bits < 64:
        crowded = materialize(spark, sent.groupBy("lead").agg(F.count("*").alias("rows"))
                              .filter(F.col("rows") > slice_rows).select("lead"), name="crowded-leads")
        if crowded.isEmpty():
            break
        found.append(lead_links(sent.join(crowded, "lead", "left_anti"), lead_bits, distance))
        more = min(MORE_BITS, 64 - lead_bits)
        sent = materialize(spark, send_variants(sent.join(crowded, "lead", "left_semi"), 64 - lead_bits, more,
                                                distance), name="sent-on")
        lead_bits += more
    return reduce(DataFrame.unionByName, found, lead_links(sent, lead_bits, distance))


def _grouped(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, row_hash: Column,
             shingle_words: int, distance: int) -> DataFrame:
    """Every document's id, row hash and fingerprint, its group's ``root`` and smallest id."""
    hashed = materialize(spark, docs.select(
        F.col(id_col).alias("id"), row_hash.alias("row_hash"),
        fingerprint(shingle_words)(F.col(text_col).cast("binary")).alias("fingerprint")), name="fingerprints")
    prints = materialize(spark, hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                         name="distinct-fingerprints")
    roots = smallest_reachable(spark, fingerprint_links(prints.select("fingerprint"), distance))
    grouped = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    # Written, so that the join can split a group that holds very many fingerprints.
    smallest = materialize(spark, grouped.groupBy("root").agg(F.min("first_id").alias("component_id")),
                           name="components")
    components = grouped.join(smallest, "root").select("fingerprint", "root", "component_id")
    return hashed.join(components, "fingerprint")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    The component is the smallest id that can be reached over links between
    fingerprints that differ in at most ``distance`` bits; documents without
    words link like any others.
    """
    return _grouped(spark, docs, id_col, text_col, F.lit(0), shingle_words, distance).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without their near duplicates: the row with the smallest id of each group stays.

    Rows with the same id are told apart by a hash of all their columns, and
    rows that are equal throughout stay once.  A row without an id only stays
    when its whole group has none.
    """
    row_hash = F.xxhash64(*docs.columns)
    kept = (_grouped(spark, docs, id_col, text_col, row_hash, shingle_words, distance).groupBy("root")
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_hash")).alias("kept"))
            .select(F.col("kept.id").alias("kept_id"), F.col("kept.row_hash").alias("kept_hash")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), row_hash.alias("row_hash"))
    return (rows.join(kept, F.expr("id <=> kept_id and row_hash = kept_hash"), "left_semi")
            .dropDuplicates(["id", "row_hash"]).select("row.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicate_groups(spark, table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")

"""Stretches of text that repeat themselves with a period, such as lists and pages stuck in a loop.

A run is a stretch of consecutive words in which words ``period`` apart are
the same, which holds its period at least twice and can't be extended.  Words
that agree with the one ``lag`` further on form a stretch of a diagonal.  A
run's stretch has a guaranteed length, so it holds a k-gram that starts at a
multiple of k, for a k that grows with the lag.  Those k-grams are looked up
among all k-grams of the document; every pair within the lags is a seed, and
seeds next to each other on one diagonal are one stretch, which is extended
once, at its two ends.  However repetitive a text is, this makes at most four
seeds a word for each doubling of the lag.

Documents are independent of each other.  Each task works on many documents at
once, as arrays of word numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fewest words of a run.
MIN_WORDS = 12
#: Words that a task works on together; a longer document is taken alone.
SLICE_WORDS = 1 << 18

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUNS_SQL = "array<struct<start: bigint, length: bigint, period: bigint>>"


def number(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Numbers for ``size`` places: equal where keys are equal, and a negative one where a key is missing or unique."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    groups = np.cumsum(np.append(True, keys[1:] != keys[:-1])[:len(keys)]) - 1
    again = np.bincount(groups)[groups] > 1 if len(keys) else groups
    grams = -1 - np.arange(size)
    grams[places[order[again]]] = groups[again]
    return grams


def join_grams(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Number the grams made of each ``a`` and the ``b`` that stands ``shift`` words further on."""
    places = np.flatnonzero((a[:-shift] >= 0) & (b[shift:] >= 0))
    return number(a[places] * len(b) + b[places + shift], places, len(a))


def seeds(grams: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at multiples of ``k`` and lags from ``low`` to below ``high`` at which the same k-gram stands again."""
    known = np.flatnonzero(grams >= 0)
    keys = grams * (len(grams) + high) + np.arange(len(grams))
    found = np.sort(keys[known])
    at = known[known % k == 0]
    first, last = np.searchsorted(found, keys[at] + low), np.searchsorted(found, keys[at] + high)
    count = last - first
    ends = np.cumsum(count)
    pairs = found[np.arange(ends[-1] if len(at) else 0) + np.repeat(first - ends + count, count)]
    return np.repeat(at, count), pairs - np.repeat(keys[at], count)


def agreement(levels: list[tuple[int, np.ndarray]], below: int, a: np.ndarray, b: np.ndarray,
              step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1).

    Fewer than ``below`` do.  ``levels`` are numbered k-grams, longest first
    and ending with the words.
    """
    length = np.zeros(len(a), dtype=np.int64)
    for k, grams in levels:
        times, below = (below - 1) // k, k
        for _ in range(times):
            x, y = (a + length, b + length) if step > 0 else (a - length - k, b - length - k)
            inside = (x >= 0) & (y < len(grams))
            same = inside.copy()
            same[inside] = grams[x[inside]] == grams[y[inside]]
            length += k * same
    return length


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs among numbered words, as rows of start, end and period, sorted by start, then period.

    ``longest`` is the number of words of the longest document.  Words of
    different documents have different numbers.
    """
    # The diagonal of a run has at least max(min_words - period, period) words.
    k = max(1, (min_words + 2) // 4)
    single = grams = number(words, np.arange(len(words)), len(words))
    for i in range(1, k):
        grams = join_grams(grams, single, i)
    levels = [(1, single)]
    found = []
    low = 1
    while 2 * low <= longest and (grams >= 0).any():
        first, lag = seeds(grams, k, low, 4 * k)
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        # Seeds that follow each other on a diagonal cover one stretch; only its ends are extended.
        new = np.ones(len(first), dtype=bool)
        new[1:] = (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + k)
        covered = first[np.append(new[1:], True)[:len(first)]] + k
        first, lag = first[new], lag[new]
        start = first - agreement(levels, k, first, first + lag, -1)
        end = covered + agreement(levels, k, covered, covered + lag, 1) + lag
        long = end - start >= np.maximum(min_words, 2 * lag)
        found.append(np.stack([start, end, lag], axis=1)[long])
        levels.insert(0, (k, grams))
        low, grams, k = 4 * k, join_grams(grams, grams, k), 2 * k
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    # A stretch also has the multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    keep = np.ones(len(runs), dtype=bool)
    keep[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def slice_runs(texts: list[list[bytes]], min_words: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each of some documents, given as lists of words, and their texts without the repetitions."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    flat = np.array([w for text in texts for w in (*text, None)], dtype=object)
    words = pd.factorize(flat)[0] + np.repeat(np.arange(len(texts)), sizes + 1) * (len(flat) + 1)
    ends = starts + sizes
    runs = find_runs(words, int(sizes.max()), min_words)
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[:-1] == 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    own = [runs[a:b] - [start, start, 0] for a, b, start in zip(bounds, bounds[1:], starts)]
    return own, [b" ".join(text if not len(r) else flat[a:b][kept[a:b]])
                 for text, r, a, b in zip(texts, own, starts, ends)]


def slices(texts: list[bytes | None]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Documents of similar length, at most ``SLICE_WORDS`` words together if they fit: their places and words."""
    places, held, size = [], [], 0
    for place in sorted(range(len(texts)), key=lambda i: len(texts[i] or b"")):
        words = (texts[place] or b"").split()
        if places and size + len(words) > SLICE_WORDS:
            yield places, held
            places, held, size = [], [], 0
        places.append(place)
        held.append(words)
        size += len(words) + 1
    if places:
        yield places, held


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``, the text in which each run keeps one period.

    Words are runs of characters other than ASCII white space and are numbered
    from 0.  ``runs`` are sorted by start, then period.  A word stays in
    ``collapsed`` unless some run holds it after that run's first period; the
    words that stay are joined by single spaces.  A null text has no words;
    rows with a null or repeated id are documents like any other.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, texts in slices(batch.column(1).to_pylist()):
                runs, collapsed = slice_runs(texts, min_words)
                rows = np.concatenate(runs)
                spans = pa.StructArray.from_arrays(
                    [rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2]], fields=list(RUNS.value_type))
                bounds = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places)), pa.ListArray.from_arrays(bounds, spans, type=RUNS),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        search, f"id {id_type}, runs {RUNS_SQL}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs with the greatest length, the one with the smallest start and then
    period is shown; ``exponent_milli`` says how often it holds its period, in
    thousandths.  A document without runs has nulls there.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The smallest of these is the longest run.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    rows = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("run.col1")
    return rows.select("doc_id", "n_runs", F.col("run.start").alias("start"), length.alias("length"),
                       F.col("run.period").alias("period"),
                       F.expr("1000 * -run.col1 div run.period").alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")

"""Count-based windows over a dense 1-based position ``seq``.

With window length ``L`` and slide ``S`` (``L >= S``), window ``k`` fires at
position ``k*S`` and holds positions ``max(1, k*S-L+1) .. k*S``; it fires only
when ``k*S <= N`` (N = number of positions), so early windows are short and a
trailing partial slide never fires.  A row at position ``p`` belongs to the
windows ``ceil(p/S) .. floor((p+L-1)/S)``, at most ``ceil(L/S)`` of them, so
assigning windows is a per-row ``explode`` with no ordering across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit(x) -> Column:
    return F.lit(x).cast("bigint")


def _capped(k: Column, slide: int, total: int | None) -> Column:
    return k if total is None else F.least(k, _lit(total // slide))


def window_ids(seq: Column, length: int, slide: int, total: int | None) -> Column:
    """Array of the windows holding position ``seq``.

    With ``total`` only fired windows are listed; with None every window
    that will hold the position (for streams whose length is not known yet).
    """
    if length < slide:
        raise ValueError("window length must be at least the slide")
    first = F.floor((seq + _lit(slide - 1)) / _lit(slide)).cast("bigint")
    last = _capped(F.floor((seq + _lit(length - 1)) / _lit(slide)).cast("bigint"), slide, total)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def assign_windows(df: DataFrame, seq: str, length: int, slide: int, total: int | None,
                   name: str = "window_id") -> DataFrame:
    """One row per (row, fired window holding it)."""
    return df.withColumn(name, F.explode(window_ids(F.col(seq), length, slide, total)))


def window_sum(df: DataFrame, seq: str, value: str, length: int, slide: int, total: int | None,
               out: str = "sum") -> DataFrame:
    """``window_id, out``: sum of ``value`` per fired window (null adds 0).

    Consecutive positions in one task share windows, so the map-side partial
    aggregate leaves about one row per window and task.
    """
    assigned = assign_windows(df, seq, length, slide, total)
    return assigned.groupBy("window_id").agg(
        F.sum(F.coalesce(F.col(value).cast("bigint"), F.lit(0))).cast("bigint").alias(out))


def window_collect(df: DataFrame, seq: str, key: str, value: str, length: int, slide: int,
                   total: int, out: str) -> DataFrame:
    """``window_id, key, out``: the key's values in each window, in position order.

    A group holds at most ``length`` rows, so collecting it is bounded.
    Null values are kept as null elements.
    """
    assigned = assign_windows(df, seq, length, slide, total)
    collected = assigned.groupBy("window_id", key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq).alias("p"), F.col(value).alias("v")))).alias("_c"))
    return collected.select("window_id", key, F.transform("_c", lambda s: s["v"]).alias(out))


def window_max(df: DataFrame, seq: str, key: str, value: str, length: int, slide: int,
               total: int, out: str) -> DataFrame:
    """``window_id, key, out``: the largest non-null value of the key per window."""
    assigned = assign_windows(df, seq, length, slide, total)
    return assigned.groupBy("window_id", key).agg(F.max(value).alias(out))


def span_window_counts(df: DataFrame, first: str, last: str, length: int, slide: int,
                       total: int | None) -> DataFrame:
    """Count positions per fired window when each row covers ``first..last``.

    Used when a row stands for a run of positions (such as the tokens of one
    sentence): the row is assigned to every window its run overlaps, with
    the size of the overlap, instead of exploding each position.
    """
    a, b = F.col(first), F.col(last)
    lo = F.floor((a + _lit(slide - 1)) / _lit(slide)).cast("bigint")
    hi = _capped(F.floor((b + _lit(length - 1)) / _lit(slide)).cast("bigint"), slide, total)
    spans = df.filter(b >= a).select(
        first, last,
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>")))
        .alias("window_id"))
    end = F.col("window_id") * _lit(slide)
    start = F.greatest(end - _lit(length - 1), _lit(1))
    overlap = F.least(b, end) - F.greatest(a, start) + _lit(1)
    return (spans.select("window_id", F.greatest(overlap, _lit(0)).alias("_k"))
            .groupBy("window_id").agg(F.sum("_k").cast("bigint").alias("tokens")))


def fired(df: DataFrame, slide: int, total: int, window_col: str = "window_id") -> DataFrame:
    """Keep the windows that have fired once the stream holds ``total`` positions."""
    return df.filter(F.col(window_col) * _lit(slide) <= _lit(total))

"""Equi-joins: shuffle joins and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def shuffle_join(left: DataFrame, right: DataFrame, key: str | list[str],
                 how: str = "inner") -> DataFrame:
    """Sort-merge join on ``key``; duplicate keys on both sides give every pair.

    Null keys never match.  Adaptive execution splits a skewed partition of
    either side of an inner join at run time.
    """
    return left.join(right.hint("shuffle_merge"), key, how)


def latest_per_key(df: DataFrame, key: str, order: list[str | Column],
                   columns: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest under ``order`` (nulls lowest).

    ``max_by`` aggregates partially in every task, so a key with many
    versions is reduced before the shuffle.
    """
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), order_key)
    return (df.groupBy(key).agg(best.alias("_best"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in columns]))


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``facts`` against a dimension with one row per key (left outer by default).

    Spark broadcasts the dimension when its size in bytes is below
    ``spark.sql.autoBroadcastJoinThreshold``, as known from its files or
    measured while the query runs, and shuffles both sides otherwise.
    With ``how="left"`` every fact row appears exactly once and misses keep
    nulls.
    """
    return facts.join(dim, key, how)

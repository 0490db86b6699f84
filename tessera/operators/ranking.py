"""Global and per-group ranking without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import positions


def global_rank(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "rank",
                scratch: str | None = None) -> DataFrame:
    """Add a 1-based position ``name`` of every row under the total ``order``.

    Computed in parallel (see :mod:`tessera.operators.sequence`); ties in
    ``order`` are numbered in an arbitrary but fixed way.
    """
    return positions(spark, df, order, name, scratch=scratch)[0]


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``; ties do not add rows.

    ``row_number() <= n`` is planned with a WindowGroupLimit before the
    shuffle, so each task forwards at most ``n`` rows per group and a hot
    group does not overload the task that ranks it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= n))


def top_one_per_group(df: DataFrame, keys: list[str], order_key: Column,
                      columns: list[str], largest: bool = True) -> DataFrame:
    """Exactly one row per group: the one with the greatest (or least) ``order_key``.

    ``order_key`` should be unique within a group (add a tie-break field to a
    struct).  ``max_by``/``min_by`` are ordinary aggregates with a map-side
    partial step, so each task sends one candidate per group.
    """
    pick = F.max_by if largest else F.min_by
    best = pick(F.struct(*[F.col(c) for c in columns]), order_key).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def position_in_group(spark: SparkSession, df: DataFrame, keys: list[str], order: list[Column],
                      name: str = "pos", scratch: str | None = None) -> DataFrame:
    """1-based position of each row within its group under ``order``.

    Uses :func:`global_rank` over (keys, order) and subtracts the group's first
    global rank, so a group holding a large share of the rows is spread over
    many tasks instead of being ranked by one.
    """
    ranked = global_rank(spark, df, [F.col(k).asc() for k in keys] + order, "_g", scratch)
    first = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    return (ranked.join(first, keys)
            .withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("bigint"))
            .drop("_g", "_g0"))

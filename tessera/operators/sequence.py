"""Arrival positions and running sums over a total order, computed in parallel.

A running total needs every earlier row.  Instead of a window without
``partitionBy`` (which runs in a single task), rows are range-sorted across
tasks, each task numbers and sums its own rows, and one small table of
per-task totals (one row per task) supplies each task's offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialize


@dataclass
class Ordered:
    """Rows tagged with their sort task (``_part``), in-task order (``_mid``) and in-task running sums (``_l_*``)."""

    frame: DataFrame
    rows: int


def add_up(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that replaces integer columns by their running sums over one task's rows.

    A sum beyond 64 bits is an error, never a wrapped value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(columns, 0)
        for batch in batches:
            arrays = dict(zip(batch.schema.names, batch.columns))
            for name in columns if batch.num_rows else []:
                arrays[name] = pc.cumulative_sum_checked(arrays[name], start=pa.scalar(totals[name], pa.int64()))
                totals[name] = arrays[name][-1].as_py()
            yield pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))
    return run


def order_rows(spark: SparkSession, df: DataFrame, order: list[Column],
               scratch: str | None = None, sums: dict[str, str] | None = None) -> Ordered:
    """Range-sort ``df`` and tag each row with its task, in-task position and in-task running sums.

    A per-row id is the last sort key, so rows that are equal under
    ``order`` (such as many redelivered copies of one message) are still
    spread over several range partitions.  Sums are added up while the sorted
    rows pass by, so they need no further shuffle.  The tagged rows are
    written to ``scratch`` (a new work folder when None) so later passes read
    one fixed order and a lost executor re-reads files instead of re-sorting.
    """
    tie = df.select("*", F.monotonically_increasing_id().alias("_tie"))
    tagged = tie.orderBy(*order, F.col("_tie").asc()).drop("_tie").select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.coalesce(F.col(src).cast("bigint"), F.lit(0)).cast("bigint").alias(f"_l_{out}")
          for out, src in (sums or {}).items()])
    if sums:
        tagged = tagged.mapInArrow(add_up([f"_l_{out}" for out in sums]), tagged.schema)
    tagged = materialize(spark, tagged, scratch, "ordered")
    return Ordered(tagged, tagged.count())


def with_running(ordered: Ordered, seq: str = "seq",
                 sums: dict[str, str] | None = None,
                 prior_max: dict[str, str] | None = None) -> DataFrame:
    """Add the 1-based position ``seq``, running sums and earlier maxima.

    ``sums`` are those that the rows were ordered with.  They map output to
    input columns; a null input adds 0.  Sums are exact BIGINT; with ANSI mode
    an overflow is an error, never a wrapped value.  ``prior_max`` maps output
    to input columns and gives the largest input among strictly earlier rows
    (null for the first row).
    """
    sums = sums or {}
    prior_max = prior_max or {}
    df = ordered.frame
    local = df
    if prior_max:
        before_row = (Window.partitionBy("_part").orderBy("_mid")
                      .rowsBetween(Window.unboundedPreceding, -1))
        local = df.select("*", *[F.max(src).over(before_row).alias(f"_m_{out}") for out, src in prior_max.items()])
    per_part = df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"),
        *[F.max_by(f"_l_{out}", "_mid").alias(f"_t_{out}") for out in sums],
        *[F.max(src).alias(f"_x_{out}") for out, src in prior_max.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums],
        *[F.max(f"_x_{out}").over(before).alias(f"_p_{out}") for out in prior_max])
    joined = local.join(F.broadcast(offsets), "_part")
    out_cols = [(F.col("_mid") - F.col("_first") + F.col("_o_n") + 1).cast("bigint").alias(seq)]
    out_cols += [(F.col(f"_l_{out}") + F.col(f"_o_{out}")).cast("bigint").alias(out) for out in sums]
    out_cols += [F.greatest(F.col(f"_m_{out}"), F.col(f"_p_{out}")).alias(out) for out in prior_max]
    tags = {"_part", "_mid", *[f"_l_{out}" for out in sums]}
    return joined.select(*[c for c in df.columns if c not in tags], *out_cols, "_part", "_mid")


def drop_tags(df: DataFrame) -> DataFrame:
    return df.drop("_part", "_mid")


def positions(spark: SparkSession, df: DataFrame, order: list[Column], seq: str = "seq",
              sums: dict[str, str] | None = None, scratch: str | None = None,
              prior_max: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """Rows of ``df`` with 1-based positions (and running sums) under ``order``.

    Returns the frame and the total row count.  Rows equal under ``order``
    take consecutive positions in an arbitrary fixed order.
    """
    ordered = order_rows(spark, df, order, scratch, sums)
    return drop_tags(with_running(ordered, seq, sums, prior_max)), ordered.rows


def running_sum_per_key(spark: SparkSession, df: DataFrame, keys: list[str], order: str,
                        value: str, out: str, scratch: str | None = None) -> DataFrame:
    """Running sum of ``value`` within each key group, in ``order``.

    Computed as one global running sum over the (keys, order) sort minus the
    sum before the group's first row, so a group with a large share of the
    rows is summed by many tasks rather than one.
    """
    cum, _ = positions(spark, df, [F.col(k).asc() for k in keys] + [F.col(order).asc()],
                       "_seq", {"_cum": value}, scratch)
    start = cum.withColumn("_start", F.col("_cum") - F.coalesce(F.col(value).cast("bigint"), F.lit(0)))
    base = start.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.min_by("_start", "_seq").alias("_base"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return (start.join(base, same)
            .withColumn(out, (F.col("_cum") - F.col("_base")).cast("bigint"))
            .drop("_seq", "_cum", "_start", "_base", *[f"_key_{k}" for k in keys]))

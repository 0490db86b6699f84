"""Arrival positions across micro-batches.

Count windows and running sums need each row's position in the whole
stream.  ``sequenced_sink`` numbers every micro-batch in parallel (see
:mod:`tessera.operators.sequence`) and shifts it by a carry: the number of
rows and the running totals of all earlier batches.  The carry is one row
per batch, written to ``<out>/carry/batch_id=<id>``; a replayed batch reads
the carry of the batches before it again and overwrites its own outputs, so
replays and restarts give the same positions.  Batches must come in order
(for a file source: files land in order); a batch that starts before the end
of an earlier one is an error, since its rows would get wrong positions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sequence import positions
from tessera.session import path_exists
from tessera.streaming.sinks import write_batch


def previous_carry(spark: SparkSession, carry_path: str, batch_id: int,
                   sums: list[str]) -> dict[str, int | None]:
    """Rows, running totals and ``latest`` order value after the last batch before ``batch_id``.

    Without such a batch the numbers are 0 and ``latest`` is None.
    """
    empty = {"rows": 0, "latest": None, **{s: 0 for s in sums}}
    if not path_exists(carry_path):
        return empty
    carry = spark.read.parquet(carry_path)
    row = (carry.filter(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc())
           .limit(1).collect())
    if not row:
        return empty
    return {k: row[0][k] for k in empty}


def sequenced_sink(out: str, order_col: str, handle: Callable[[DataFrame, int, dict], dict | None],
                   sums: dict[str, str] | None = None, extra: list[str] | None = None,
                   prior_max: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function giving rows stream-wide positions and running sums in the order of an integer column.

    ``handle(rows, batch_id, carry)`` receives the batch with ``seq`` (1-based
    over the whole stream) and the running sums ``{output: input}``, plus
    the carry of earlier batches (``rows``, the sums' totals and the
    ``extra`` totals).  It may return ``{name: batch_total}`` for the
    ``extra`` names, which are added to the carry for later batches.
    ``prior_max`` maps output to input columns and gives the largest input
    among the earlier rows of the same batch.
    """
    sums = sums or {}
    extra = extra or []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry = previous_carry(spark, f"{out}/carry", batch_id, list(sums) + extra)
        scratch = f"{out}/scratch/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"
        rows, n = positions(spark, batch, [F.col(order_col).asc()], "seq", sums, scratch, prior_max)
        first, latest, *totals = rows.agg(F.min(order_col), F.max(order_col), *[
            F.coalesce(F.sum(F.col(src).cast("bigint")), F.lit(0)) for src in sums.values()]).first()
        if None not in (first, carry["latest"]) and first < carry["latest"]:
            raise ValueError(f"batch {batch_id} starts at {order_col} {first}, but {carry['latest']} came before it")
        shifted = rows.withColumn("seq", F.col("seq") + F.lit(carry["rows"]))
        for name in sums:
            shifted = shifted.withColumn(name, F.col(name) + F.lit(carry[name]))
        added = handle(shifted, batch_id, carry) or {}
        new = {"rows": carry["rows"] + n, "latest": carry["latest"] if latest is None else latest,
               **{name: carry[name] + total for name, total in zip(sums, totals)},
               **{name: carry[name] + int(added.get(name) or 0) for name in extra}}
        write_batch(spark.createDataFrame([tuple(new.values())],
                                          ", ".join(f"{k} bigint" for k in new)), f"{out}/carry", batch_id)
    return sink

"""Replay-safe keyed sinks built on ``foreachBatch``.

``foreachBatch`` delivers each micro-batch at least once: after a failure a
batch can be delivered again with the same id and the same rows.  Every
sink here writes each attempt at a batch to a folder of its own, which readers
do not see, and publishes it by renaming that folder to
``<path>/batch_id=<id>``.  A batch whose folder exists was published whole, so
a replay is skipped; what a failed attempt left behind is never read.  This
needs a file system that renames a folder in one step, as HDFS and local disks
do.  Readers fold the batch folders into the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import path_exists
from tessera.sources.tables import publish


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch to ``path/batch_id=<id>`` unless it is there already.

    Returns False for a replayed batch that was skipped.
    """
    return publish(df.sparkSession, df, path, f"batch_id={batch_id}", partition_by)


def _all_batches(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _snapshot_path(path: str) -> str:
    return f"{path}-snapshots"


def _batches(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Batch rows, starting from the latest compacted snapshot when there is one.

    A snapshot taken up to batch ``n`` stands in for batches ``0..n`` and
    reads as batch ``n``; only later batch folders are read next to it.
    """
    batches = _all_batches(spark, path, schema)
    if not path_exists(_snapshot_path(path)):
        return batches
    snaps = spark.read.parquet(_snapshot_path(path))
    upto = snaps.agg(F.max("upto")).first()[0]
    snap = snaps.filter(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto))
    return snap.unionByName(batches.filter(F.col("batch_id") > upto), allowMissingColumns=True)


def compact(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]) -> int:
    """Write the batches of ``path`` so far, put together by ``fold``, as a snapshot.

    The last batch to cover is settled first, and only batches up to it are
    folded, so one that lands meanwhile is neither lost nor counted twice.
    ``fold`` must keep what later folds need, as :func:`fold_counters`,
    :func:`fold_latest` and :func:`fold_documents` do.  Batch folders are left
    in place.  Returns the batch id covered.
    """
    upto = int(_all_batches(spark, path, None).agg(F.max("batch_id")).first()[0])
    covered = _batches(spark, path, None).filter(F.col("batch_id") <= upto)
    publish(spark, fold(covered).drop("batch_id"), _snapshot_path(path), f"upto={upto}")
    return upto


def counter_sink(path: str, key: list[str], counters: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's counter deltas per key.

    Each batch is reduced to one delta row per key before it is written.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])
        write_batch(deltas, path, batch_id)
    return sink


def fold_counters(rows: DataFrame, key: list[str], counters: list[str]) -> DataFrame:
    """Per key, the sums of all counters."""
    return rows.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])


def read_counters(spark: SparkSession, path: str, key: list[str], counters: list[str],
                  schema: StructType | None = None) -> DataFrame:
    """The counter table: per key, the sum of every batch's deltas."""
    return fold_counters(_batches(spark, path, schema), key, counters)


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows.

    The latest batch's value of a key replaces earlier values when read
    with :func:`read_latest`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return sink


def _greatest(rows: DataFrame, key: list[str], columns: list[str], order: list[str]) -> DataFrame:
    """Per key, ``columns`` of the row that is greatest under ``order``."""
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in columns])


def fold_latest(rows: DataFrame, key: list[str], values: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key the row of the latest batch (then greatest ``order``), with its ``order`` columns."""
    extra = [c for c in order or [] if c not in values]
    return _greatest(rows, key, [*values, *extra], ["batch_id", *(order or [])])


def read_latest(spark: SparkSession, path: str, key: list[str], values: list[str],
                order: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Per key the row of the latest batch (then greatest ``order``), as stored values."""
    return fold_latest(_batches(spark, path, schema), key, values, order).select(*key, *values)


def document_sink(path: str, key: list[str], order: str,
                  route: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores documents routed by ``route`` columns.

    Within a batch only the document with the greatest ``order`` per ``key``
    is kept; batches are written partitioned by the routing columns.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        cols = [c for c in batch.columns if c not in key]
        latest = (batch.groupBy(*key)
                  .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_d"))
                  .select(*key, *[F.col(f"_d.{c}").alias(c) for c in cols]))
        write_batch(latest, path, batch_id, route)
    return sink


def fold_documents(rows: DataFrame, key: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key the document with the greatest ``order``, which is kept next to it."""
    return _greatest(rows, key, [*columns, *([] if order in columns else [order])], [order])


def read_documents(spark: SparkSession, path: str, key: list[str], order: str,
                   columns: list[str]) -> DataFrame:
    """Current documents: per key the one with the greatest ``order`` over all batches."""
    return fold_documents(_batches(spark, path, None), key, order, columns).select(*key, *columns)


def tap_sink(path: str, label: str, show_rows: int = 20,
             show: Callable[[str], None] = print) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that shows a bounded sample and passes rows on.

    At most ``show_rows`` rows of each batch reach the driver for display;
    every row is written on unchanged, with ``label`` in front.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.select(F.lit(label).alias("label"), *batch.columns)
        for row in labelled.limit(show_rows).collect():
            show(f"[{label} batch {batch_id}] {row}")
        write_batch(labelled, path, batch_id)
    return sink

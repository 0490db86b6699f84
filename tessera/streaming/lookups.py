"""Lookup tables that change while streams read them.

A table is a log of changes: every change adds a version, split into buckets by
the hash of the key.  A micro-batch looks up the newest version, and reads only
the buckets that its keys fall into.  Which version it saw is stored with its
results, so a replayed batch gets the same answers again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists
from tessera.sources.tables import newest_version, publish_version
from tessera.streaming.sinks import write_batch

BUCKETS = 64


def bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def add_rows(rows: DataFrame, path: str, key: str) -> int:
    """Store ``rows`` as the next version of the table in ``path``; returns its number."""
    return publish_version(rows.sparkSession, rows.withColumn("bucket", bucket(key)).repartition("bucket"), path,
                           ["bucket"])


def version_for(spark: SparkSession, path: str, out: str, batch_id: int) -> int:
    """The version that a micro-batch looks up: the newest one when it first ran."""
    pinned = f"{out}/versions/batch_id={batch_id}"
    if not path_exists(pinned):
        newest = newest_version(spark, path)
        write_batch(spark.createDataFrame([(newest,)], "version int"), f"{out}/versions", batch_id)
    return spark.read.parquet(pinned).first()[0]


def rows_for(batch: DataFrame, path: str, key: str, version: int) -> DataFrame:
    """Stored rows up to ``version`` from all buckets that hold keys of ``batch``, with their ``version``."""
    needed = [row[0] for row in batch.select(bucket(key)).distinct().collect()]
    stored = batch.sparkSession.read.parquet(path)
    return stored.filter((F.col("version") <= version) & F.col("bucket").isin(needed)).drop("bucket")

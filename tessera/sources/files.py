"""Folders of files: named text files, listings and small-file archives."""

from __future__ import annotations

import uuid
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import qualified


def write_named_text_files(df: DataFrame, folder: str, name_col: str, line_col: str,
                           order_col: str, partitions: int | None = None) -> None:
    """Write each group of ``name_col`` as one UTF-8 text file ``folder/<name>``.

    Lines are written in ``order_col`` order, each followed by a newline; a
    null line is written as an empty line.  Rows are shuffled by file name so
    one task writes each file completely; files are written through
    ``pyarrow.fs`` so ``folder`` may be on a local, HDFS or object-store file
    system.  A file gets its name once it is complete, so one that a failed or
    repeated task left behind is never taken for it.
    """
    target = qualified(df.sparkSession, folder)

    def write_partition(rows):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(target)
        filesystem.create_dir(base, recursive=True)
        for name, lines in groupby(rows, itemgetter(0)):
            unfinished = f"{base}/_{name}-{uuid.uuid4().hex[:12]}"
            with filesystem.open_output_stream(unfinished, compression=None) as out:
                for row in lines:
                    out.write(((row[1] or "") + "\n").encode("utf-8"))
            filesystem.move(unfinished, f"{base}/{name}")

    shuffled = df.select(F.col(name_col), F.col(line_col), F.col(order_col))
    shuffled = (shuffled.repartition(partitions, name_col) if partitions
                else shuffled.repartition(name_col))
    shuffled.sortWithinPartitions(name_col, order_col).select(name_col, line_col) \
        .foreachPartition(write_partition)


def _plain_path(path):
    """Drop a ``file:`` scheme so listings and scans name files the same way."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def file_listing(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """``path, file_name, size`` (and ``content``) of every file below ``root``.

    The listing is Spark's own (parallel for large trees) and the scan reads
    file contents only when ``with_content`` is set.  Spark's file scans skip
    zero-byte files, so those are taken from the reader's file index and get
    size 0 and empty content.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    scanned = reader.load(root)
    cols = [_plain_path(F.col("path")).alias("path"), F.col("length").alias("size")]
    if with_content:
        cols.append(F.col("content"))
    found = scanned.select(*cols)
    # The index gives names as URIs, the scan as they are.
    all_paths = spark.createDataFrame([(unquote(p),) for p in scanned.inputFiles()], "path string")
    all_paths = all_paths.select(_plain_path(F.col("path")).alias("path"))
    merged = all_paths.join(found, "path", "left")
    out = [F.col("path"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
           F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size")]
    if with_content:
        out.append(F.coalesce(F.col("content"), F.lit(b"").cast("binary")).alias("content"))
    return merged.select(*out)


def direct_children(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Like :func:`file_listing` but only the files directly inside ``folder``."""
    listing = file_listing(spark, folder, with_content)
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return listing.filter(parent == _plain_path(F.lit(qualified(spark, folder))))

"""Compressed text: gzip, Hadoop-framed Snappy and lzop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hadoop codec names or classes per format, and the magic bytes (hex) that
# start every file of that format.  Hadoop-framed Snappy has no magic bytes.
GZIP = "gzip"
SNAPPY = "snappy"
LZOP = "io.airlift.compress.lzo.LzopCodec"
GZIP_MAGIC = "1F8B"
LZOP_MAGIC = "894C5A4F000D0A1A0A"
EXTENSIONS = {GZIP: ".gz", SNAPPY: ".snappy", LZOP: ".lzo"}


def write_compressed_text(df: DataFrame, column: str, path: str, codec: str) -> None:
    """Write ``column`` as text lines compressed with ``codec`` (replaces ``path``)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists") \
        .option("compression", codec).text(path)


def read_compressed_text(spark: SparkSession, path: str, codec: str) -> DataFrame:
    """Read text lines through ``codec``.

    The codec is named in ``io.compression.codecs`` so files are decoded by
    extension even when the codec is not registered by default (lzop);
    without it, compressed bytes would come back as rows.
    """
    reader = spark.read.option("lineSep", "\n")
    if codec == LZOP:
        reader = reader.option("io.compression.codecs", LZOP)
    return reader.text(path)


def file_headers(spark: SparkSession, path: str, n_bytes: int) -> DataFrame:
    """``path, head``: the first ``n_bytes`` (hex) of every data file below ``path``.

    File names come from Spark's listing of the folder; each task then opens
    its share of the files and reads only their first bytes, so checking a
    large output costs one small read per file.
    """
    names = [p for p in spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .option("recursiveFileLookup", "true").load(path).inputFiles()]
    files = spark.createDataFrame([(p,) for p in names], "path string")

    def heads(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        for batch in batches:
            out = []
            for p in batch["path"]:
                uri = p if "://" in p else f"file://{p.replace('file:', '', 1)}"
                filesystem, inner = pafs.FileSystem.from_uri(uri)
                with filesystem.open_input_stream(inner, compression=None) as fh:
                    out.append(fh.read(n_bytes).hex().upper())
            yield pd.DataFrame({"path": batch["path"], "head": out})

    return files.mapInPandas(heads, "path string, head string")


def check_format(spark: SparkSession, path: str, codec: str) -> int:
    """Number of written data files that do not look like ``codec`` output.

    gzip and lzop files must start with their magic bytes; every format's
    files must carry the codec's file extension.
    """
    ext = EXTENSIONS.get(codec, "")
    magic = {GZIP: GZIP_MAGIC, LZOP: LZOP_MAGIC}.get(codec, "")
    heads = file_headers(spark, path, max(len(magic) // 2, 1))
    bad = ~F.col("path").endswith(ext)
    if magic:
        bad = bad | (F.col("head") != F.lit(magic))
    return heads.filter(bad).count()

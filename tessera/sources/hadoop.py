"""SequenceFile and MapFile archives.

Spark has no DataFrame source for these Hadoop formats, so rows cross into
RDDs of Python pairs at this boundary only; everything before and after is
DataFrame work.  Keys and values are converted to Hadoop writables by
Spark (str -> Text, int -> IntWritable or LongWritable, bytes ->
BytesWritable, None -> NullWritable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQ_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
MAP_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat"
TEXT = "org.apache.hadoop.io.Text"
NULL = "org.apache.hadoop.io.NullWritable"
INT = "org.apache.hadoop.io.IntWritable"
LONG = "org.apache.hadoop.io.LongWritable"
BYTES = "org.apache.hadoop.io.BytesWritable"
GZIP = "org.apache.hadoop.io.compress.GzipCodec"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"

INT32_MAX = 2**31 - 1
INT32_MIN = -(2**31)


def _compression(kind: str, codec: str) -> dict[str, str]:
    return {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.type": kind,
        "mapreduce.output.fileoutputformat.compress.codec": codec,
    }


def write_sequence_values(df: DataFrame, column: str, path: str,
                          compression: str = "BLOCK", codec: str = DEFAULT_CODEC) -> None:
    """Write ``column`` as SequenceFile records with no key and a Text value.

    A null value is written as the empty string.
    """
    pairs = df.select(F.coalesce(F.col(column), F.lit(""))).rdd.map(lambda r: (None, r[0]))
    pairs.saveAsNewAPIHadoopFile(path, SEQ_OUTPUT, NULL, TEXT, conf=_compression(compression, codec))


def write_sequence_pairs(df: DataFrame, key: str, value: str, path: str,
                         compression: str = "RECORD", codec: str = GZIP) -> None:
    """Write integer ``key`` and text ``value`` as SequenceFile pairs.

    Spark converts a Python integer to IntWritable when it fits 32 bits and
    to LongWritable otherwise, and one file holds one key class.  So keys
    that fit are written below ``path/int`` and the others below
    ``path/long``; a reader takes each file's classes from its header.  A
    null value is written as the empty string.
    """
    conf = _compression(compression, codec)
    base = df.select(F.col(key).alias("k"), F.coalesce(F.col(value), F.lit("")).alias("v"))
    fits = F.col("k").between(INT32_MIN, INT32_MAX)
    small = base.filter(fits).rdd.map(lambda r: (int(r[0]), r[1]))
    small.saveAsNewAPIHadoopFile(f"{path}/int", SEQ_OUTPUT, INT, TEXT, conf=conf)
    if base.filter(~fits).limit(1).count() > 0:
        large = base.filter(~fits).rdd.map(lambda r: (int(r[0]), r[1]))
        large.saveAsNewAPIHadoopFile(f"{path}/long", SEQ_OUTPUT, LONG, TEXT, conf=conf)


def read_sequence(spark: SparkSession, path: str, key_type: str = "string",
                  value_type: str = "string") -> DataFrame:
    """Read SequenceFile records as ``key, value``; classes come from each file's header."""
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, f"key {key_type}, value {value_type}")


def write_map_files(df: DataFrame, key: str, value: str, path: str,
                    partitions: int | None = None) -> None:
    """Write (key, value) text pairs as MapFiles, keys ascending within each file.

    Rows are range-partitioned by key and sorted within each partition, so
    every output folder holds a ``data`` file sorted by key and its
    ``index``; duplicate keys are kept.  Keys compare as code points, which is
    the byte order of their UTF-8 text.
    """
    pairs = df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"))
    ranges = pairs.repartitionByRange(partitions, "k") if partitions else pairs.repartitionByRange("k")
    ranges.sortWithinPartitions("k").rdd.map(tuple).saveAsNewAPIHadoopFile(path, MAP_OUTPUT, TEXT, TEXT)


def write_file_archive(files: DataFrame, path: str) -> None:
    """Write ``path, content`` rows as a SequenceFile of (Text path, BytesWritable content)."""
    pairs = files.select("path", "content").rdd.map(lambda r: (r[0], bytes(r[1])))
    pairs.saveAsNewAPIHadoopFile(path, SEQ_OUTPUT, TEXT, BYTES,
                                 conf=_compression("BLOCK", DEFAULT_CODEC))

"""Message topics: JSON messages in, keyed JSON messages out.

In deployment a topic is Kafka (``fmt="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` / ``topic`` options); without a
broker a topic is a folder of ``(key, value)`` files, read and written with
the same code and the same exactly-once checkpointing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

TOPIC_SCHEMA = "key string, value string"


def topic_source(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                 options: dict[str, str] | None = None, max_per_batch: int | None = None) -> DataFrame:
    """Stream a topic as ``key, value`` strings (plus the source's other columns)."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
        raw = reader.load()
        return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")
    if max_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_per_batch)
    return reader.schema(TOPIC_SCHEMA).load(path)


def as_messages(df: DataFrame, key: str | None, columns: list[str]) -> DataFrame:
    """Rows as ``key, value`` messages: ``value`` is the JSON object of ``columns``.

    ``key`` may name a column (for example a primary key) or be None for
    unkeyed messages.
    """
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.to_json(F.struct(*columns)).alias("value"))


def topic_sink(messages: DataFrame, fmt: str = "parquet", path: str | None = None,
               options: dict[str, str] | None = None) -> DataStreamWriter:
    """A stream writer publishing ``key, value`` messages to a topic."""
    writer = messages.writeStream.format(fmt).options(**(options or {}))
    if path:
        writer = writer.option("path", path)
    return writer

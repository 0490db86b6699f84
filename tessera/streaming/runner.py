"""Stream sources and a runner that processes everything available, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.session import is_folder


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``folder/name.parquet`` as it lands.

    The table is a folder of files or a single file.  A single file can't be
    streamed by its path, so the file source watches ``folder`` then and picks
    the file by its name.  ``max_files`` bounds the files taken per micro-batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, max_files: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Stream every file that lands in ``path`` (one micro-batch per ``max_files``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


_SHUFFLE = "spark.sql.shuffle.partitions"


def run_available(writer: DataStreamWriter, checkpoint: str,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Process all data available now in one or more micro-batches, then stop.

    Progress and state live in ``checkpoint``; running the same writer again
    with the same checkpoint resumes after the last committed batch.

    Streaming state is split into ``state_partitions`` parts (default: the
    cluster's parallelism, one part per core).  The number is fixed in the
    checkpoint when the query first starts; the session's own shuffle
    setting is restored as soon as the query has started.
    """
    spark = SparkSession.getActiveSession()
    parts = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get(_SHUFFLE)
    spark.conf.set(_SHUFFLE, str(parts))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_SHUFFLE, previous)
    query.awaitTermination()
    return query

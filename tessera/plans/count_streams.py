"""Count windows over streams: every few rows, the last rows together.

A window fires once, in the micro-batch that brings its last row.  Rows that
later windows still need, fewer than a window holds, are kept from one
micro-batch to the next.  Fired windows are rows with a number of their own, so
they can feed further windows within the same micro-batch.

What a micro-batch fires and keeps is stored under its id.  A replayed batch
finds what it stored before and goes on from there, so a stop between two steps
neither loses nor repeats a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.countwindows import window_collect, window_max, window_sum
from tessera.session import path_exists, work_dir
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sequenced import sequenced_sink
from tessera.streaming.sinks import write_batch

#: Windows of rows numbered ``seq``, given the number of rows so far.
Windows = Callable[[DataFrame, int], DataFrame]


def fire_windows(rows: DataFrame, before: int, now: int, length: int, slide: int, windows: Windows, out: str,
                 batch_id: int) -> DataFrame:
    """Store and return the windows that end among the rows ``before + 1`` to ``now`` of a stream.

    ``rows`` are these rows, numbered ``seq``.  Those that windows still open
    will need are stored next to the windows.
    """
    spark = rows.sparkSession
    kept = f"{out}/kept/batch_id={batch_id - 1}"
    if path_exists(kept):
        rows = spark.read.parquet(kept).unionByName(rows)
    fired = windows(rows, now).filter(F.col("window_id") > before // slide)
    write_batch(fired, f"{out}/windows", batch_id)
    next_start = (now // slide + 1) * slide - length + 1
    write_batch(rows.filter(F.col("seq") >= next_start), f"{out}/kept", batch_id)
    return spark.read.parquet(f"{out}/windows/batch_id={batch_id}")


def count_window_stream(stream: DataFrame, order: str, length: int, slide: int, windows: Windows, out: str,
                        then: Callable[[DataFrame, int, int, int], None] | None = None) -> DataFrame:
    """All windows that a stream has fired so far, stored in ``out``.

    Rows are numbered in the order of the integer column ``order``, in which
    micro-batches must arrive.  ``then`` receives the windows that each batch
    fires, the numbers of windows fired before and after it, and its id.
    """
    def handle(rows: DataFrame, batch_id: int, carry: dict) -> None:
        before = carry["rows"]
        now = rows.agg(F.coalesce(F.max("seq"), F.lit(before))).first()[0]
        fired = fire_windows(rows, before, now, length, slide, windows, out, batch_id)
        if then:
            then(fired, before // slide, now // slide, batch_id)

    run_available(stream.writeStream.foreachBatch(sequenced_sink(out, order, handle)), f"{out}/checkpoint")
    return stream.sparkSession.read.parquet(f"{out}/windows").drop("batch_id")


def collect_stream(quotes: DataFrame, out: str, length: int = 6, slide: int = 3) -> DataFrame:
    """Per window and symbol, the prices in arrival order."""
    return count_window_stream(
        quotes.select("quote_id", "symbol", "price"), "quote_id", length, slide,
        lambda rows, now: window_collect(rows, "seq", "symbol", "price", length, slide, now, "prices"), out)


def quote_window_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3 ticks, the prices of each symbol among the last 6, from the tick stream."""
    return collect_stream(table_stream(spark, data_dir, "quotes"), work_dir(spark, "quote-window-collect"))


def max_stream(quotes: DataFrame, out: str, length: int = 6, slide: int = 3) -> DataFrame:
    """Per window and symbol, the highest price."""
    return count_window_stream(
        quotes.select("quote_id", "symbol", "price"), "quote_id", length, slide,
        lambda rows, now: window_max(rows, "seq", "symbol", "price", length, slide, now, "max_price"), out)


def quote_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3 ticks, the highest price of each symbol among the last 6, from the tick stream."""
    return max_stream(table_stream(spark, data_dir, "quotes"), work_dir(spark, "quote-window-max"))


def time_bucket_stream(numbers: DataFrame, out: str, length: int = 10, bucket_ms: int = 10_000) -> DataFrame:
    """Per run of ``length`` rows and time bucket, the values in arrival order."""
    rows = numbers.select("msg_id", "value", F.floor(F.unix_millis("ts") / F.lit(bucket_ms)).cast("bigint").alias(
        "bucket"))
    return count_window_stream(
        rows, "msg_id", length, length,
        lambda rows, now: window_collect(rows, "seq", "bucket", "value", length, length, now, "vals"), out)


def count_window_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of 10 rows of the integer stream, split by the 10 seconds that the rows fall in."""
    return time_bucket_stream(table_stream(spark, data_dir, "number_stream"), work_dir(spark, "time-buckets"))


def sliding_sum_stream(numbers: DataFrame, out: str, length: int = 30, slide: int = 10, then=None) -> DataFrame:
    """The sum of the last ``length`` values, every ``slide`` values."""
    return count_window_stream(
        numbers.select("msg_id", "value"), "msg_id", length, slide,
        lambda rows, now: window_sum(rows, "seq", "value", length, slide, now), out, then)


def count_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum of the last 30 values of the integer stream, every 10 values."""
    return sliding_sum_stream(table_stream(spark, data_dir, "number_stream"), work_dir(spark, "sliding-sums"))


def mean_of_sums_stream(numbers: DataFrame, out: str, sums: int = 3) -> DataFrame:
    """The truncated mean of every ``sums`` sliding sums; both steps run in one stream."""
    def average(rows: DataFrame, now: int) -> DataFrame:
        total = window_sum(rows, "seq", "sum", sums, sums, now, "total")
        return total.select("window_id", F.expr(f"total div {sums}").cast("bigint").alias("avg"))

    def then(fired: DataFrame, before: int, now: int, batch_id: int) -> None:
        rows = fired.select(F.col("window_id").alias("seq"), "sum")
        fire_windows(rows, before, now, sums, sums, average, f"{out}/means", batch_id)

    sliding_sum_stream(numbers, f"{out}/sums", then=then)
    return numbers.sparkSession.read.parquet(f"{out}/means/windows").drop("batch_id")


def count_tumbling_avg_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncated mean of every three sliding sums of the integer stream."""
    return mean_of_sums_stream(table_stream(spark, data_dir, "number_stream"), work_dir(spark, "mean-of-sums"))

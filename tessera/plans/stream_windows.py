"""Streaming forms of the count-window, running-sum and time-window jobs.

Each job reads its table as a stream and keeps its progress in a checkpoint
and in replay-safe tables, so a stopped job continues where it left off and
gives the same final result for any split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import single_space_tokens, whitespace_tokens
from tessera.operators.countwindows import fired, span_window_counts, window_sum
from tessera.operators.sequence import positions, running_sum_per_key
from tessera.session import work_dir
from tessera.sources.tables import report_counters
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sequenced import previous_carry, sequenced_sink
from tessera.streaming.sinks import counter_sink, read_counters, write_batch

_NO_BATCH = 2**62


def _stream_length(spark: SparkSession, out: str, sums: list[str] | None = None) -> dict[str, int]:
    return previous_carry(spark, f"{out}/carry", _NO_BATCH, sums or [])


def running_sum_stream(spark: SparkSession, numbers: DataFrame, out: str) -> DataFrame:
    """Cumulative sum in arrival order over an integer stream; rows stored in ``out``."""
    def handle(rows: DataFrame, batch_id: int, carry: dict) -> None:
        write_batch(rows.select("seq", "msg_id", "value", "running_sum"), f"{out}/rows", batch_id)

    sink = sequenced_sink(out, "msg_id", handle, {"running_sum": "value"})
    run_available(numbers.select("msg_id", "value").writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the integer table and keep its cumulative sum, one row per delivered row."""
    return running_sum_stream(spark, table_stream(spark, data_dir, "number_stream"),
                              work_dir(spark, "running-sum"))


def chained_running_sum_stream(spark: SparkSession, numbers: DataFrame, out: str) -> DataFrame:
    """Running sum (``partial``) and running sum of that (``total``) over an integer stream.

    Both sums continue across micro-batches and restarts: the carry holds
    the last partial sum and the total so far.
    """
    def handle(rows: DataFrame, batch_id: int, carry: dict) -> dict:
        inner, _ = positions(spark, rows.select("seq", "partial"), [F.col("seq").asc()], "_k",
                             {"_t": "partial"}, work_dir(spark, f"chained-batch-{batch_id}"))
        chained = inner.select("seq", "partial", (F.col("_t") + F.lit(carry["total"])).alias("total"))
        write_batch(chained, f"{out}/rows", batch_id)
        return {"total": rows.agg(F.sum("partial")).first()[0]}

    sink = sequenced_sink(out, "msg_id", handle, {"partial": "value"}, ["total"])
    run_available(numbers.select("msg_id", "value").writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def chained_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running sum of the running sum of the integer stream, resumable."""
    return chained_running_sum_stream(spark, table_stream(spark, data_dir, "number_stream"),
                                      work_dir(spark, "chained-running-sum"))


def cumulative_windows_stream(spark: SparkSession, numbers: DataFrame, out: str, length: int = 5,
                              slide: int = 3) -> DataFrame:
    """Count-window sums added to a never-resetting total, over an integer stream.

    Each batch adds its rows' contributions to a per-window counter table
    (a window can span batches); windows fire once the stream holds
    ``window_id * slide`` rows, and the total is a running sum over fired
    windows.
    """
    def handle(rows: DataFrame, batch_id: int, carry: dict) -> None:
        part = window_sum(rows, "seq", "value", length, slide, None, "window_sum")
        write_batch(part, f"{out}/windows", batch_id)

    run_available(numbers.select("msg_id", "value").writeStream.foreachBatch(
        sequenced_sink(out, "msg_id", handle)), f"{out}/checkpoint")
    n = _stream_length(spark, out)["rows"]
    sums = fired(read_counters(spark, f"{out}/windows", ["window_id"], ["window_sum"]), slide, n)
    cum, _ = positions(spark, sums, [F.col("window_id").asc()], "_k", {"total": "window_sum"})
    return cum.select("window_id", "window_sum", "total")


def count_window_cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3 values, the sum of the last 5 added to a total that survives restarts."""
    return cumulative_windows_stream(spark, table_stream(spark, data_dir, "number_stream"),
                                     work_dir(spark, "cumulative-windows"))


# The two window shapes of the token-count job: (name, length, slide).
TOKEN_WINDOW_SHAPES = [("sliding", 1000, 100), ("tumbling", 1000, 1000)]


def token_windows_stream(spark: SparkSession, sentences: DataFrame, out: str,
                         shapes: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """Tokens per count window over a sentence stream, kept in a durable window table.

    Each batch gives its sentences token runs after all earlier batches'
    tokens and adds each run's overlap with every window to a counter table
    keyed by (shape, window_id); windows fire once the token count reaches
    their end.
    """
    shapes = shapes or TOKEN_WINDOW_SHAPES
    counted = sentences.select(
        "sentence_id", F.greatest(F.coalesce(F.size(whitespace_tokens("sentence")), F.lit(0)), F.lit(0))
        .alias("n"))

    def handle(rows: DataFrame, batch_id: int, carry: dict) -> None:
        spans = rows.select((F.col("last") - F.col("n") + 1).alias("first"), "last")
        parts = None
        for name, length, slide in shapes:
            part = span_window_counts(spans, "first", "last", length, slide, None).select(
                F.lit(name).alias("shape"), "window_id", "tokens")
            parts = part if parts is None else parts.unionByName(part)
        write_batch(parts, f"{out}/windows", batch_id)

    run_available(counted.writeStream.foreachBatch(sequenced_sink(out, "sentence_id", handle, {"last": "n"})),
                  f"{out}/checkpoint")
    total = _stream_length(spark, out, ["last"])["last"]
    windows = read_counters(spark, f"{out}/windows", ["shape", "window_id"], ["tokens"])
    slides = F.create_map(*[x for name, _, slide in shapes for x in (F.lit(name), F.lit(slide))])
    return windows.filter(F.col("window_id") * slides[F.col("shape")] <= F.lit(total)) \
        .select("shape", "window_id", "tokens")


def token_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 1000/100 and tumbling 1000 token windows over the sentence stream."""
    return token_windows_stream(spark, table_stream(spark, data_dir, "sentences"),
                                work_dir(spark, "token-windows"))


def windowed_word_count_stream(spark: SparkSession, sentences: DataFrame, out: str,
                               size: str = "2 seconds", min_count: int = 5) -> DataFrame:
    """Words (split on single spaces) per event-time window, kept when seen ``min_count`` times.

    Each micro-batch adds its counts to the stored ones, so no window has to
    stay in the stream's state and a late row counts however late it is.
    """
    words = sentences.select(F.window("ts", size).alias("w"), F.explode(single_space_tokens("sentence")).alias("word"))
    key = ["window_start", "window_end", "word"]
    ones = words.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                        F.lit(1).alias("count"))
    run_available(ones.writeStream.foreachBatch(counter_sink(f"{out}/counts", key, ["count"])), f"{out}/checkpoint")
    return read_counters(spark, f"{out}/counts", key, ["count"]).filter(F.col("count") >= min_count)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 2-second window over the sentence stream, at least five per window."""
    return windowed_word_count_stream(spark, table_stream(spark, data_dir, "sentences"),
                                      work_dir(spark, "windowed-word-count"))


def tumbling_avg_stream(spark: SparkSession, numbers: DataFrame, out: str, size: str = "5 seconds", low: int = 0,
                        high: int = 500) -> DataFrame:
    """Mean of the values strictly between ``low`` and ``high`` per event-time window.

    Each micro-batch adds its count and sum per window to the stored ones, so
    a late value corrects its window however late it comes.
    """
    key = ["window_start", "window_end"]
    kept = numbers.filter((F.col("value") > low) & (F.col("value") < high)).select(
        F.window("ts", size).alias("w"), F.lit(1).alias("cnt"), F.col("value").alias("s"))
    parts = kept.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt", "s")
    run_available(parts.writeStream.foreachBatch(counter_sink(f"{out}/windows", key, ["cnt", "s"])),
                  f"{out}/checkpoint")
    return read_counters(spark, f"{out}/windows", key, ["cnt", "s"]).select(
        *key, (F.col("s") / F.col("cnt")).alias("avg_value"))


def tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the values between 0 and 500 in each 5-second window of the integer stream."""
    return tumbling_avg_stream(spark, table_stream(spark, data_dir, "number_stream"), work_dir(spark, "tumbling-avg"))


def sliding_avg_stream(spark: SparkSession, numbers: DataFrame, out: str, size: str = "10 seconds",
                       slide: str = "2 seconds") -> DataFrame:
    """Sliding-window means plus the global mean of all window sums and counts so far.

    Each micro-batch adds its count and sum per window to the stored ones;
    the global mean is a running sum over the stored windows.
    """
    key = ["window_start", "window_end"]
    values = numbers.filter(F.col("value").isNotNull()).select(F.window("ts", size, slide).alias("w"), "value")
    parts = values.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          F.lit(1).alias("cnt"), F.col("value").alias("s"))
    run_available(parts.writeStream.foreachBatch(counter_sink(f"{out}/windows", key, ["cnt", "s"])),
                  f"{out}/checkpoint")
    stored = read_counters(spark, f"{out}/windows", key, ["cnt", "s"])
    cum, _ = positions(spark, stored, [F.col("window_start").asc()], "_k", {"cum_s": "s", "cum_cnt": "cnt"})
    return cum.select("window_start", "window_end", (F.col("s") / F.col("cnt")).alias("window_avg"),
                      (F.col("cum_s") / F.col("cum_cnt")).alias("global_avg"))


def sliding_avg_with_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second windows every 2 seconds over the integer stream, with the global mean."""
    return sliding_avg_stream(spark, table_stream(spark, data_dir, "number_stream"),
                              work_dir(spark, "sliding-avg"))


def windowed_cumulative_stream(spark: SparkSession, sentences: DataFrame, out: str,
                               size: str = "2 seconds") -> DataFrame:
    """Per window and word the window's count and the word's total over windows so far."""
    words = sentences.select(F.window("ts", size).alias("w"), F.explode(whitespace_tokens("sentence")).alias("word"))
    ones = words.select(F.col("w.start").alias("window_start"), "word", F.lit(1).alias("window_count"))
    key = ["window_start", "word"]
    run_available(ones.writeStream.foreachBatch(counter_sink(f"{out}/counts", key, ["window_count"])),
                  f"{out}/checkpoint")
    counts = read_counters(spark, f"{out}/counts", key, ["window_count"])
    cum = running_sum_per_key(spark, counts, ["word"], "window_start", "window_count", "total")
    return cum.select("window_start", "word", "window_count", "total")


def windowed_cumulative_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second window and word, the window's count and the word's running total."""
    return windowed_cumulative_stream(spark, table_stream(spark, data_dir, "sentences"),
                                      work_dir(spark, "windowed-cumulative"))


def event_time_sliding_stream(spark: SparkSession, numbers: DataFrame, out: str, size: str = "5 seconds",
                              slide: str = "3 seconds", lag_seconds: int = 5) -> tuple[DataFrame, int]:
    """Sliding event-time sums without late rows; returns the windows and the number of rows dropped.

    Each row is judged on its own: it is late when its ``ts`` is more than the
    lag behind the largest one of all rows that arrived before it, whichever
    micro-batch they came in.  So the result doesn't depend on how the stream
    is split.  Micro-batches must come in the order of ``msg_id``.
    """
    def handle(rows: DataFrame, batch_id: int, carry: dict) -> dict:
        earlier = F.greatest("earlier_ts", F.timestamp_micros(F.lit(carry["latest_ts"]))) if carry["rows"] else F.col(
            "earlier_ts")
        late = F.coalesce(F.col("ts") < earlier - F.expr(f"INTERVAL {lag_seconds} SECONDS"), F.lit(False))
        judged = rows.withColumn("late", late)
        sums = (judged.filter("not late").groupBy(F.window("ts", size, slide).alias("w"))
                .agg(F.sum(F.coalesce(F.col("value").cast("bigint"), F.lit(0))).alias("sum")))
        write_batch(sums.select("w.start", "w.end", "sum"), f"{out}/windows", batch_id)
        dropped, latest = judged.agg(F.count_if("late"), F.unix_micros(F.max("ts"))).first()
        # The carry adds up, so what is added is how much the largest time has grown.
        return {"dropped": dropped, "latest_ts": max(0, (latest or 0) - carry["latest_ts"])}

    sink = sequenced_sink(out, "msg_id", handle, extra=["dropped", "latest_ts"], prior_max={"earlier_ts": "ts"})
    run_available(numbers.select("msg_id", "ts", "value").writeStream.foreachBatch(sink), f"{out}/checkpoint")
    windows = read_counters(spark, f"{out}/windows", ["start", "end"], ["sum"])
    return (windows.select(F.col("start").alias("window_start"), F.col("end").alias("window_end"), "sum"),
            _stream_length(spark, out, ["dropped"])["dropped"])


def event_time_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of 5 seconds every 3 seconds over the integer stream; reports how many rows came too late."""
    out = work_dir(spark, "event-time-sliding")
    windows, dropped = event_time_sliding_stream(spark, table_stream(spark, data_dir, "number_stream"), out)
    report_counters(spark, f"{out}-counters", "event_time_sliding_sum", {"dropped_late": dropped})
    return windows

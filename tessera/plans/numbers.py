"""Jobs over the integer message stream: running sums, count and time windows.

Arrival order is ``msg_id`` ascending; redelivered copies share a msg_id and
each copy takes its own position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.countwindows import window_collect, window_sum
from tessera.operators.sequence import positions
from tessera.session import table, work_dir
from tessera.sources.tables import report_counters

# DuckDB reference SQL.  Positions follow msg_id; copies are identical, so
# the order among them does not matter.
_POS = "(SELECT row_number() OVER (ORDER BY msg_id) AS seq, msg_id, ts, value FROM number_stream)"

RUNNING_SUM_SQL = f"""
SELECT seq::BIGINT AS seq, msg_id, value,
       sum(coalesce(value, 0)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_sum
FROM {_POS}
"""

CHAINED_RUNNING_SUM_SQL = f"""
SELECT seq, partial, sum(partial) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM (SELECT seq::BIGINT AS seq,
             sum(coalesce(value, 0)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS partial
      FROM {_POS})
"""


def _count_window_sql(length: int, slide: int) -> str:
    return f"""
WITH p AS {_POS}, n AS (SELECT count(*) AS n FROM number_stream),
w AS (SELECT range AS k FROM range(1, (SELECT n FROM n) // {slide} + 1))
SELECT w.k::BIGINT AS window_id, coalesce(sum(coalesce(p.value, 0)), 0)::BIGINT AS sum
FROM w JOIN p ON p.seq BETWEEN greatest(1, w.k * {slide} - {length} + 1) AND w.k * {slide}
GROUP BY w.k
"""


COUNT_SLIDING_SUM_SQL = _count_window_sql(30, 10)

COUNT_TUMBLING_AVG_SQL = f"""
WITH s AS ({COUNT_SLIDING_SUM_SQL}), m AS (SELECT count(*) AS m FROM s)
SELECT ((window_id + 2) // 3)::BIGINT AS window_id, trunc(sum(sum) / 3)::BIGINT AS avg
FROM s WHERE (window_id + 2) // 3 <= (SELECT m FROM m) // 3
GROUP BY (window_id + 2) // 3
"""

COUNT_WINDOW_CUMULATIVE_SQL = f"""
SELECT window_id, sum AS window_sum,
       sum(sum) OVER (ORDER BY window_id ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM ({_count_window_sql(5, 3)})
"""

COUNT_WINDOW_TIME_BUCKETS_SQL = f"""
WITH p AS {_POS}, n AS (SELECT count(*) AS n FROM number_stream)
SELECT ((seq + 9) // 10)::BIGINT AS window_id, floor((epoch_us(ts) // 1000) / 10000)::BIGINT AS bucket,
       list(value ORDER BY seq) AS vals
FROM p WHERE (seq + 9) // 10 <= (SELECT n FROM n) // 10
GROUP BY 1, 2
"""

TUMBLING_AVG_SQL = """
SELECT to_timestamp(floor((epoch_us(ts) // 1000) / 5000) * 5) AS window_start,
       to_timestamp(floor((epoch_us(ts) // 1000) / 5000) * 5 + 5) AS window_end,
       avg(value)::DOUBLE AS avg_value
FROM number_stream WHERE value > 0 AND value < 500 GROUP BY 1, 2
"""

SLIDING_AVG_WITH_GLOBAL_SQL = """
WITH r AS (SELECT (epoch_us(ts) // 1000) AS ms, value FROM number_stream WHERE value IS NOT NULL),
w AS (SELECT s AS start_ms, count(*) AS cnt, sum(value) AS s
      FROM r CROSS JOIN LATERAL (SELECT unnest(generate_series(
             (floor(ms / 2000) * 2000 - 8000)::BIGINT, (floor(ms / 2000) * 2000)::BIGINT, 2000)) AS s) g
      WHERE ms >= s AND ms < s + 10000
      GROUP BY s)
SELECT to_timestamp(start_ms / 1000) AS window_start, to_timestamp((start_ms + 10000) / 1000) AS window_end,
       s / cnt AS window_avg,
       sum(s) OVER (ORDER BY start_ms ROWS UNBOUNDED PRECEDING)
         / sum(cnt) OVER (ORDER BY start_ms ROWS UNBOUNDED PRECEDING) AS global_avg
FROM w
"""

EVENT_TIME_SLIDING_SUM_SQL = """
WITH o AS (SELECT msg_id, ts, value,
                  max(ts) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM number_stream),
k AS (SELECT (epoch_us(ts) // 1000) AS ms, value FROM o WHERE prev IS NULL OR ts >= prev - INTERVAL 5 SECOND)
SELECT to_timestamp(s / 1000) AS window_start, to_timestamp((s + 5000) / 1000) AS window_end,
       sum(coalesce(value, 0))::BIGINT AS sum
FROM k CROSS JOIN LATERAL (SELECT unnest(generate_series(
       (floor(ms / 3000) * 3000 - 3000)::BIGINT, (floor(ms / 3000) * 3000)::BIGINT, 3000)) AS s) g
WHERE ms >= s AND ms < s + 5000
GROUP BY s
"""

WINDOWED_SQUARE_CUBE_JOIN_SQL = """
WITH l AS (SELECT floor((epoch_us(ts) // 1000) / 5000) AS w, value AS key, value::BIGINT * value AS left_value
           FROM number_stream WHERE value IS NOT NULL AND msg_id % 2 = 0),
r AS (SELECT floor((epoch_us(ts) // 1000) / 5000) AS w, value AS key, value::BIGINT * value * value AS right_value
      FROM number_stream WHERE value IS NOT NULL AND msg_id % 2 = 1)
SELECT to_timestamp(l.w * 5) AS window_start, l.key, l.left_value, r.right_value
FROM l JOIN r ON l.w = r.w AND l.key = r.key
"""

BRANCH_BY_PARITY_SQL = """
SELECT msg_id, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS branch
FROM number_stream WHERE value IS NOT NULL AND value % 2 IN (0, 1)
"""


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "number_stream")


def numbered(spark: SparkSession, rows: DataFrame, order_col: str = "msg_id",
             sums: dict[str, str] | None = None) -> tuple[DataFrame, int]:
    """Rows with their 1-based arrival position ``seq`` and the row count."""
    return positions(spark, rows, [F.col(order_col).asc()], "seq", sums)


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sum of the values in arrival order, one row per delivered row."""
    rows, _ = numbered(spark, _numbers(spark, data_dir).select("msg_id", "value"),
                       sums={"running_sum": "value"})
    return rows.select("seq", "msg_id", "value", "running_sum")


def chained_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum (``partial``) and the running sum of that (``total``)."""
    rows, _ = numbered(spark, _numbers(spark, data_dir).select("msg_id", "value"),
                       sums={"partial": "value"})
    again, _ = positions(spark, rows.select("seq", "partial"), [F.col("seq").asc()], "_seq2",
                         {"total": "partial"})
    return again.select("seq", "partial", "total")


def count_sliding_sums(spark: SparkSession, data_dir: str, length: int = 30,
                       slide: int = 10) -> DataFrame:
    rows, n = numbered(spark, _numbers(spark, data_dir).select("msg_id", "value"))
    return window_sum(rows, "seq", "value", length, slide, n)


def count_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the last 30 values, emitted every 10 values."""
    return count_sliding_sums(spark, data_dir, 30, 10)


def count_tumbling_avg_of_sums(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Truncated integer mean of every ``length`` consecutive sliding-window sums.

    The sliding sums have dense window ids 1..M, so they serve directly as
    positions for the tumbling count window.
    """
    sums = count_sliding_sums(spark, data_dir, 30, 10)
    m = sums.count()
    tumbling = window_sum(sums, "window_id", "sum", length, length, m, "_total")
    return tumbling.select("window_id", F.expr(f"_total div {length}").cast("bigint").alias("avg"))


def count_window_cumulative_sum(spark: SparkSession, data_dir: str, length: int = 5,
                                slide: int = 3) -> DataFrame:
    """Every ``slide`` values, the sum of the last ``length`` values added to a running total."""
    rows, n = numbered(spark, _numbers(spark, data_dir).select("msg_id", "value"))
    sums = window_sum(rows, "seq", "value", length, slide, n, "window_sum")
    cum, _ = positions(spark, sums, [F.col("window_id").asc()], "_k", {"total": "window_sum"})
    return cum.select("window_id", "window_sum", "total")


def count_window_time_buckets(spark: SparkSession, data_dir: str, length: int = 10,
                              bucket_ms: int = 10_000) -> DataFrame:
    """Each run of ``length`` rows grouped by time bucket, with the values in arrival order."""
    src = _numbers(spark, data_dir).select(
        "msg_id", "value",
        F.floor(F.unix_millis("ts") / F.lit(bucket_ms)).cast("bigint").alias("bucket"))
    rows, n = numbered(spark, src)
    return window_collect(rows, "seq", "bucket", "value", length, length, n, "vals")


def tumbling_avg(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                 low: int = 0, high: int = 500) -> DataFrame:
    """Mean of the values strictly between ``low`` and ``high`` per tumbling window."""
    kept = _numbers(spark, data_dir).filter((F.col("value") > low) & (F.col("value") < high))
    return (kept.groupBy(F.window("ts", size).alias("w"))
            .agg(F.avg("value").alias("avg_value"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_value"))


def sliding_avg_with_global(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                            slide: str = "2 seconds") -> DataFrame:
    """Per sliding window the mean, plus the mean of all window sums and counts so far."""
    vals = _numbers(spark, data_dir).filter(F.col("value").isNotNull())
    per_window = (vals.groupBy(F.window("ts", size, slide).alias("w"))
                  .agg(F.count(F.lit(1)).alias("cnt"), F.sum("value").cast("bigint").alias("s"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "cnt", "s"))
    cum, _ = positions(spark, per_window, [F.col("window_start").asc()], "_k",
                       {"cum_s": "s", "cum_cnt": "cnt"})
    return cum.select("window_start", "window_end",
                      (F.col("s") / F.col("cnt")).alias("window_avg"),
                      (F.col("cum_s") / F.col("cum_cnt")).alias("global_avg"))


def event_time_sliding_sum(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                           slide: str = "3 seconds", lag_seconds: int = 5) -> DataFrame:
    """Sliding event-time sums that drop rows later than ``lag_seconds``.

    A row is too late when its ``ts`` is more than the lag behind the largest
    ``ts`` of the rows that arrived before it.  The dropped rows are counted
    and printed as a job counter.
    """
    src = _numbers(spark, data_dir).select("msg_id", "ts", "value")
    rows, _ = positions(spark, src, [F.col("msg_id").asc()], "seq", prior_max={"prev_ts": "ts"})
    late = F.col("ts") < F.col("prev_ts") - F.expr(f"INTERVAL {lag_seconds} SECONDS")
    flagged = rows.withColumn("late", F.coalesce(late, F.lit(False)))
    out = work_dir(spark, "event-time-sliding")
    flagged.write.mode("errorifexists").parquet(out)
    flagged = spark.read.parquet(out)
    report_counters(spark, f"{out}-counters", "event_time_sliding_sum",
                    {"dropped_late": flagged.filter("late").count()})
    kept = flagged.filter(~F.col("late"))
    return (kept.groupBy(F.window("ts", size, slide).alias("w"))
            .agg(F.sum(F.coalesce(F.col("value").cast("bigint"), F.lit(0))).alias("sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sum"))


def square_cube_streams(numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left stream of squares (even msg_id) and right stream of cubes (odd msg_id)."""
    vals = numbers.filter(F.col("value").isNotNull())
    v = F.col("value").cast("bigint")
    left = vals.filter(F.col("msg_id") % 2 == 0).select(
        "ts", F.col("value").alias("key"), (v * v).alias("left_value"))
    right = vals.filter(F.col("msg_id") % 2 == 1).select(
        "ts", F.col("value").alias("key"), (v * v * v).alias("right_value"))
    return left, right


def windowed_join(left: DataFrame, right: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of two inputs on ``key`` within the same tumbling window."""
    lw = left.withColumn("window_start", F.window("ts", size).start).drop("ts")
    rw = right.withColumn("window_start", F.window("ts", size).start).drop("ts")
    return lw.join(rw, ["window_start", key], "inner")


def windowed_square_cube_join(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Squares joined with cubes on the same value within the same 5-second window."""
    left, right = square_cube_streams(_numbers(spark, data_dir))
    return windowed_join(left, right, "key", size).select(
        "window_start", "key", "left_value", "right_value")


def parity_branch(df: DataFrame, column: str = "value") -> DataFrame:
    """``branch`` = even / odd by truncating remainder; negative odd and null rows get none."""
    r = F.col(column) % 2
    return df.withColumn("branch", F.when(r == 0, F.lit("even")).when(r == 1, F.lit("odd")))


def branch_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into even and odd branches, each written to its own folder."""
    out = work_dir(spark, "parity-branches")
    routed = parity_branch(_numbers(spark, data_dir).select("msg_id", "value"))
    routed.filter(F.col("branch").isNotNull()).write.mode("errorifexists").partitionBy("branch").parquet(out)
    return spark.read.parquet(out).select("msg_id", "value", "branch")

"""Jobs over the price-tick stream: count windows per symbol and per-symbol state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.functions import quantiles
from tessera.operators.countwindows import window_collect, window_max
from tessera.operators.extend import merge_states, partial_states
from tessera.operators.sequence import positions
from tessera.session import table, work_dir
from tessera.sources.tables import materialize
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sinks import write_batch

_QPOS = "(SELECT row_number() OVER (ORDER BY quote_id) AS seq, quote_id, symbol, price FROM quotes)"


def _quote_window_sql(agg: str, out: str) -> str:
    return f"""
WITH p AS {_QPOS}, n AS (SELECT count(*) AS n FROM quotes),
w AS (SELECT range AS k FROM range(1, (SELECT n FROM n) // 3 + 1))
SELECT w.k::BIGINT AS window_id, p.symbol, {agg} AS {out}
FROM w JOIN p ON p.seq BETWEEN greatest(1, w.k * 3 - 5) AND w.k * 3
GROUP BY w.k, p.symbol
"""


QUOTE_WINDOW_COLLECT_SQL = _quote_window_sql("list(p.price ORDER BY p.seq)", "prices")
QUOTE_WINDOW_MAX_SQL = _quote_window_sql("max(p.price)", "max_price")

MEAN_PRICE_SQL = """
SELECT symbol, count(price)::BIGINT AS n, avg(price)::DOUBLE AS avg_price FROM quotes GROUP BY symbol
"""

SYMBOL_COUNT_STATE_QUERY_SQL = """
SELECT q.quote_id, q.symbol,
       (SELECT count(*) FROM quotes o WHERE o.symbol = q.symbol AND o.quote_id < q.quote_id)::BIGINT
         AS count_before
FROM quotes q
"""

SYMBOL_COUNT_MAX_FOLD_SQL = """
SELECT symbol, count(*)::BIGINT AS ticks, max(price) AS max_price FROM quotes GROUP BY symbol
"""


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quotes")


def _numbered_quotes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    src = _quotes(spark, data_dir).select("quote_id", "symbol", "price")
    return positions(spark, src, [F.col("quote_id").asc()], "seq")


def quote_window_collect(spark: SparkSession, data_dir: str, length: int = 6,
                         slide: int = 3) -> DataFrame:
    """Per count window (over all symbols) and symbol, the prices in arrival order."""
    rows, n = _numbered_quotes(spark, data_dir)
    return window_collect(rows, "seq", "symbol", "price", length, slide, n, "prices")


def quote_window_max(spark: SparkSession, data_dir: str, length: int = 6, slide: int = 3) -> DataFrame:
    """Per count window and symbol, the highest non-null price."""
    rows, n = _numbered_quotes(spark, data_dir)
    return window_max(rows, "seq", "symbol", "price", length, slide, n, "max_price")


def mergeable_mean(df: DataFrame, keys: list[str], value: str, scale: int = 10) -> DataFrame:
    """``n`` and the mean of non-null ``value`` per group from (sum, count) partials.

    The sum is kept as an exact DECIMAL(38, ``scale``), so the result does not
    depend on how tasks' partial sums are merged, as a floating-point sum
    would.
    """
    exact = F.col(value).cast(f"decimal(38,{scale})")
    return (df.groupBy(*keys)
            .agg(F.count(value).alias("n"), F.sum(exact).alias("_s"))
            .select(*keys, "n", F.when(F.col("n") > 0, F.col("_s").cast("double") / F.col("n"))
                    .alias("avg_price")))


def mean_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per symbol from a mergeable (sum, count) aggregate."""
    return mergeable_mean(_quotes(spark, data_dir), ["symbol"], "price")


def count_before(spark: SparkSession, rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """For every row, how many rows of the same ``key`` have a smaller ``order_col``.

    Rows are first reduced to one per (key, order value) with their copy
    count; running sums over the (key, order) sort give each value's number
    of earlier rows.  The per-key base is one ``min`` per key, so a key with
    a large share of the rows is spread over many tasks.
    """
    distinct = rows.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("_copies"))
    cum, _ = positions(spark, distinct, [F.col(key).asc(), F.col(order_col).asc()], "_seq",
                       {"_cum": "_copies"})
    before_all = cum.withColumn("_before_all", F.col("_cum") - F.col("_copies"))
    base = before_all.groupBy(key).agg(F.min("_before_all").alias("_base"))
    counted = before_all.join(base, key).select(
        key, order_col, (F.col("_before_all") - F.col("_base")).alias("count_before"))
    return rows.join(counted, [key, order_col])


def symbol_count_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tick, the number of earlier ticks of its symbol."""
    rows = _quotes(spark, data_dir).select("quote_id", "symbol")
    return count_before(spark, rows, "symbol", "quote_id").select("quote_id", "symbol", "count_before")


QUOTE_CANDLES_SQL = """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       arg_min(price, (ts, quote_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, quote_id)) AS close
FROM quotes WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
"""


def candle_stream(spark: SparkSession, ticks: DataFrame, out: str, minutes: int = 5) -> DataFrame:
    """Keep price candles in ``out`` up to date from a stream of ticks; return the stored candles.

    Each micro-batch is stored as its own candles, and candles of one window
    merge by their earliest and latest tick.  So late ticks correct a candle
    however late they are, repeated ones change nothing, and no window has to
    stay in the stream's state.  Running again with the same ``out`` goes on
    after the last batch.
    """
    keys = ["symbol", "window_start"]

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                       F.max("high").alias("high"), F.min("low").alias("low"))

    tick = F.struct("ts", "quote_id", "price")
    single = ticks.filter(F.col("price").isNotNull() & ~F.isnan("price")).select(
        "symbol", F.window("ts", f"{minutes} minutes").start.alias("window_start"), tick.alias("first"),
        tick.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(merged(batch), f"{out}/candles", batch_id)

    run_available(single.writeStream.foreachBatch(store), f"{out}/checkpoint")
    return merged(spark.read.parquet(f"{out}/candles")).select(
        *keys, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"))


def quote_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles of every symbol."""
    return candle_stream(spark, table_stream(spark, data_dir, "quotes"), work_dir(spark, "quote-candles"))


def price_summaries(ticks: DataFrame) -> DataFrame:
    """A mergeable summary of each symbol's prices: ``symbol``, ``state``.  Ticks delivered again count once."""
    prices = ticks.dropDuplicates(["quote_id"]).filter(F.col("price").isNotNull() & ~F.isnan("price"))
    return merge_states(partial_states(prices, "symbol", "price", quantiles.summarize, quantiles.merge), "symbol",
                        quantiles.merge)


def price_ranges(summaries: DataFrame) -> DataFrame:
    """The number of prices, and the prices at 5, 50 and 95 % of their order, of summaries from any number of sources."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(symbol, n, *values) for symbol, (n, values) in zip(
                batch["symbol"], (quantiles.quantiles(state, [0.05, 0.5, 0.95]) for state in batch["state"]))]
            yield pd.DataFrame(rows, columns=["symbol", "n", "p05", "p50", "p95"])

    return merge_states(summaries, "symbol", quantiles.merge).mapInPandas(
        read, "symbol string, n bigint, p05 double, p50 double, p95 double")


def quote_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's usual price range, read from its stored summary."""
    return price_ranges(materialize(spark, price_summaries(_quotes(spark, data_dir)), name="price-summaries"))


QUOTE_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT symbol, ts FROM quotes),
n AS (SELECT symbol, ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS until FROM t)
SELECT symbol, ts AS silent_from, until AS silent_until FROM n
WHERE coalesce(until, (SELECT max(ts) FROM quotes)) - ts > INTERVAL 10 MINUTE
"""


def silences(slots: DataFrame, limit_minutes: int) -> DataFrame:
    """Pauses of more than the limit between a symbol's ticks, from the first and last tick of each slot of time.

    A symbol that is silent at the end of the stream has a row without an end.
    """
    merged = slots.groupBy("symbol", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    newest = slots.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("slot"))
    pauses = merged.select("symbol", F.col("last").alias("silent_from"), following.alias("silent_until"))
    length = F.unix_micros(F.coalesce("silent_until", F.lit(newest))) - F.unix_micros("silent_from")
    return pauses.filter(length > limit_minutes * 60_000_000)


def silence_stream(spark: SparkSession, ticks: DataFrame, out: str, limit_minutes: int = 10) -> DataFrame:
    """Follow a stream of ticks; return the silences known so far, with those that still last.

    Ticks of one slot, as long as the limit, are never too far apart, so each
    micro-batch stores only the first and last one of every slot.  Slots merge,
    so late and repeated ticks are taken in however late they come.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(limit_minutes * 60_000_000))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("symbol", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last")),
                    f"{out}/slots", batch_id)

    run_available(ticks.select("symbol", "ts", slot.alias("slot")).writeStream.foreachBatch(store),
                  f"{out}/checkpoint")
    return silences(spark.read.parquet(f"{out}/slots"), limit_minutes)


def silence_alerts(ticks: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """A stream of ``symbol``, ``silent_from``: one row as soon as a symbol has been silent for the limit.

    The state holds the last tick of each symbol that is heard.  When a symbol
    falls silent it is reported and its state ends; its next tick starts anew.
    """
    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            silent_from = pd.Timestamp(state.get[0], unit="us")
            state.remove()
            yield pd.DataFrame({"symbol": [key[0]], "silent_from": [silent_from]})
            return
        last = max([int(chunk["micros"].max()) for chunk in chunks] + ([state.get[0]] if state.exists else []))
        state.update((last,))
        state.setTimeoutTimestamp(max(last // 1000 + limit_minutes * 60_000, state.getCurrentWatermarkMs() + 1))

    marked = ticks.withWatermark("ts", "0 seconds").select("symbol", "ts", F.unix_micros("ts").alias("micros"))
    return marked.groupBy("symbol").applyInPandasWithState(
        watch, "symbol string, silent_from timestamp", "last long", "append", GroupStateTimeout.EventTimeTimeout)


def quote_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols without a tick for more than ten minutes; alerts are stored next to the silences."""
    out = work_dir(spark, "quote-silences")
    alerts = silence_alerts(table_stream(spark, data_dir, "quotes"))
    run_available(alerts.writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/alerts-checkpoint")
    return silence_stream(spark, table_stream(spark, data_dir, "quotes"), out)

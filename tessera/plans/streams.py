"""Streaming jobs over the sentence, integer and tick streams.

Each job reads its table as a stream, runs every available micro-batch
through a checkpointed query, and returns the resulting stored table.
Running a job again with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import upper_full
from tessera.operators.counting import tokens, word_count
from tessera.operators.joins import latest_per_key, lookup_join
from tessera.plans.search import request_sum
from tessera.session import path_exists, table, work_dir
from tessera.streaming.lookups import add_rows, rows_for, version_for
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sinks import (counter_sink, read_counters, read_latest, tap_sink, upsert_sink,
                                     write_batch)
from tessera.streaming.state import count_and_max, keyed_fold

# Split point (UTC) of the word lookup job: sentences before it build the
# stored table, the rest are looked up as a stream.
LOOKUP_CUTOFF = "2026-03-01 12:00:00"


def _cutoff_utc():
    return F.to_timestamp(F.lit(LOOKUP_CUTOFF + " UTC"), "yyyy-MM-dd HH:mm:ss z")

_TOK = r"regexp_extract_all(sentence, '[^ \t\n\r\f\x0B]+')"

WORD_COUNT_UPSERT_HASH_SQL = f"""
SELECT 'word_count' AS hash_name, word, count(*)::BIGINT AS "count"
FROM (SELECT unnest({_TOK}) AS word FROM sentences) GROUP BY word
"""

FILTERED_THE_COUNT_SQL = f"""
SELECT 'THE' AS word, count(*)::BIGINT AS "count"
FROM (SELECT unnest({_TOK}) AS w FROM sentences) WHERE upper(w) = 'THE' HAVING count(*) > 0
"""

WORD_LOOKUP_CELLS_SQL = f"""
WITH stored AS (
  SELECT word, count(*)::BIGINT AS c
  FROM (SELECT unnest({_TOK}) AS word FROM sentences WHERE ts < TIMESTAMPTZ '{LOOKUP_CUTOFF}+00')
  GROUP BY word),
s AS (SELECT sentence_id, {_TOK} AS w FROM sentences WHERE ts >= TIMESTAMPTZ '{LOOKUP_CUTOFF}+00'),
t AS (SELECT sentence_id, i, w[i] AS word FROM s CROSS JOIN LATERAL generate_series(1, len(w)) AS g(i))
SELECT sentence_id, i::INTEGER AS pos, t.word, 'count' AS column_name, stored.c AS column_value
FROM t JOIN stored ON t.word = stored.word
"""

LOOKUP_COUNTER_TOTAL_SQL = f"""
SELECT coalesce(sum(column_value), 0)::DECIMAL(38, 0) AS total FROM ({WORD_LOOKUP_CELLS_SQL})
"""

STREAM_TAP_SQL = "SELECT 'tap' AS label, sentence_id, ts, sentence FROM sentences"

DROP_REPLAYED_SQL = "SELECT DISTINCT msg_id, ts, value FROM number_stream"


def _stream_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(table_stream(spark, data_dir, "sentences"), "sentence")


def running_word_count_stream(spark: SparkSession, sentences: DataFrame, out: str) -> DataFrame:
    """Run the running word count over a sentence stream; state and output live in ``out``.

    The aggregate runs in update mode, so each micro-batch emits the new
    totals of the words it changed; the emitted rows are stored replay-safe
    and the current table is the latest emitted count per word.
    """
    counts = (tokens(sentences, "sentence").groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out}/emitted")),
                  f"{out}/checkpoint")
    return read_latest(spark, f"{out}/emitted", ["word"], ["count"])


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbounded running count per word; each batch emits the changed words' counts."""
    return running_word_count_stream(spark, table_stream(spark, data_dir, "sentences"),
                                     work_dir(spark, "running-word-count"))


def word_counter_table_stream(spark: SparkSession, sentences: DataFrame, out: str) -> DataFrame:
    """Add each micro-batch's word counts to the counter table in ``out``."""
    words = tokens(sentences, "sentence").withColumn("count", F.lit(1).cast("bigint"))
    run_available(words.writeStream.foreachBatch(counter_sink(f"{out}/table", ["word"], ["count"])),
                  f"{out}/checkpoint")
    return read_counters(spark, f"{out}/table", ["word"], ["count"])


def word_count_counter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept in a keyed table whose counter is incremented per batch."""
    return word_counter_table_stream(spark, table_stream(spark, data_dir, "sentences"),
                                     work_dir(spark, "word-counter-table"))


def word_count_upsert_hash(spark: SparkSession, data_dir: str, hash_name: str = "word_count") -> DataFrame:
    """Running word counts upserted into the named hash ``hash_name`` per batch."""
    out = work_dir(spark, "word-count-hash")
    counts = (_stream_words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit(hash_name).alias("hash_name"), "word", "count"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out}/hash")),
                  f"{out}/checkpoint")
    return read_latest(spark, f"{out}/hash", ["hash_name", "word"], ["count"])


def publish_term_state(spark: SparkSession, data_dir: str, out: str, term: str = "THE") -> DataFrame:
    """Keep the running count of upper-cased tokens equal to ``term``; return the state table."""
    words = _stream_words(spark, data_dir).select(upper_full("word").alias("word"))
    counts = (words.filter(F.col("word") == F.lit(term))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out}/state")),
                  f"{out}/checkpoint")
    schema = "word string, count bigint, batch_id int"
    return read_latest(spark, f"{out}/state", ["word"], ["count"], schema=_schema(spark, schema))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def filtered_the_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of THE among upper-cased tokens, published as queryable state."""
    return publish_term_state(spark, data_dir, work_dir(spark, "the-count"), "THE")


def request_the_sum_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests answered from the published THE state of the sentence stream."""
    state = publish_term_state(spark, data_dir, work_dir(spark, "the-state"), "THE")
    requests = (table(spark, data_dir, "search_log").filter(F.col("query").isNotNull())
                .select(F.col("log_id").alias("request_id"), F.col("query").alias("argument")))
    return request_sum(requests, state)


def unpivot_cells(df: DataFrame, ids: list[str], columns: list[str]) -> DataFrame:
    """One ``column_name, column_value`` row per projected cell of each row."""
    return df.unpivot(ids, columns, "column_name", "column_value")


def word_lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up streamed words in a stored word-count table; return the projected cells."""
    return spark.read.parquet(lookup_cells_to(spark, data_dir, work_dir(spark, "word-lookup"))).drop("batch_id")


def lookup_stream(spark: SparkSession, sentences: DataFrame, counts: str, out: str) -> DataFrame:
    """Look up the words of a stream in the lookup table ``counts``; return the projected cells so far.

    The table holds changes of ``word`` and ``count``; each micro-batch sees the
    newest count of a word when it first runs.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        version = version_for(spark, counts, out, batch_id)
        found = tokens(batch, "sentence", ["sentence_id"], with_pos=True)
        stored = latest_per_key(rows_for(found, counts, "word", version), "word", ["version"], ["count"])
        hits = lookup_join(found, stored, "word", how="inner").select("sentence_id", "pos", "word", "count")
        write_batch(unpivot_cells(hits, ["sentence_id", "pos", "word"], ["count"]), f"{out}/cells", batch_id)

    run_available(sentences.writeStream.foreachBatch(answer), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/cells").drop("batch_id")


def lookup_cells_to(spark: SparkSession, data_dir: str, out: str) -> str:
    """Run the word lookup stream into ``out``; return the folder of its output cells."""
    sentences = table(spark, data_dir, "sentences")
    add_rows(word_count(sentences.filter(F.col("ts") < _cutoff_utc()), "sentence"), f"{out}/counts", "word")
    stream = table_stream(spark, data_dir, "sentences").filter(F.col("ts") >= _cutoff_utc())
    lookup_stream(spark, stream, f"{out}/counts", out)
    return f"{out}/cells"


def lookup_counter_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact running total (DECIMAL(38,0)) of the counter values the lookup stream returns.

    A second streaming query reads the lookup stream's output table as it
    grows and keeps the total in a checkpointed streaming aggregate; each
    batch publishes the new total replay-safe.  Before any lookup row
    arrives the total is 0.
    """
    out = work_dir(spark, "lookup-total")
    cells_path = lookup_cells_to(spark, data_dir, f"{out}/lookup")
    cells_stream = spark.readStream.schema(spark.read.parquet(cells_path).schema).parquet(cells_path)
    total = cells_stream.agg(F.sum(F.col("column_value").cast("decimal(38,0)")).alias("total"))
    run_available(total.writeStream.outputMode("complete").foreachBatch(upsert_sink(f"{out}/total")),
                  f"{out}/checkpoint")
    latest = spark.read.parquet(f"{out}/total").orderBy(F.col("batch_id").desc()).limit(1)
    return latest.agg(F.coalesce(F.max("total"), F.lit(0).cast("decimal(38,0)"))
                      .cast("decimal(38,0)").alias("total"))


def stream_tap_passthrough(spark: SparkSession, data_dir: str, label: str = "tap",
                           show_rows: int = 5) -> DataFrame:
    """Show a bounded sample of every batch and pass all rows on with ``label``."""
    out = work_dir(spark, "tap")
    stream = table_stream(spark, data_dir, "sentences")
    run_available(stream.writeStream.foreachBatch(tap_sink(f"{out}/rows", label, show_rows)),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")


def dedup_stream(spark: SparkSession, messages: DataFrame, out: str, key: str = "msg_id",
                 lag: str = "3 hours") -> DataFrame:
    """Write each ``key`` once; ids are remembered only within ``lag`` of the watermark."""
    unique = messages.withWatermark("ts", lag).dropDuplicatesWithinWatermark([key])
    run_available(unique.writeStream.format("parquet").option("path", f"{out}/rows"),
                  f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def dedup_precombined_stream(spark: SparkSession, messages: DataFrame, out: str, key: str = "msg_id",
                             ts: str = "ts") -> DataFrame:
    """Write each ``key`` once, collapsing copies inside each micro-batch first.

    Each batch is deduplicated as a batch query, whose aggregate runs
    partially in every task, so a message delivered very many times costs
    one row per task before the shuffle.  A redelivered copy carries the
    same ``ts`` as its first delivery, so ids already written are looked up
    only among earlier output rows inside this batch's ``ts`` range.
    Committed batch folders are skipped on replay.
    """
    from tessera.streaming.sinks import write_batch

    rows_path = f"{out}/rows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        unique = batch.dropDuplicates([key])
        if path_exists(rows_path):
            bounds = unique.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
            if bounds.lo is not None:
                seen = (spark.read.parquet(rows_path)
                        .filter((F.col("batch_id") < batch_id) & F.col(ts).between(bounds.lo, bounds.hi))
                        .select(key).distinct())
                unique = unique.join(seen, key, "left_anti")
        write_batch(unique, rows_path, batch_id)

    run_available(messages.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(rows_path).drop("batch_id")


def drop_replayed_messages(spark: SparkSession, data_dir: str, lag: str = "3 hours") -> DataFrame:
    """Drop redelivered integer messages by id; the seen-id state expires after ``lag``."""
    rows = dedup_stream(spark, table_stream(spark, data_dir, "number_stream"),
                        work_dir(spark, "dedup"), "msg_id", lag)
    return rows.select("msg_id", "ts", "value")


def symbol_fold_stream(spark: SparkSession, quotes: DataFrame, out: str, salts: int = 8) -> DataFrame:
    """Fold (ticks, highest price) per symbol over a tick stream; state lives in ``out``.

    Each symbol's ticks are split over ``salts`` sub-keys so a hot symbol is
    folded by several tasks; the stored sub-key states are merged (sum of
    ticks, largest price) when the table is read.
    """
    initial, step = count_and_max("price")
    folded = keyed_fold(quotes.select("symbol", "price"),
                        ["symbol"], "ticks long, max_price double",
                        "symbol string, salt int, ticks long, max_price double",
                        initial, step, lambda key, st: (key[0], key[1], st[0], st[1]), salts=salts)
    run_available(folded.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{out}/state")),
                  f"{out}/checkpoint")
    parts = read_latest(spark, f"{out}/state", ["symbol", "salt"], ["ticks", "max_price"])
    return parts.groupBy("symbol").agg(F.sum("ticks").cast("bigint").alias("ticks"),
                                       F.max("max_price").alias("max_price"))


def symbol_count_max_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the number of ticks and highest price, folded by a user function."""
    return symbol_fold_stream(spark, table_stream(spark, data_dir, "quotes"),
                              work_dir(spark, "symbol-fold"))


def state_query_stream(spark: SparkSession, quotes: DataFrame, out: str) -> DataFrame:
    """Answer each arriving tick with the number of earlier ticks of its symbol.

    The running count per symbol is a replay-safe counter table (one delta
    folder per batch).  For batch ``b`` the answer is the state of batches
    before ``b`` plus the tick's place among the batch's own ticks of the
    symbol (see :func:`tessera.plans.quotes.count_before`).  Answers are
    written per batch, so a replayed batch rewrites the same answers.
    """
    from tessera.plans.quotes import count_before
    from tessera.streaming.sinks import write_batch

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("quote_id", "symbol")
        inner = count_before(spark, rows, "symbol", "quote_id")
        if path_exists(f"{out}/state"):
            earlier = (spark.read.parquet(f"{out}/state").filter(F.col("batch_id") < batch_id)
                       .groupBy("symbol").agg(F.sum("ticks").alias("_prev")))
        else:
            earlier = spark.createDataFrame([], "symbol string, _prev bigint")
        answers = (inner.join(earlier, "symbol", "left")
                   .select("quote_id", "symbol",
                           (F.col("count_before") + F.coalesce(F.col("_prev"), F.lit(0)))
                           .cast("bigint").alias("count_before")))
        write_batch(answers, f"{out}/answers", batch_id)
        write_batch(rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks")), f"{out}/state", batch_id)

    run_available(quotes.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/answers").drop("batch_id")


def symbol_count_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks streamed as requests against the running per-symbol count state."""
    return state_query_stream(spark, table_stream(spark, data_dir, "quotes"),
                              work_dir(spark, "state-query"))


def windowed_join_stream(spark: SparkSession, numbers: DataFrame, out: str, size: str = "5 seconds") -> DataFrame:
    """Join the streams of squares and cubes on key within the same window; return all pairs so far.

    Each micro-batch is joined with itself and with the rows stored from
    earlier ones, so a row finds its partners however late it comes, and no
    window has to stay in the stream's state.  Rows are stored with their
    window, by which a batch reads only the files whose time it touches.
    """
    from tessera.plans.numbers import square_cube_streams

    def join(batch: DataFrame, batch_id: int) -> None:
        new = [side.select(F.window("ts", size).start.alias("window_start"), "key", value)
               for side, value in zip(square_cube_streams(batch), ("left_value", "right_value"))]
        on = ["window_start", "key"]
        pairs = new[0].join(new[1], on)
        start = F.window("ts", size).start.alias("start")
        first, last = batch.select(start).agg(F.min("start"), F.max("start")).first()
        if path_exists(f"{out}/left") and first is not None:
            old = [spark.read.parquet(f"{out}/{side}").filter(
                (F.col("batch_id") < batch_id) & F.col("window_start").between(first, last)).drop("batch_id")
                for side in ("left", "right")]
            pairs = pairs.unionByName(new[0].join(old[1], on)).unionByName(old[0].join(new[1], on))
        write_batch(pairs, f"{out}/pairs", batch_id)
        write_batch(new[1], f"{out}/right", batch_id)
        write_batch(new[0], f"{out}/left", batch_id)

    run_available(numbers.writeStream.foreachBatch(join), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/pairs").drop("batch_id")


def windowed_square_cube_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares joined with cubes per key and 5-second window, from the integer stream."""
    return windowed_join_stream(spark, table_stream(spark, data_dir, "number_stream"),
                                work_dir(spark, "square-cube-join"))


def drop_replayed_messages_precombined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered integer messages, collapsing copies within each batch first."""
    rows = dedup_precombined_stream(spark, table_stream(spark, data_dir, "number_stream"),
                                    work_dir(spark, "dedup-precombined"))
    return rows.select("msg_id", "ts", "value")

"""Streams over several files: any batch split, restarts and replayed batches."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pyspark.sql.functions as F
import pytest
from pyspark.errors import StreamingQueryException

from tessera.operators.counting import word_count
from tessera.plans import streams
from tessera.streaming import sinks
from tessera.streaming.runner import folder_stream, run_available
from tessera.streaming.sinks import counter_sink, read_counters, read_latest, upsert_sink
from tests.conftest import as_set
from tests.schemas import NUMBERS, QUOTES, SENTENCES

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Made-up sentences, including a repeated row, an empty and a null one.
SENTS = ["the cat", "The dog the", "", None, "straße ß", "the cat", "a\tb  c", "dog"]


def land(folder: str, name: str, rows, schema, start: int = 0) -> None:
    """Write one file of ``rows``; files land in ``start`` order (the file source's order)."""
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)
    path = f"{folder}/{name}-{start:05d}.parquet"
    pq.write_table(table, path)
    stamp = 1_700_000_000 + start
    os.utime(path, (stamp, stamp))


def forget_commit(out: str, batch: int) -> None:
    """Make the next run deliver a batch again, as after a stop before it was committed."""
    for name in (f"{batch}", f".{batch}.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")


def sentence_rows(texts, offset=0):
    return [(offset + i + 1, T0 + timedelta(seconds=offset + i), t) for i, t in enumerate(texts)]


def test_running_word_count_survives_restart(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = sentence_rows(SENTS)
    for i, r in enumerate(rows[:5]):
        land(landing, "s", [r], SENTENCES, i)
    stream = folder_stream(spark, landing, spark.createDataFrame([], "sentence_id long, ts timestamp, "
                                                                     "sentence string").schema, 1)
    streams.running_word_count_stream(spark, stream, out)
    for i, r in enumerate(rows[5:], start=5):
        land(landing, "s", [r], SENTENCES, i)
    got = streams.running_word_count_stream(spark, stream, out)
    want = word_count(spark.createDataFrame(rows, "sentence_id long, ts timestamp, sentence string"),
                      "sentence")
    assert as_set(got) == as_set(want)


def test_counter_table_with_batches(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = sentence_rows(SENTS)
    for i in range(0, len(rows), 3):
        land(landing, "s", rows[i:i + 3], SENTENCES, i)
    schema = spark.createDataFrame([], "sentence_id long, ts timestamp, sentence string").schema
    got = streams.word_counter_table_stream(spark, folder_stream(spark, landing, schema, 1), out)
    want = word_count(spark.createDataFrame(rows, schema), "sentence")
    assert as_set(got) == as_set(want)


def test_replayed_batch_is_applied_once(spark):
    path = tempfile.mkdtemp(prefix="sink-")
    add = counter_sink(f"{path}/c", ["k"], ["n"])
    put = upsert_sink(f"{path}/u")
    b0 = spark.createDataFrame([("a", 2)], "k string, n long")
    b1 = spark.createDataFrame([("a", 3)], "k string, n long")
    for batch_id, df in [(0, b0), (1, b1), (1, b1)]:
        add(df, batch_id)
        put(df, batch_id)
    assert as_set(read_counters(spark, f"{path}/c", ["k"], ["n"])) == [("a", 5)]
    assert as_set(read_latest(spark, f"{path}/u", ["k"], ["n"])) == [("a", 3)]


def test_symbol_fold_any_split(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    prices = [("A", 1.0), ("B", None), ("A", 3.5), ("A", None), ("C", 2.0), ("A", 2.0), ("B", None)]
    rows = [(i + 1, T0, s, p) for i, (s, p) in enumerate(prices)]
    for i in range(0, len(rows), 2):
        land(landing, "q", rows[i:i + 2], QUOTES, i)
    schema = spark.createDataFrame([], "quote_id long, ts timestamp, symbol string, price double").schema
    got = as_set(streams.symbol_fold_stream(spark, folder_stream(spark, landing, schema, 1), out))
    assert got == [("A", 4, 3.5), ("B", 2, None), ("C", 1, 2.0)]


def test_dedup_drops_replayed_ids(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = [(1, T0, 1), (2, T0 + timedelta(minutes=1), 2), (3, T0 + timedelta(minutes=2), 3)]
    land(landing, "n", rows, NUMBERS, 0)
    land(landing, "n", rows[1:], NUMBERS, 1)
    schema = spark.createDataFrame([], "msg_id long, ts timestamp, value int").schema
    got = streams.dedup_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert as_set(got.select("msg_id", "value")) == [(1, 1), (2, 2), (3, 3)]


def test_stream_jobs_on_the_table(spark, data_root):
    sf = f"{data_root}/sf0.001"
    batch_counts = as_set(word_count(spark.read.parquet(f"{sf}/sentences.parquet"), "sentence"))
    assert as_set(streams.word_count_upsert_hash(spark, sf).select("word", "count")) == batch_counts
    the = as_set(streams.filtered_the_count(spark, sf))
    upper = [c for w, c in batch_counts if w.upper() == "THE"]
    assert the == ([("THE", sum(upper))] if upper else [])
    tapped = streams.stream_tap_passthrough(spark, sf)
    assert as_set(tapped.drop("label")) == as_set(spark.read.parquet(f"{sf}/sentences.parquet"))
    assert {r.label for r in tapped.select("label").distinct().collect()} == {"tap"}
    cells = streams.word_lookup_cells(spark, sf)
    total = streams.lookup_counter_total(spark, sf).first().total
    assert int(total) == (cells.agg(F.sum("column_value")).first()[0] or 0)


NUM_SCHEMA = "msg_id long, ts timestamp, value int"


def number_rows(values):
    return [(i + 1, T0 + timedelta(seconds=i), v) for i, v in enumerate(values)]


def test_running_sum_stream_restarts(spark):
    from tessera.plans.stream_windows import running_sum_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = number_rows([1, 2, None, 4, -5, 6, 7])
    rows.insert(3, rows[2])  # a redelivered copy, adjacent to the original
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    land(landing, "n", rows[:2], NUMBERS, 0)
    land(landing, "n", rows[2:4], NUMBERS, 1)
    running_sum_stream(spark, folder_stream(spark, landing, schema, 1), out)
    land(landing, "n", rows[4:], NUMBERS, 2)
    got = running_sum_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert [(r.seq, r.running_sum) for r in got.orderBy("seq").collect()] == [
        (1, 1), (2, 3), (3, 3), (4, 3), (5, 7), (6, 2), (7, 8), (8, 15)]


def test_running_sum_stream_rejects_an_earlier_batch(spark):
    from tessera.plans.stream_windows import running_sum_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = number_rows([1, 2, 3, 4])
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    land(landing, "n", rows[2:], NUMBERS, 0)
    land(landing, "n", rows[:2], NUMBERS, 1)
    with pytest.raises(StreamingQueryException, match="starts at msg_id 1, but 4 came before it"):
        running_sum_stream(spark, folder_stream(spark, landing, schema, 1), out)


def test_cumulative_windows_stream_any_split(spark):
    from tessera.plans.stream_windows import cumulative_windows_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = number_rows(range(1, 10))
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    land(landing, "n", rows[:4], NUMBERS, 0)
    cumulative_windows_stream(spark, folder_stream(spark, landing, schema, 1), out)
    land(landing, "n", rows[4:7], NUMBERS, 1)
    land(landing, "n", rows[7:], NUMBERS, 2)
    got = cumulative_windows_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert as_set(got) == [(1, 6, 6), (2, 20, 26), (3, 35, 61)]


def test_token_windows_stream_across_batches(spark):
    from tessera.plans.stream_windows import token_windows_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    sizes = [7, 300, 1, 0, 93, 600, 249]
    rows = [(i + 1, T0, " ".join(["w"] * n)) for i, n in enumerate(sizes)]
    for i in range(0, len(rows), 2):
        land(landing, "s", rows[i:i + 2], SENTENCES, i)
    schema = spark.createDataFrame([], "sentence_id long, ts timestamp, sentence string").schema
    got = as_set(token_windows_stream(spark, folder_stream(spark, landing, schema, 1), out))
    assert [c for s, _, c in got if s == "sliding"] == [100 * k for k in range(1, 11)] + [1000, 1000]
    assert [(s, k, c) for s, k, c in got if s == "tumbling"] == [("tumbling", 1, 1000)]


def test_windowed_word_count_stream_equals_batch(spark, data_root):
    from tessera.plans import stream_windows, words
    sf = f"{data_root}/sf0.001"
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    src = spark.read.parquet(f"{sf}/sentences.parquet")
    src.repartitionByRange(4, "sentence_id").write.mode("overwrite").parquet(landing)
    stream = folder_stream(spark, landing, src.schema, 1)
    got = stream_windows.windowed_word_count_stream(spark, stream, out, min_count=2)
    assert as_set(got) == as_set(words.windowed_word_count(spark, sf, min_count=2))


def test_state_query_over_batches(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    symbols = ["A", "B", "A", "A", "C", "B", "A"]
    rows = [(i + 1, T0, s, 1.0) for i, s in enumerate(symbols)]
    rows.insert(2, rows[1])  # a redelivered copy
    for i in range(0, len(rows), 3):
        land(landing, "q", rows[i:i + 3], QUOTES, i)
    schema = spark.createDataFrame([], "quote_id long, ts timestamp, symbol string, price double").schema
    got = as_set(streams.state_query_stream(spark, folder_stream(spark, landing, schema, 1), out))
    assert got == [(1, "A", 0), (2, "B", 0), (2, "B", 0), (3, "A", 1), (4, "A", 2), (5, "C", 0),
                   (6, "B", 2), (7, "A", 3)]


def test_windowed_join_stream_over_batches(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows = [(2, epoch, 1), (3, epoch, 1), (4, epoch, 2), (5, epoch, 2), (6, epoch, 3), (7, epoch, 3),
            (9, epoch + timedelta(seconds=6), 3)]
    for i, r in enumerate(rows):
        land(landing, "n", [r], NUMBERS, i)
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    got = streams.windowed_join_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert as_set(got.select("key", "left_value", "right_value")) == [(1, 1, 1), (2, 4, 8), (3, 9, 27)]


def test_join_finds_partners_a_day_late(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    def run(batch, rows):
        land(landing, "n", rows, NUMBERS, batch)
        return as_set(streams.windowed_join_stream(spark, folder_stream(spark, landing, schema, 1), out).select(
            "key", "left_value", "right_value"))
    assert run(0, [(2, T0, 3), (4, T0, 3), (5, T0 + timedelta(seconds=5), 3)]) == []
    assert run(1, [(6, T0 + timedelta(days=1), 1), (7, T0 + timedelta(days=1), 1)]) == [(1, 1, 1)]
    late = [(1, 1, 1), (3, 9, 27), (3, 9, 27)]
    assert run(2, [(9, T0 + timedelta(seconds=4), 3)]) == late
    forget_commit(out, 2)
    assert run(3, [(8, T0, None)]) == late


def test_compaction_keeps_results(spark):
    path = tempfile.mkdtemp(prefix="sink-")
    sinks_ = [counter_sink(f"{path}/c", ["k"], ["n"]), upsert_sink(f"{path}/u"),
              sinks.document_sink(f"{path}/d", ["k"], "n", ["r"])]
    def put(batch_id, rows):
        for sink in sinks_:
            sink(spark.createDataFrame([(*r, "x") for r in rows], "k string, n long, r string"), batch_id)

    put(0, [("a", 2), ("b", 1)])
    put(1, [("a", 3)])

    def fold_while_a_batch_lands(rows):
        put(2, [("b", 4), ("a", 1)])
        return sinks.fold_counters(rows, ["k"], ["n"])

    assert sinks.compact(spark, f"{path}/c", fold_while_a_batch_lands) == 1
    sinks.compact(spark, f"{path}/u", lambda rows: sinks.fold_latest(rows, ["k"], ["n"]))
    sinks.compact(spark, f"{path}/d", lambda rows: sinks.fold_documents(rows, ["k"], "n", ["r"]))
    put(2, [("b", 4), ("a", 1)])  # delivered again
    put(3, [("a", 2)])
    assert as_set(read_counters(spark, f"{path}/c", ["k"], ["n"])) == [("a", 8), ("b", 5)]
    assert as_set(read_latest(spark, f"{path}/u", ["k"], ["n"])) == [("a", 2), ("b", 4)]
    assert as_set(sinks.read_documents(spark, f"{path}/d", ["k"], "n", ["n", "r"])) == [("a", 3, "x"), ("b", 4, "x")]


def test_failed_attempts_are_never_read(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/c"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows = spark.createDataFrame([("a", 2)], "k string, n long")
        rows.write.parquet(f"{path}/_attempts/batch_id=0-died")  # a write that ended before it was published
        for _ in range(3):
            counter_sink(path, ["k"], ["n"])(rows, 0)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert as_set(read_counters(spark, path, ["k"], ["n"])) == [("a", 2)]


def test_candles_go_on_after_a_stop(spark):
    from tessera.plans.quotes import candle_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    at = lambda s: datetime(2026, 3, 1, 0, 0, tzinfo=timezone.utc) + timedelta(seconds=s)
    schema = "quote_id long, symbol string, ts timestamp, price double"
    def run(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = folder_stream(spark, landing, spark.createDataFrame([], schema).schema)
        return {r[0]: tuple(r[2:]) for r in candle_stream(spark, stream, out).filter(
            F.col("window_start") == F.lit(at(0))).collect()}
    assert run([(1, "A", at(60), 5.0), (2, "A", at(90), 7.0), (3, "A", at(300), 1.0), (4, "B", at(0), None)]) == {
        "A": (5.0, 7.0, 5.0, 7.0)}
    # A late tick opens the window, a later one closes it, and one comes again.
    assert run([(5, "A", at(0), 6.0), (6, "A", at(299), 4.0), (2, "A", at(90), 7.0)]) == {"A": (6.0, 7.0, 4.0, 4.0)}


def test_chained_running_sum_stream_restarts(spark):
    from tessera.plans.stream_windows import chained_running_sum_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = number_rows([1, 2, 3, 4, None, -2])
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    land(landing, "n", rows[:1], NUMBERS, 0)
    land(landing, "n", rows[1:3], NUMBERS, 1)
    chained_running_sum_stream(spark, folder_stream(spark, landing, schema, 1), out)
    land(landing, "n", rows[3:], NUMBERS, 2)
    got = chained_running_sum_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert [tuple(r) for r in got.orderBy("seq").collect()] == [
        (1, 1, 1), (2, 3, 4), (3, 6, 10), (4, 10, 20), (5, 10, 30), (6, 8, 38)]


def test_event_time_stream_drops_late_rows(spark):
    from tessera.plans.stream_windows import event_time_sliding_stream
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    batches = [[(1, epoch + timedelta(seconds=5), 1), (2, epoch + timedelta(seconds=6), 2)],
               [(3, epoch + timedelta(seconds=30), 4)],
               [(4, epoch + timedelta(seconds=31), 16)],
               [(5, epoch + timedelta(seconds=20), 8)]]
    for i, rows in enumerate(batches):
        land(landing, "n", rows, NUMBERS, i)
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    windows, dropped = event_time_sliding_stream(spark, folder_stream(spark, landing, schema, 1), out)
    got = {r.window_start.timestamp(): r.sum for r in windows.collect()}
    assert got == {3.0: 3, 6.0: 2, 27.0: 20, 30.0: 20}
    assert dropped == 1


MSG_SCHEMA = "msg_id long, ts timestamp, value string"


def test_message_jobs_restart_without_loss_or_repeats(spark):
    from tessera.plans.messages import parse_stream, sql_insert_stream
    from tests.schemas import MESSAGES
    landing, out1, out2 = (tempfile.mkdtemp(prefix=p) for p in ("land-", "parse-", "insert-"))
    # Made-up student messages, one malformed.
    values = ['{"STU_ID":"a-1","STU_NAME":"A","STU_TIME":0}', '{"STU_ID":"b-2","STU_TIME":1000}',
              '{"STU_ID":"c', '{"STU_ID":"d-4","STU_NAME":"D","STU_TIME":86400000}']
    rows = [(i, T0, v) for i, v in enumerate(values)]
    schema = spark.createDataFrame([], MSG_SCHEMA).schema
    land(landing, "m", rows[:2], MESSAGES, 0)
    parse_stream(spark, folder_stream(spark, landing, schema, 1), out1)
    sql_insert_stream(spark, folder_stream(spark, landing, schema, 1), out2)
    land(landing, "m", rows[2:], MESSAGES, 1)
    parsed = parse_stream(spark, folder_stream(spark, landing, schema, 1), out1)
    published = sql_insert_stream(spark, folder_stream(spark, landing, schema, 1), out2)
    assert sorted(r.msg_id for r in parsed.collect()) == [0, 1, 3]
    assert sorted((r.key, r.stu_time) for r in published.collect()) == [
        ("a-1", "1970年01月01日 00:00:00"), ("b-2", "1970年01月01日 00:00:01"), ("d-4", "1970年01月02日 00:00:00")]


def test_symbol_fold_restart(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    rows = [(1, T0, "A", 1.0), (2, T0, "A", 5.0), (3, T0, "B", None), (4, T0, "A", 2.0)]
    schema = spark.createDataFrame([], "quote_id long, ts timestamp, symbol string, price double").schema
    land(landing, "q", rows[:2], QUOTES, 0)
    streams.symbol_fold_stream(spark, folder_stream(spark, landing, schema, 1), out)
    land(landing, "q", rows[2:], QUOTES, 1)
    got = as_set(streams.symbol_fold_stream(spark, folder_stream(spark, landing, schema, 1), out))
    assert got == [("A", 3, 5.0), ("B", 1, None)]


def test_precombined_dedup_across_batches(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    hot = (7, T0 + timedelta(minutes=7), 70)
    batches = [[(1, T0, 1), hot, hot, hot], [hot] * 50 + [(2, T0 + timedelta(minutes=1), 2)],
               [(3, T0 + timedelta(minutes=2), 3), (1, T0, 1), hot]]
    for i, rows in enumerate(batches):
        land(landing, "n", rows, NUMBERS, i)
    schema = spark.createDataFrame([], NUM_SCHEMA).schema
    got = streams.dedup_precombined_stream(spark, folder_stream(spark, landing, schema, 1), out)
    assert as_set(got.select("msg_id", "value")) == [(1, 1), (2, 2), (3, 3), (7, 70)]

"""Input that looks almost right: trailing text, stray carriage returns, odd names, folders of files."""

from datetime import datetime, timezone

from tessera.functions.messages import json_object
from tessera.operators.sequence import running_sum_per_key
from tessera.sources.files import file_listing
from tessera.sources.text import text_scan, text_sink
from tessera.streaming.runner import table_stream
from tests.conftest import as_set


def test_json_followed_by_text_is_no_object(spark):
    # Made up: messages that a lenient parser takes for an object.
    bad = ['{"a":1} trailing', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '[{"a":1}]', "{", "", None, "1"]
    rows = spark.createDataFrame([(v,) for v in ['{"a":1}', ' {"a":1} ', *bad]], "value string")
    assert [r[0] for r in rows.select(json_object("value").isNotNull()).collect()] == [True, True] + [False] * len(bad)


def test_a_carriage_return_stays_in_its_line(spark, tmp_path):
    lines = spark.createDataFrame([("a\rb",), ("c\r",), ("",)], "line string")
    text_sink(lines, f"{tmp_path}/text")
    assert as_set(text_scan(spark, f"{tmp_path}/text")) == [("",), ("a\rb",), ("c\r",)]


def test_file_names_with_spaces(spark, tmp_path):
    (tmp_path / "a b%20.txt").write_bytes(b"12345")
    (tmp_path / "empty é.txt").write_bytes(b"")
    got = file_listing(spark, str(tmp_path), with_content=True).select("file_name", "size", "content").collect()
    assert sorted((r.file_name, r["size"], bytes(r.content)) for r in got) == [
        ("a b%20.txt", 5, b"12345"), ("empty é.txt", 0, b"")]


def test_running_sums_with_negative_values_and_null_keys(spark):
    rows = [("k", 1, 5), ("k", 2, -9), ("k", 3, 1), (None, 1, 2), (None, 2, -3)]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    got = running_sum_per_key(spark, df, ["key"], "at", "value", "total")
    assert {(r.key, r["at"]): r.total for r in got.collect()} == {
        ("k", 1): 5, ("k", 2): -4, ("k", 3): -3, (None, 1): 2, (None, 2): -1}


def test_tables_of_many_files_are_streamed_whole(spark, tmp_path):
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(i, at, f"word{i}") for i in range(50)], "sentence_id long, ts timestamp, sentence string")
    rows.repartition(6).write.parquet(f"{tmp_path}/sentences.parquet")
    stream = table_stream(spark, str(tmp_path), "sentences")
    query = stream.writeStream.format("memory").queryName("streamed_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("streamed_rows").distinct().count() == 50

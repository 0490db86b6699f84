"""Student messages and student table export/validation."""

from datetime import datetime, timezone

from tessera.plans import messages
from tests.conftest import as_set
from tests.schemas import MESSAGES

T0 = datetime(2026, 3, 1, 5, tzinfo=timezone.utc)

# Made-up messages: normal, missing name, time as a string, reordered with an
# extra object, a numeric id, truncated JSON and a JSON array.
VALUES = [
    '{"STU_ID":"ab-cd-1","STU_NAME":"Zoë","STU_TIME":0}',
    '{"STU_ID":"x1","STU_TIME":1772323311609}',
    '{"STU_ID":"y-2","STU_NAME":"O\'Neil","STU_TIME":"123"}',
    '{"STU_TIME":5,"extra":{"a":[1]},"STU_NAME":"Q \\"q\\"","STU_ID":"r-3"}',
    '{"STU_ID":17,"STU_NAME":"num","STU_TIME":1}',
    '{"STU_ID":"t-4","STU_NA',
    '[1,2]',
]


def folder(tables):
    rows = [(i, T0, v) for i, v in enumerate(VALUES)] + [(0, T0, VALUES[0])]
    return tables({"student_messages": (rows, MESSAGES)})


def test_parse_is_strict_about_types(spark, tables):
    got = as_set(messages.student_messages_parse(spark, folder(tables)))
    assert got == sorted([(0, "ab-cd-1", "Zoë", 0), (0, "ab-cd-1", "Zoë", 0), (1, "x1", None, 1772323311609),
                          (2, "y-2", "O'Neil", None), (3, "r-3", 'Q "q"', 5), (4, None, "num", 1)])


def test_sql_insert_formats_time(spark, tables):
    got = as_set(messages.student_messages_sql_insert(spark, folder(tables)).filter("key = 'ab-cd-1'"))
    assert got == [("ab-cd-1", "ab-cd-1", "Zoë", "1970年01月01日 00:00:00")] * 2


def test_documents_and_wrap(spark, tables):
    f = folder(tables)
    docs = as_set(messages.student_documents_index(spark, f))
    assert ("students-2026.03.01", "doc", "ab-cd-1", VALUES[0]) in docs and len(docs) == 4
    wrapped = as_set(messages.wrap_first_id_segment(spark, f))
    assert (0, "Hello lambda:ab:so cool!", 999) in wrapped and (1, "Hello lambda:x1:so cool!", 999) in wrapped


def test_topic_round_trip(spark, tmp_path):
    from tessera.streaming.runner import run_available
    from tessera.streaming.topics import as_messages, topic_sink, topic_source

    src = spark.createDataFrame([("k1", "a", 1), (None, "b", 2)], "id string, name string, n int")
    as_messages(src, "id", ["name", "n"]).write.mode("overwrite").parquet(str(tmp_path / "in"))
    stream = topic_source(spark, "parquet", str(tmp_path / "in"))
    run_available(topic_sink(stream.select("key", "value"), "parquet", str(tmp_path / "out")),
                  str(tmp_path / "ckpt"))
    got = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {("k1", '{"name":"a","n":1}'), (None, '{"name":"b","n":2}')}


def test_format_time_and_split_bounds(spark):
    from tessera.sources.jdbc import split_bounds
    df = spark.createDataFrame([(1, 0), (2, 1772323311609), (3, None)], "sid long, t long")
    got = {r.sid: r.t for r in messages.format_time(df, "t").collect()}
    assert got == {1: "1970年01月01日 00:00:00", 2: "2026年03月01日 00:01:51", 3: None}
    assert split_bounds(df, "sid") == (1, 3)

"""Jobs over the student message topic: parsing, continuous SQL insert, indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.messages import format_epoch_millis, integer_field, json_object, string_field
from tessera.functions.text import wrap_first_segment
from tessera.session import table, work_dir
from tessera.streaming.runner import run_available, table_stream
from tessera.streaming.sinks import document_sink, read_documents
from tessera.streaming.topics import as_messages, topic_sink

# The time pattern of the published messages (Chinese date literals).
TIME_PATTERN = "yyyy年MM月dd日 HH:mm:ss"
# Prefix and suffix wrapped around the first segment of a student id, and the
# constant added beside it.
WRAP_PREFIX = "Hello lambda:"
WRAP_SUFFIX = ":so cool!"
WRAP_CONSTANT = 999

_PARSED_SQL = """
SELECT msg_id, ts, value,
       CASE WHEN json_type(value, '$.STU_ID') = 'VARCHAR' THEN value ->> '$.STU_ID' END AS stu_id,
       CASE WHEN json_type(value, '$.STU_NAME') = 'VARCHAR' THEN value ->> '$.STU_NAME' END AS stu_name,
       CASE WHEN json_type(value, '$.STU_TIME') IN ('BIGINT', 'UBIGINT')
            THEN (value ->> '$.STU_TIME')::BIGINT END AS stu_time
FROM student_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

STUDENT_MESSAGES_PARSE_SQL = f"SELECT msg_id, stu_id, stu_name, stu_time FROM ({_PARSED_SQL})"

STUDENT_MESSAGES_SQL_INSERT_SQL = f"""
SELECT stu_id AS key, stu_id, stu_name,
       strftime(make_timestamp(stu_time * 1000), '%Y年%m月%d日 %H:%M:%S') AS stu_time
FROM ({_PARSED_SQL})
"""

STUDENT_DOCUMENTS_INDEX_SQL = f"""
SELECT 'students-' || strftime(ts, '%Y.%m.%d') AS index, 'doc' AS doc_type, stu_id AS doc_id,
       arg_max(value, msg_id) AS source
FROM ({_PARSED_SQL}) WHERE stu_id IS NOT NULL GROUP BY 1, 2, 3
"""

WRAP_FIRST_ID_SEGMENT_SQL = f"""
SELECT msg_id, '{WRAP_PREFIX}' || split_part(stu_id, '-', 1) || '{WRAP_SUFFIX}' AS str_value,
       {WRAP_CONSTANT}::INTEGER AS int_value
FROM ({_PARSED_SQL}) WHERE stu_id IS NOT NULL
"""


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed student fields of each message, plus ``malformed``.

    A message is malformed unless its value is exactly one JSON object.
    Fields may come in any order; a missing field or one of another JSON
    type gives null.  Works on batch and streaming frames alike.
    """
    keep = keep if keep is not None else ["msg_id"]
    obj = json_object("value")
    return messages.select(
        *keep, obj.isNull().alias("malformed"),
        string_field(obj, "STU_ID").alias("stu_id"),
        string_field(obj, "STU_NAME").alias("stu_name"),
        integer_field(obj, "STU_TIME").alias("stu_time"))


def parse_stream(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Parse a message stream into ``out``; malformed messages are quarantined.

    One checkpointed query writes both outputs through the exactly-once file
    sink, partitioned by the ``malformed`` flag; a restart resumes after the
    last committed batch.  Returns the parsed (well-formed) messages.
    """
    parsed = parse_messages(messages, ["msg_id", "value"])
    run_available(parsed.writeStream.format("parquet").option("path", f"{out}/data")
                  .partitionBy("malformed"), f"{out}/checkpoint")
    return (spark.read.parquet(f"{out}/data").filter(F.col("malformed").cast("string") == F.lit("false"))
            .select("msg_id", "stu_id", "stu_name", "stu_time"))


def student_messages_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the student topic, write parsed messages and quarantine malformed ones."""
    return parse_stream(spark, table_stream(spark, data_dir, "student_messages"),
                        work_dir(spark, "student-messages"))


def register_time_function(spark: SparkSession, name: str = "get_time") -> None:
    """Register the SQL scalar ``name(millis BIGINT) -> STRING`` (UTC formatting)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(millis BIGINT) RETURNS STRING "
        f"RETURN date_format(to_utc_timestamp(timestamp_millis(millis), current_timezone()), "
        f"'{TIME_PATTERN}')")


# Columns of the publishing topic; the insert binds its select list to them by position.
SINK_COLUMNS = ["key", "stu_id", "stu_name", "stu_time"]


def student_messages_sql_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ``INSERT ... SELECT`` from the student topic into a second topic."""
    return sql_insert_stream(spark, table_stream(spark, data_dir, "student_messages"),
                             work_dir(spark, "student-insert"))


def sql_insert_stream(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Run the continuous insert over a message stream, publishing into ``out/topic``.

    The select runs as Spark SQL over a streaming view and formats the time
    with a registered SQL function; rows are published as JSON messages
    keyed by student id through a checkpointed exactly-once file sink, so a
    restart neither loses nor repeats published rows.
    """
    parsed = parse_messages(messages, ["msg_id"])
    parsed.filter(~F.col("malformed")).createOrReplaceTempView("student_source")
    register_time_function(spark)
    selected = spark.sql("SELECT stu_id, stu_id, stu_name, get_time(stu_time) FROM student_source")
    rows = selected.toDF(*SINK_COLUMNS)
    run_available(topic_sink(as_messages(rows, "key", SINK_COLUMNS[1:]), "parquet", f"{out}/topic"),
                  f"{out}/checkpoint")
    published = spark.read.parquet(f"{out}/topic")
    fields = F.from_json("value", "stu_id string, stu_name string, stu_time string")
    return published.select("key", fields.alias("m")).select(
        "key", "m.stu_id", "m.stu_name", "m.stu_time")


def student_documents_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index messages as documents routed by a per-day index; later ids replace earlier ones."""
    out = work_dir(spark, "student-documents")
    parsed = parse_messages(table_stream(spark, data_dir, "student_messages"), ["msg_id", "ts", "value"])
    ts_utc = F.to_utc_timestamp("ts", F.current_timezone())
    docs = parsed.filter(~F.col("malformed") & F.col("stu_id").isNotNull()).select(
        F.concat(F.lit("students-"), F.date_format(ts_utc, "yyyy.MM.dd")).alias("index"),
        F.lit("doc").alias("doc_type"), F.col("stu_id").alias("doc_id"),
        F.col("value").alias("source"), "msg_id")
    key = ["index", "doc_type", "doc_id"]
    run_available(docs.writeStream.foreachBatch(
        document_sink(f"{out}/documents", key, "msg_id", ["index", "doc_type"])), f"{out}/checkpoint")
    return read_documents(spark, f"{out}/documents", key, "msg_id", ["source"])


def wrap_first_id_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap the first hyphen segment of each student id and add a constant."""
    parsed = parse_messages(table(spark, data_dir, "student_messages"), ["msg_id"])
    return parsed.filter(~F.col("malformed") & F.col("stu_id").isNotNull()).select(
        "msg_id", wrap_first_segment("stu_id", "-", WRAP_PREFIX, WRAP_SUFFIX).alias("str_value"),
        F.lit(WRAP_CONSTANT).cast("int").alias("int_value"))


def format_time(df: DataFrame, column: str, pattern: str = TIME_PATTERN) -> DataFrame:
    """Replace epoch-millisecond ``column`` by its formatted UTC text."""
    return df.withColumn(column, format_epoch_millis(F.col(column), pattern))

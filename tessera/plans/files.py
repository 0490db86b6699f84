"""File-format jobs: text folders, listings, archives, compression, ORC, SequenceFile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.records import split_limited, split_valid
from tessera.session import table, work_dir
from tessera.sources import compressed as cz
from tessera.sources.files import direct_children, write_named_text_files
from tessera.sources.hadoop import (read_sequence, write_file_archive, write_map_files,
                                    write_sequence_pairs, write_sequence_values)
from tessera.sources.tables import report_counters
from tessera.sources.text import delimited_line, text_scan, text_sink

TEXT_LINES_SQL = "SELECT file_name, line FROM county_lines"

# The search log rendered as tab-separated text lines (nulls as empty fields).
SEARCH_LINES_SQL = """
SELECT concat_ws(chr(9), strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), coalesce(user_id, ''),
       coalesce(query, ''), coalesce(rank::VARCHAR, ''), coalesce(click_order::VARCHAR, ''),
       coalesce(url, '')) AS value
FROM search_log
"""

PAYMENTS_TO_ORC_SQL = """
WITH s AS (SELECT string_split(line, ',') AS p FROM payment_lines)
SELECT p[1] AS id, p[2] AS type, p[3] AS order_id, p[4] AS bank_card, p[5] AS card_type,
       p[6] AS ctime, p[7] AS utime, array_to_string(p[8:], ',') AS remark
FROM s WHERE len(p) >= 8
"""

PAYMENTS_ORC_TO_TEXT_SQL = """
SELECT line AS value FROM payment_lines WHERE len(string_split(line, ',')) >= 8
"""

SEQFILE_LINES_SQL = "SELECT line AS value FROM county_lines"

SEQFILE_PAIRS_SQL = "SELECT sid AS key, coalesce(sname, '') AS value FROM students"

MAPFILE_SQL = """
SELECT goods_id AS key,
       goods_id || '|' || coalesce(goods_code, '') || '|' || coalesce(goods_name, '') AS value
FROM goods
"""


def write_county_files(spark: SparkSession, data_dir: str, folder: str) -> None:
    """The per-day county text files: one file per file name, lines in line_id order."""
    write_named_text_files(table(spark, data_dir, "county_lines"), folder,
                           "file_name", "line", "line_id")


def text_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-day county files, then read the folder back as lines."""
    folder = work_dir(spark, "county-files")
    write_county_files(spark, data_dir, folder)
    return text_scan(spark, folder, with_file_name=True).select(
        "file_name", F.col("value").alias("line"))


def pack_files(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Pack the direct children of ``folder`` into a SequenceFile archive.

    Returns ``file_name, md5, size`` of every packed file; the manifest is
    also written next to the archive (``<archive>-manifest``).
    """
    files = direct_children(spark, folder, with_content=True)
    write_file_archive(files, archive)
    manifest = files.select("file_name", F.md5("content").alias("md5"), "size")
    manifest.write.mode("errorifexists").parquet(f"{archive}-manifest")
    return spark.read.parquet(f"{archive}-manifest")


def unpack_files(spark: SparkSession, archive: str) -> DataFrame:
    """Read an archive back: ``file_name, md5, content`` (UTF-8 decoded).

    Files whose recomputed checksum differs from the packing manifest are
    written to ``<archive>-mismatch`` and their number is printed.
    """
    records = read_sequence(spark, archive, "string", "binary")
    unpacked = records.select(
        F.element_at(F.split("key", "/"), -1).alias("file_name"),
        F.md5("value").alias("md5"), F.decode("value", "UTF-8").alias("content"))
    manifest = spark.read.parquet(f"{archive}-manifest")
    mismatched = (unpacked.join(manifest.withColumnRenamed("md5", "packed_md5"), "file_name", "full")
                  .filter(~F.col("md5").eqNullSafe(F.col("packed_md5"))))
    mismatched.select("file_name", "md5", "packed_md5").write.mode("errorifexists") \
        .parquet(f"{archive}-mismatch")
    report_counters(spark, f"{archive}-mismatch-counters", "unpack_files",
                    {"checksum_mismatch": spark.read.parquet(f"{archive}-mismatch").count()})
    return unpacked


def search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search log as tab-separated lines; ts in UTC with microseconds."""
    log = table(spark, data_dir, "search_log")
    ts = F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return log.select(ts.alias("ts_text"), "user_id", "query", "rank", "click_order", "url") \
        .select(delimited_line(["ts_text", "user_id", "query", "rank", "click_order", "url"])
                .alias("value"))


def compressed_roundtrip(spark: SparkSession, data_dir: str, codec: str) -> DataFrame:
    """Write the search-log lines compressed with ``codec`` and read them back.

    Raises if any written file lacks the codec's extension or magic bytes.
    """
    out = work_dir(spark, f"text-{codec.split('.')[-1].lower()}")
    cz.write_compressed_text(search_lines(spark, data_dir), "value", out, codec)
    bad = cz.check_format(spark, out, codec)
    if bad:
        raise RuntimeError(f"{bad} written files are not {codec} files")
    return cz.read_compressed_text(spark, out, codec)


def gzip_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-log lines through gzip-compressed text files."""
    return compressed_roundtrip(spark, data_dir, cz.GZIP)


def snappy_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-log lines through Hadoop-framed Snappy text files."""
    return compressed_roundtrip(spark, data_dir, cz.SNAPPY)


def lzo_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-log lines through lzop text files."""
    return compressed_roundtrip(spark, data_dir, cz.LZOP)


# The eight string columns of a payment record, in file order.
PAYMENT_COLUMNS = ["id", "type", "order_id", "bank_card", "card_type", "ctime", "utime", "remark"]


def payments_to_orc_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Split payment lines at their first seven commas and write ORC.

    Lines with fewer than eight fields are written to ``out/rejected`` and
    counted; accepted records go to ``out/orc`` with eight string columns.
    """
    parts = split_limited(F.col("line"), ",", len(PAYMENT_COLUMNS))
    shaped = lines.select("line_id", "line", parts.alias("_p")).withColumn(
        "valid", F.size("_p") == len(PAYMENT_COLUMNS))
    good, bad, obs = split_valid(shaped, "payments")
    good.select(*[F.col("_p")[i].alias(c) for i, c in enumerate(PAYMENT_COLUMNS)]) \
        .write.mode("errorifexists").orc(f"{out}/orc")
    bad.select("line_id", "line").write.mode("errorifexists").parquet(f"{out}/rejected")
    counts = obs.get
    report_counters(spark, f"{out}/counters", "payments_to_orc",
                    {"accepted": counts["valid"], "rejected": counts["invalid"]})
    return spark.read.orc(f"{out}/orc")


def payments_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines as ORC records of eight strings; the remark keeps further commas."""
    return payments_to_orc_files(spark, table(spark, data_dir, "payment_lines"),
                                 work_dir(spark, "payments"))


def orc_to_text(spark: SparkSession, orc_path: str, out: str) -> DataFrame:
    """Join each ORC record's fields with commas in schema order; write as text."""
    records = spark.read.orc(orc_path)
    text_sink(records, out, records.columns, sep=",")
    return text_scan(spark, out)


def payments_orc_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payments to ORC, then read the ORC files back as comma-joined lines."""
    out = work_dir(spark, "payments-text")
    payments_to_orc_files(spark, table(spark, data_dir, "payment_lines"), out)
    return orc_to_text(spark, f"{out}/orc", f"{out}/text")


def seqfile_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """County lines through block-compressed SequenceFiles of (null, Text)."""
    out = work_dir(spark, "seq-lines")
    write_sequence_values(table(spark, data_dir, "county_lines"), "line", out)
    return read_sequence(spark, out, "string", "string").select("value")


def seqfile_pairs_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids and names through record-compressed (gzip) SequenceFile pairs."""
    out = work_dir(spark, "seq-pairs")
    write_sequence_pairs(table(spark, data_dir, "students"), "sid", "sname", out)
    return read_sequence(spark, f"{out}/*", "bigint", "string")


def mapfile_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods as key-sorted MapFiles keyed by goods id, scanned back in full."""
    out = work_dir(spark, "mapfile")
    goods = table(spark, data_dir, "goods").select(
        "goods_id", delimited_line(["goods_id", "goods_code", "goods_name"], "|").alias("value"))
    write_map_files(goods, "goods_id", "value", out)
    return read_sequence(spark, f"{out}/part-*/data", "string", "string")

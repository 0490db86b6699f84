"""A content-addressed archive of WARC records.

Payload bytes are stored once each, under their SHA-256; the exact headers of
every record are stored separately with the digest of their payload.  Joining
the two gives back the original records, byte for byte.  Digests are verified
when payloads are read, so a damaged payload is an error and never part of a
record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table, work_dir
from tessera.sources.tables import materialize

#: What the WARC standard calls a revisit to a payload that was seen before.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_32, BASE_32)


def page_records(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 body_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """The headers of every page's WARC record, with the ``digest`` of its payload.

    ``headers`` are the record's header lines and those of the HTTP response,
    as they stand before the payload.  Of pages whose equal payloads have at
    least ``least_bytes`` bytes, the one with the largest id is a response and
    the others are revisits that refer to it.

    A null body is an empty payload.  A null URL leaves out the URL line, and
    line breaks in one are percent-encoded.
    """
    payload = body(pages, body_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), address(payload).alias("digest"),
                        sha1_base32(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    # Written, so that the join can split a payload that very many pages share.
    responses = materialize(spark, rows.groupBy("digest").agg(F.max("id").alias("response_id")), name="responses")
    revisit = (F.col("size") >= least_bytes) & (F.col("id") < F.col("response_id"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string") if isinstance(value, Column) else F.lit(value),
                        F.lit("\r\n"))

    def record_id(number: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.col(number).cast("string"), F.lit(">"))

    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=utf-8"),
                    line("Content-Length", F.col("size")), F.lit("\r\n"))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("id")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("response_id")),
                                 line("WARC-Profile", REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"), http)
    return rows.join(responses, "digest").select(headers.alias("headers"), "digest")


def body(pages: DataFrame, body_col: str) -> Column:
    return F.coalesce(pages[body_col].cast("binary"), F.lit(b""))


def address(payload: Column) -> Column:
    """The 32 bytes of the SHA-256, under which a payload is stored."""
    return F.unhex(F.sha2(payload, 256))


def write_archive(payloads: DataFrame, records: DataFrame, folder: str) -> None:
    """Store records in a new archive: ``payload`` bytes once each, and ``headers`` with their ``digest``."""
    stored = payloads.select(address(F.col("payload")).alias("digest"), "payload").dropDuplicates(["digest"])
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    records.select("headers", "digest").write.option("compression", "zstd").parquet(f"{folder}/records")


def read_records(spark: SparkSession, folder: str, columns: dict[str, Column] | None = None) -> DataFrame:
    """Every record's ``headers`` joined with its payload.

    ``columns`` are worked out once for each stored payload, before the join;
    by default they are the payload itself.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select("digest", F.when(
        address(F.col("payload")) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(
            F.lit("damaged payload "), F.hex("digest")))).alias("payload"))
    columns = columns or {"payload": F.col("payload")}
    return (spark.read.parquet(f"{folder}/records")
            .join(stored.select("digest", *[c.alias(name) for name, c in columns.items()]), "digest")
            .drop("digest"))


def header(name: str) -> Column:
    """The value of one of a record's WARC header lines; null if it has none."""
    value = F.regexp_extract("headers", rf"\A(?:[^\r]+\r\n)*?{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def original_record() -> Column:
    """A record as it stands in a WARC file; a revisit has no payload there."""
    own = F.when(header("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("headers", "utf-8"), own, F.lit(b"\r\n\r\n"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records as they are read back from the archive."""
    pages = table(spark, folder, "pages")
    archive = work_dir(spark, "page-archive")
    write_archive(pages.select(body(pages, "html").alias("payload")), page_records(spark, pages), archive)
    records = read_records(spark, archive, {"payload_bytes": F.octet_length("payload").cast("bigint"),
                                            "payload_digest": sha1_base32(F.col("payload"))})

    def page_id(name: str) -> Column:
        return F.regexp_extract(header(name), r"(-?\d+)>", 1).cast("bigint")

    return records.select(page_id("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
                          header("WARC-Type").alias("record_type"), page_id("WARC-Refers-To").alias("refers_to"))

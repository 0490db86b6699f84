"""Archived records read back byte for byte."""

import base64
import hashlib

import pytest

from tessera.llm.warc import body, original_record, page_archive, page_records, read_records, write_archive
from tests.llm.helpers import clashing

SCHEMA = "page_id long, url string, html string"
#: Made up: pages with equal, empty and very long bodies, and a URL that holds line breaks.
PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None), (4, "http://c/", ""),
         (5, "http://d/\r\nWARC-Type: x", "\r\n\r\nWARC-Type: revisit\r\n"), (6, "", "y" * 300_000), (7, "u", "<p>é</p>")]


def test_records(spark, tmp_path):
    pages = clashing(spark.createDataFrame(PAGES, SCHEMA))
    folder = str(tmp_path / "archive")
    write_archive(pages.select(body(pages, "html").alias("payload")), page_records(spark, pages), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    records = read_records(spark, folder).select("headers", "payload", original_record().alias("record")).collect()
    assert len(records) == len(PAGES)
    for r in records:
        warc, http = r.headers.split("\r\n\r\n")[:2]
        fields = dict(line.split(": ", 1) for line in warc.split("\r\n")[1:])
        page = PAGES[int(fields["WARC-Record-ID"][:-1].rpartition(":")[2]) - 1]
        payload = (page[2] or "").encode()
        assert bytes(r.payload) == payload
        revisit = fields["WARC-Type"] == "revisit"
        assert bytes(r.record) == r.headers.encode() + (b"" if revisit else payload) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(http.encode()) + 4 + (0 if revisit else len(payload))
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        same = [p[0] for p in PAGES if (p[2] or "") == (page[2] or "")]
        assert revisit == (page[0] < max(same))
        assert fields.get("WARC-Refers-To") == (f"<urn:x-page:{max(same)}>" if revisit else None)


def test_least_bytes(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    headers = [r.headers for r in page_records(spark, pages, least_bytes=1).collect()]
    assert sum("WARC-Type: revisit\r\n" in h.split("\r\n\r\n")[0] + "\r\n" for h in headers) == 2


def test_damaged_payloads_are_errors(spark, tmp_path):
    folder = str(tmp_path / "archive")
    spark.createDataFrame([(bytearray(b"key"), bytearray(b"other"))], "digest binary, payload binary") \
        .write.parquet(f"{folder}/payloads")
    spark.createDataFrame([("h", bytearray(b"key"))], "headers string, digest binary").write.parquet(f"{folder}/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, folder).collect()


def test_listing_and_empty_table(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in page_archive(spark, str(tmp_path)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 7, 2: 7, 3: 4, 4: None, 5: None, 6: None, 7: None}
    assert got[6].payload_bytes == 300_000
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_archive(spark, f"{tmp_path}/none").count() == 0
